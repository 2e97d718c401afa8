WITH usable AS (
    SELECT 'battery' AS instrument, subject, event, finished FROM parsed_scores WHERE event IN ('V1', 'V2', 'V3', 'CR')
    UNION ALL
    SELECT source, @trim(subject_id), if(regexp_full_match(@trim(visit), '\d+'), 'V', '') || @trim(visit), NULL
    FROM test_records
    WHERE source IN ('cognitive', 'task', 'q') AND @number(unusable) IS DISTINCT FROM 1 AND cc IS DISTINCT FROM '_CC'
        AND NOT contains(upper(subject_id), 'CC')
    UNION ALL
    SELECT 'interview', @trim(b.subject_id), if(i.event_name = 'visit_1_arm_1', 'V1', 'V2'), NULL
    FROM adult_interviews i
    JOIN adult_interviews b ON b.study_id = i.study_id AND b.event_name = 'visit_1_arm_1'
    WHERE NOT contains(upper(b.subject_id), 'CC') AND NOT CASE i.event_name
        WHEN 'visit_1_arm_1'
            THEN coalesce(@blank(i.v1_date) AND i.register_visit_1_complete = '0' AND i.interview_complete = '0', false)
        WHEN 'visit_2_arm_1'
            THEN coalesce(@blank(i.v2_date) AND i.register_visit_2_complete = '0' AND i.interview_complete = '0', false)
        END
)
SELECT instrument, subject, event, count(*) AS row_count, min(finished) AS first_finished
FROM usable
WHERE subject != '' AND event != ''
GROUP BY ALL
