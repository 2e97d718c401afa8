WITH youth_answers AS (
    SELECT source_db, record_id, @tidy(sub_latino) AS latino, sub_race___99 AS unknown_box,
        [sub_race___10, sub_race___11, sub_race___12, sub_race___14, sub_race___18, sub_race___25] AS boxes
    FROM youth_export
    WHERE source_db = 'teen' AND event_name = 'visit_arm_1'
    UNION ALL
    SELECT 'child', record_id, @tidy(p_c_latino), p_c_race___99,
        [p_c_race___10, p_c_race___11, p_c_race___12, p_c_race___14, p_c_race___18, p_c_race___25]
    FROM youth_export
    WHERE source_db = 'parent' AND event_name = 'visit_1_arm_1'
), answers AS (
    SELECT 'adult' AS source_db, record_id, @tidy(racial) AS race_code,
        CASE @tidy(ethnic) WHEN '1' THEN 'Hispanic or Latino' WHEN '2' THEN 'Not Hispanic or Latino'
            WHEN '3' THEN 'Unknown or not reported' ELSE @tidy(ethnic) END AS ethnic_group
    FROM adult_export
    WHERE event_name = 'visit_1_arm_1'
    UNION ALL
    SELECT source_db, record_id,
        CASE len(list_filter(boxes, lambda box: box = '1'))
            WHEN 0 THEN if(unknown_box = '1', '99', NULL)
            WHEN 1 THEN ['5', '3', '1', '4', '2', '6'][list_position(boxes, '1')]
            ELSE '6' END,
        CASE latino WHEN '1' THEN 'Hispanic or Latino' WHEN '0' THEN 'Not Hispanic or Latino'
            WHEN '9' THEN 'Unknown or not reported' ELSE if(source_db = 'child', latino, NULL) END
    FROM youth_answers
)
SELECT r.subject, r.site, CASE @tidy(gender) WHEN '1' THEN 'M' WHEN '2' THEN 'F' ELSE @tidy(gender) END AS sex,
    CASE race_code WHEN '1' THEN 'American Indian/Alaska Native' WHEN '2' THEN 'Asian'
        WHEN '3' THEN 'Black or African American' WHEN '4' THEN 'Hawaiian or Pacific Islander' WHEN '5' THEN 'White'
        WHEN '6' THEN 'More than one race' WHEN '99' THEN 'Unknown or not reported' ELSE race_code END AS race,
    ethnic_group
FROM subject_roster r
JOIN baseline_records b ON b.source_db = r.source_db AND b.record_id = r.record_id
LEFT JOIN answers a
    ON a.source_db = r.source_db AND a.record_id = if(r.source_db = 'child', r.parent_record_id, r.record_id)
