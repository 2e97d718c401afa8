WITH expected AS MATERIALIZED (
    SELECT e.*, patches,
        CASE WHEN event NOT IN ('V1', 'V2', 'CR') OR (instrument = 'interview' AND event = 'CR') THEN 'NE'
            WHEN row_count IS NULL THEN 'NO' ELSE 'YES' END AS s1
    FROM adult_instrument_sources e
    LEFT JOIN presence_index USING (instrument, subject, event)
    LEFT JOIN status_corrections USING (instrument, subject, event)
), registered AS (
    SELECT *,
        CASE WHEN event = 'CR' AND registration IN ('11', '12') AND s1 = 'YES' THEN 'YES BUT'
            WHEN event = 'CR' AND registration = '11' AND s1 = 'NO' THEN 'SEE V1'
            WHEN event = 'CR' AND registration = '12' AND s1 = 'NO' THEN 'SEE V2' ELSE s1 END AS s2,
        CASE instrument WHEN 'cognitive' THEN misscat___7 WHEN 'q' THEN misscat___4
            WHEN 'interview' THEN misscat___8 END = '1' AS declared
    FROM expected
), excused AS (
    SELECT *, CASE WHEN declared AND s2 = 'NO' THEN 'NE PM' WHEN declared AND s2 = 'YES' THEN 'YES BUT'
        ELSE s2 END AS s3
    FROM registered
), corrected AS (
    SELECT *, list_reduce(
        list_prepend([NULL, s3], patches), lambda so_far, patch: if(patch[1] != so_far[2], so_far, patch)
    )[2] AS s4
    FROM excused
)
SELECT subject, sub_event, event, instrument, coalesce(
    CASE WHEN instrument != 'interview' AND s4 = 'NO' AND event = 'CR' AND covid_remote_summary_complete = '2' THEN
        CASE
            WHEN covid_summary_rt_test = '2' AND registration = '9' AND list_contains(boxes, '1') THEN 'SEE V1'
            WHEN covid_summary_rt_test = '3' AND registration = '9' AND list_contains(boxes, '1') THEN 'SEE V2'
            WHEN covid_summary_rt_test = '1' AND len(list_filter(boxes, lambda box: box = '0')) = len(boxes) AND (
                (instrument != 'q' AND registration = '9') OR (instrument != 'battery' AND covid_remote_complete = '2')
            ) THEN 'NE PM'
        END
    END, s4) AS status
FROM corrected
