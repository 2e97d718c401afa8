WITH written AS (
    SELECT 'cognitive' AS source, subject, event, measure, cell
    FROM release_cognitive_tests UNPIVOT (cell FOR measure IN (accuracy, median_rt))
    UNION ALL
    SELECT 'task', subject, event, measure, cell
    FROM release_task_records UNPIVOT (cell FOR measure IN (accuracy, median_rt))
    UNION ALL
    SELECT 'q', subject, event, measure, cell
    FROM release_q_tests UNPIVOT (cell FOR measure IN (verbal_total, verbal_delay, matrix_raw, matrix_scaled))
    WHERE tier = 'open'
), scores AS (
    SELECT source, subject, event, NULL AS pin, measure, @number(cell) AS value FROM written
    UNION ALL
    SELECT 'battery', subject, event, pin, inst, t_score FROM release_battery_scores WHERE NOT @blank(inst)
), statuses AS (
    SELECT study, subject, event, instrument, status
    FROM event_spine
    JOIN (SELECT * EXCLUDE (sub_event) FROM adult_coverage UNION ALL SELECT * FROM youth_coverage)
        USING (subject, event)
    WHERE pin IS NOT NULL
), linked AS (
    SELECT v.*, s.measure, s.event AS source_event, s.value
    FROM statuses v
    JOIN scores s ON s.source = v.instrument AND s.subject = v.subject AND s.event = CASE
        WHEN status IN ('YES', 'YES BUT') THEN v.event WHEN status IN ('SEE V1', 'SEE V2', 'SEE CR') THEN status[5:] END
    UNION ALL
    SELECT v.*, s.measure, s.event, s.value
    FROM statuses v
    JOIN parent_child_battery_gap g ON g.subject = v.subject AND g.event = v.event
    JOIN scores s ON s.pin = g.parent_pin
    WHERE instrument = 'battery_parent' AND status IN ('YES', 'YES BUT')
)
SELECT study, subject, event, instrument, measure, source_event, count(*) AS n, avg(value) AS value
FROM linked
WHERE isfinite(linked.value)
GROUP BY ALL
