SELECT pin, subject, 'CR' AS event, s.event AS source_event, raw_score
FROM release_battery_scores s
WHERE study = 'adult' AND inst = 'Sequence Ordering v2' AND (s.event = 'CR' OR (s.event IN ('V1', 'V2') AND EXISTS (
    SELECT 1
    FROM adult_coverage c
    WHERE c.subject = s.subject AND c.event = 'CR' AND instrument = 'battery' AND status = 'SEE ' || s.event
)))
