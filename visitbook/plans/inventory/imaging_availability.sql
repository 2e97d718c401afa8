WITH counted AS (
    SELECT subject, event, study, count(label) AS sessions
    FROM event_spine
    LEFT JOIN scan_sessions USING (subject, event)
    WHERE event IN ('V1', 'V2', 'V3')
    GROUP BY ALL
)
SELECT v.*, coalesce(
    new_value, CASE WHEN sessions > 0 THEN 'STAGED' WHEN study = 'youth' OR v.event = 'V2' THEN 'Behavioral Only' END
) AS imaging
FROM counted v
LEFT JOIN latest_corrections c ON c.kind = 'imaging' AND c.subject = v.subject AND c.event = v.event
