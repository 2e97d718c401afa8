WITH judged AS (
    SELECT seq, kind, subject, event,
        CASE
            WHEN NOT EXISTS (SELECT 1 FROM event_spine s WHERE s.subject = c.subject) THEN 'unknown_subject'
            WHEN NOT EXISTS (SELECT 1 FROM event_spine s WHERE s.subject = c.subject AND s.event = c.event)
                THEN 'unknown_event'
            WHEN seq > min(seq) OVER (PARTITION BY kind, subject, event, instrument, expected, new_value) THEN 'repeat'
        END AS problem
    FROM corrections c
    WHERE kind IN ('status', 'imaging', 'parent_pin', 'redact')
)
SELECT * FROM judged WHERE problem IS NOT NULL
