WITH taken AS (SELECT clean_pin, min(finished) AS finished FROM parsed_scores GROUP BY clean_pin),
visits AS (
    SELECT e.subject, e.event, e.subject || '_' || e.event AS child_pin,
        coalesce(c.new_value, parent_at_visit || '_' || e.event) AS parent_pin
    FROM child_parent_events e
    LEFT JOIN latest_corrections c ON c.kind = 'parent_pin' AND c.subject = e.subject AND c.event = e.event
    WHERE e.event IN ('V1', 'V2', 'V3')
)
SELECT v.*, c.clean_pin IS NOT NULL AS child_found, p.clean_pin IS NOT NULL AS parent_found,
    c.finished AS child_finished, p.finished AS parent_finished,
    floor((epoch(p.finished) - epoch(c.finished)) / 86400)::BIGINT AS gap_days
FROM visits v
LEFT JOIN taken c ON c.clean_pin = child_pin
LEFT JOIN taken p ON p.clean_pin = parent_pin
