WITH entries AS (
    SELECT 'subject' AS kind, subject AS id FROM event_spine
    UNION
    SELECT 'pin', pin
    FROM event_spine
    JOIN (SELECT * EXCLUDE (sub_event) FROM adult_coverage UNION ALL SELECT * FROM youth_coverage)
        USING (subject, event)
    WHERE instrument = 'battery' AND status IN ('YES', 'YES BUT')
    UNION
    SELECT 'pin', parent_pin
    FROM parent_child_battery_gap
    JOIN youth_coverage USING (subject, event)
    WHERE instrument = 'battery_parent' AND status IN ('YES', 'YES BUT')
)
SELECT * FROM entries WHERE NOT @blank(id)
