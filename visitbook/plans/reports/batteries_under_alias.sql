WITH missing AS (
    SELECT subject, event, 'battery' AS instrument, youth_id AS other_id, event_date
    FROM adult_inventory_build
    JOIN alias_crosswalk ON adult_id = subject
    WHERE status_battery = 'NO'
    UNION ALL
    SELECT subject, event, 'battery_parent', adult_id, event_date
    FROM youth_inventory_build
    JOIN alias_crosswalk ON youth_id = parent_at_visit
    WHERE status_battery_parent = 'NO'
)
SELECT m.subject, m.event, m.instrument, p.subject || '_' || p.event AS alias_pin,
    abs(first_finished::DATE - event_date) AS days_apart
FROM missing m
JOIN presence_index p ON p.instrument = 'battery' AND p.subject = m.other_id
QUALIFY row_number() OVER (PARTITION BY m.subject, m.event ORDER BY days_apart NULLS LAST, alias_pin) = 1
