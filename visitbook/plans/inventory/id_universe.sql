WITH ids AS (
    SELECT subject AS id, true AS own FROM event_spine
    UNION ALL
    SELECT parent_at_v1, false FROM subject_roster SEMI JOIN child_parent_events USING (subject)
    UNION ALL
    SELECT parent_at_visit, false FROM child_parent_events
    UNION ALL
    SELECT left(parent_pin, 10), false FROM parent_child_battery_gap
)
SELECT id, bool_or(own) AS is_subject, bool_or(NOT own) AS is_parent FROM ids WHERE NOT @blank(id) GROUP BY id
