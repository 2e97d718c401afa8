WITH statuses AS (
    SELECT subject, event, map(list(instrument), list(status)) AS of_each
    FROM (SELECT * FROM youth_coverage UNION ALL SELECT * FROM youth_interview_coverage)
    GROUP BY ALL
)
SELECT subject, event, s.db_source, s.record_id, parent_record_id, d.site, sex, race, ethnic_group, family_id,
    parent_at_visit, (SELECT min(adult_id) FROM alias_crosswalk WHERE youth_id = parent_at_visit) AS parent_alias_id,
    s.event_date, @even(100 * s.event_age) / 100 AS event_age, days_from_baseline, age_months, quarter_date, pin,
    parent_pin, gap_days, imaging,
    of_each['battery'] AS status_battery, of_each['battery_parent'] AS status_battery_parent,
    of_each['cognitive'] AS status_cognitive, of_each['task'] AS status_task, of_each['q'] AS status_q,
    of_each['interview_t'] AS status_interview_t, of_each['interview_p'] AS status_interview_p,
    of_each['mood_t'] AS status_mood_t, of_each['mood_p'] AS status_mood_p
FROM event_spine s
JOIN statuses USING (subject, event)
JOIN demographics_harmonize d USING (subject)
JOIN family_lookup USING (subject)
JOIN event_timing USING (subject, sub_event)
LEFT JOIN child_parent_events USING (subject, event)
LEFT JOIN parent_child_battery_gap USING (subject, event)
LEFT JOIN imaging_availability USING (subject, event)
