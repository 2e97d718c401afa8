WITH statuses AS (
    SELECT subject, sub_event, map(list(instrument), list(status)) AS of_each FROM adult_coverage GROUP BY ALL
)
SELECT subject, sub_event, event, record_id, d.site, sex, race, ethnic_group, family_id,
    (SELECT min(youth_id) FROM alias_crosswalk WHERE adult_id = subject) AS alias_id,
    event_date, event_age, days_from_baseline, age_months, quarter_date, pin, imaging,
    of_each['battery'] AS status_battery, of_each['cognitive'] AS status_cognitive, of_each['q'] AS status_q,
    of_each['interview'] AS status_interview
FROM event_spine
JOIN statuses USING (subject, sub_event)
JOIN demographics_harmonize d USING (subject)
JOIN family_lookup USING (subject)
JOIN event_timing USING (subject, sub_event)
LEFT JOIN imaging_availability USING (subject, event)
