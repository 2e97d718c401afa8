SELECT nullif(study, '') AS study, nullif(site, '') AS site, subject, event, clean_pin AS pin,
    nullif(device_id, '') AS device_id, if(inst = 'Shape Natch`v2', 'Shape Match v2', nullif(inst, '')) AS inst,
    raw_score, theta, t_score, se, item_count
FROM parsed_scores s
WHERE clean_pin IN (SELECT id FROM release_allowlist WHERE kind = 'pin') AND NOT coalesce(
    (s.study = 'adult' AND s.inst = 'School Worries 8-17') OR (s.study = 'youth' AND s.inst = 'Daily Outlook 18+'),
        false
)
