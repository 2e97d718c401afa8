SELECT nullif(study, '') AS study, nullif(site, '') AS site, split_part(clean_pin, '_', 1) AS subject,
    @after(clean_pin) AS event, clean_pin AS pin, nullif(device_id, '') AS device_id,
    if(inst = 'Shape Natch`v2', 'Shape Match v2', nullif(inst, '')) AS inst, nullif(item_id, '') AS item_id, item_order,
    nullif(response, '') AS response, score, response_time
FROM pinned_items i
WHERE clean_pin IN (SELECT id FROM release_allowlist WHERE kind = 'pin') AND NOT coalesce(
    (i.study = 'adult' AND i.inst = 'School Worries 8-17') OR (i.study = 'youth' AND i.inst = 'Daily Outlook 18+'),
        false
)
