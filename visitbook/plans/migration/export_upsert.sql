SELECT record_id, event_name, if(o.record_id IS NULL, 'inserted', 'updated') AS origin, n.subject_id, n.v1_date, n.age,
    n.glucose, n.general_note, o.legacy_code, n.access_group
FROM adult_migrated n
LEFT JOIN adult_export o USING (record_id, event_name)
UNION ALL
SELECT record_id, event_name, 'kept', subject_id, v1_date, age, glucose, general_note, legacy_code, NULL
FROM adult_export
ANTI JOIN adult_migrated USING (record_id, event_name)
