WITH pooled AS (
    SELECT subject, sub_event, event, 'adult' AS study, 'adult' AS db_source, record_id, event_date, event_age
    FROM adult_events
    UNION ALL
    SELECT subject, event, event, 'youth', db_source, record_id, event_date, event_age FROM child_parent_events
    UNION ALL
    SELECT subject, event, event, 'youth', 'teen', record_id, event_date, event_age FROM teen_events
)
SELECT subject, sub_event, event, study, db_source, p.record_id, site, event_date, event_age,
    CASE WHEN event IN ('V1', 'V2', if(study = 'adult', 'CR', 'V3')) THEN subject || '_' || event END AS pin
FROM pooled p
JOIN subject_roster USING (subject)
