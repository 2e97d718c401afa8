SELECT subject, event, record_id, event_date,
    if(event = 'Covid', (event_date - dob) / 365.2425::DOUBLE, recorded_age) AS event_age, registration
FROM teen_rows
JOIN subject_roster USING (source_db, record_id)
ANTI JOIN withdrawn_visits USING (subject, event)
WHERE NOT placeholder
