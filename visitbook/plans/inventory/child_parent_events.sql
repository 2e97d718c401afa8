WITH children AS (
    SELECT r.subject, x.*
    FROM subject_roster r
    JOIN child_and_parent_rows x USING (source_db, record_id)
    WHERE NOT placeholder
), parents AS (
    SELECT r.subject, x.*
    FROM subject_roster r
    JOIN child_and_parent_rows x ON x.source_db = 'parent' AND x.record_id = r.parent_record_id
    WHERE NOT placeholder
), linked AS (
    SELECT subject, event,
        CASE WHEN p.record_id IS NULL THEN 'child_only' WHEN c.record_id IS NULL THEN 'parent_only'
            ELSE 'parentandchild' END AS db_source,
        coalesce(c.event_date, p.event_date) AS event_date, c.event_age AS recorded_age,
        coalesce(c.registration, p.registration) AS registration, @tidy(p.parent_id_dif) AS other_parent
    FROM children c
    FULL JOIN parents p USING (subject, event)
)
SELECT subject, event, db_source, record_id, parent_record_id, event_date,
    coalesce(recorded_age, (event_date - dob) / 365.2425::DOUBLE) AS event_age, registration,
    if(db_source = 'child_only', NULL, coalesce(other_parent, parent_at_v1)) AS parent_at_visit
FROM linked
JOIN subject_roster USING (subject)
ANTI JOIN withdrawn_visits USING (subject, event)
