WITH parent_rows AS (
    SELECT e.subject, r.event, @tidy(b.parent_id) AS parent_at_v1, r.source_db, r.record_id, r.event_name
    FROM child_and_parent_rows r
    LEFT JOIN youth_export b ON b.source_db = 'parent' AND b.record_id = r.record_id AND b.event_name = 'visit_1_arm_1'
    LEFT JOIN child_parent_events e ON e.parent_record_id = r.record_id AND e.event = r.event
        AND db_source != 'child_only'
    WHERE r.source_db = 'parent'
), tiered AS (
    SELECT tier, hidden, subject, event, parent_at_v1, record_id, event_name, child_id, parent_id, parent_id_dif,
        COLUMNS('^p_c_'), intake_date, covid_dt, covidy_dt, visit, visit2, visit3, visit4, visit7, visit8,
        covid_complete, covid_2_complete, general_note
    FROM parent_rows
    JOIN youth_export USING (source_db, record_id, event_name)
    JOIN tier_policy ON dataset = 'parent'
    WHERE subject IS NOT NULL OR parent_at_v1 IN (SELECT c.subject FROM corrections c WHERE kind = 'extra_parent')
)
SELECT tier, subject, event, parent_at_v1, record_id, @shown(tier, hidden, subject, event, parent_at_v1, record_id)
FROM tiered
