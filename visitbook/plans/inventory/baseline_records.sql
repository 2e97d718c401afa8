-- The V1 row of every record in the adult, child and teen databases.
SELECT 'adult' AS source_db, record_id, subject_id, dob, site, pseudo_guid, gender, age
FROM adult_export
WHERE event_name = 'visit_1_arm_1'
UNION ALL
SELECT source_db, record_id, subject_id, dob, site, pseudo_guid, gender, age
FROM youth_export
WHERE (source_db = 'child' AND event_name = 'visit_1_arm_1') OR (source_db = 'teen' AND event_name = 'visit_arm_1')
