WITH named AS (
    SELECT source_db, if(source_db = 'child', subject_id, child_id) AS typed
    FROM youth_export
    WHERE source_db IN ('child', 'parent') AND event_name = 'visit_1_arm_1'
)
SELECT @trim(typed) AS subject, if(min(source_db) != max(source_db), 'both', min(source_db) || '_only') AS side,
    count(*) FILTER (source_db = 'child') AS child_records, count(*) FILTER (source_db = 'parent') AS parent_records
FROM named
WHERE NOT @blank(typed) AND NOT contains(typed, '_')
GROUP BY 1
