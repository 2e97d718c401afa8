-- One row per row of the whole release.
SELECT 'inventories' AS dataset, unnest(['restricted', 'open']) AS tier, subject, event FROM event_spine
UNION ALL SELECT 'adult_export', tier, subject, event FROM release_adult_export
UNION ALL SELECT 'child_teen_exports', tier, subject, event FROM release_child_teen_exports
UNION ALL SELECT 'parent_export', tier, subject, event FROM release_parent_export
UNION ALL SELECT 'adult_interviews', tier, subject, event FROM release_adult_interviews
UNION ALL SELECT 'youth_interviews', tier, subject, event FROM release_youth_interviews
UNION ALL SELECT 'q_tests', tier, subject, event FROM release_q_tests
UNION ALL SELECT 'cognitive_tests', 'open', subject, event FROM release_cognitive_tests
UNION ALL SELECT 'task_records', 'open', subject, event FROM release_task_records
UNION ALL SELECT 'battery_scores', 'open', subject, event FROM release_battery_scores
UNION ALL SELECT 'battery_items', 'open', subject, event FROM release_battery_items
