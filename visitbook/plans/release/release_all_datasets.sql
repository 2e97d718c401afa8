WITH planned AS (
    SELECT dataset, unnest(['restricted', 'open']) AS tier
    FROM unnest([
        'inventories', 'adult_export', 'child_teen_exports', 'parent_export', 'adult_interviews', 'youth_interviews',
        'q_tests'
    ]) AS tiered(dataset)
    UNION ALL
    SELECT unnest(['cognitive_tests', 'task_records', 'battery_scores', 'battery_items']), 'open'
)
SELECT dataset, tier, DATE '2022-02-04' AS snapshot_date, count(r.tier) AS row_count,
    count(DISTINCT subject) AS subjects
FROM planned
LEFT JOIN released_visits r USING (dataset, tier)
GROUP BY dataset, tier
