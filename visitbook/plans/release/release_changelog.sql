WITH visits AS (
    SELECT dataset, tier, subject, event, count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows
    FROM (
        SELECT dataset, tier, subject, event, true AS is_old FROM published_rows WHERE snapshot_date = DATE '2021-11-19'
        UNION ALL
        SELECT *, false FROM released_visits
    )
    GROUP BY ALL
)
SELECT dataset, tier, subject, event,
    CASE WHEN sum(old_rows) OVER own = 0 THEN 'subject_added' WHEN sum(new_rows) OVER own = 0 THEN 'subject_removed'
        WHEN old_rows = 0 THEN 'visit_added' WHEN new_rows = 0 THEN 'visit_removed' ELSE 'rows_changed' END AS change,
    old_rows, new_rows
FROM visits
WINDOW own AS (PARTITION BY dataset, tier, subject)
QUALIFY old_rows != new_rows
