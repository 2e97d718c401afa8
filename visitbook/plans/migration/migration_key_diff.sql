SELECT record_id, event_name, min(side) AS side,
    count(@tidy(value)) FILTER (NOT contains(column_name, 'complete')) AS filled_cells
FROM (SELECT *, 'old_only' AS side FROM adult_cells UNION ALL SELECT *, 'new_only' FROM migrated_cells)
GROUP BY record_id, event_name
HAVING count(DISTINCT side) = 1
