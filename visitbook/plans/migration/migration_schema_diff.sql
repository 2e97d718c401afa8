WITH one_sided AS (
    SELECT column_name, if(o.column_type IS NULL, 'new_only', 'old_only') AS side
    FROM (DESCRIBE adult_export) o
    FULL JOIN (DESCRIBE adult_migrated) n USING (column_name)
    WHERE o.column_type IS NULL OR n.column_type IS NULL
)
SELECT column_name, side, count(@tidy(value)) AS filled_cells, (SELECT count(*) FROM adult_export) AS old_rows,
    (SELECT count(*) FROM adult_migrated) AS new_rows
FROM one_sided
LEFT JOIN (SELECT * FROM adult_cells UNION ALL SELECT * FROM migrated_cells) USING (column_name)
GROUP BY column_name, side
