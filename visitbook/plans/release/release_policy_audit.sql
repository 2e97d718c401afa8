WITH cells AS (
    SELECT 'adult' AS dataset, column_name, value FROM adult_cells
    UNION ALL
    SELECT 'adult_migrated', column_name, value FROM migrated_cells
    UNION ALL
    SELECT source_db, name, value
    FROM (UNPIVOT youth_export ON * EXCLUDE (record_id, source_db))
    WHERE source_db IN ('child', 'parent', 'teen')
    UNION ALL
    SELECT 'adult_interview', name, value FROM (UNPIVOT adult_interviews ON *)
    UNION ALL
    SELECT 'youth_interview', name, value FROM (UNPIVOT youth_interviews ON * EXCLUDE (record_id))
    UNION ALL
    SELECT source, name, value FROM (UNPIVOT test_records ON * EXCLUDE (row_no, source)) WHERE source = 'q'
), headers AS (
    SELECT 'adult' AS dataset, column_name FROM (DESCRIBE adult_export)
    UNION ALL SELECT 'adult_migrated', column_name FROM (DESCRIBE adult_migrated)
    UNION ALL SELECT unnest(['child', 'parent', 'teen']), column_name FROM (DESCRIBE youth_export)
    UNION ALL SELECT 'adult_interview', column_name FROM (DESCRIBE adult_interviews)
    UNION ALL SELECT 'youth_interview', column_name FROM (DESCRIBE youth_interviews)
    UNION ALL SELECT 'q', column_name FROM (DESCRIBE test_records)
), per_column AS (
    SELECT dataset, column_name, split_part(column_name, '___', 1) AS field_name, count(@tidy(value)) AS filled
    FROM headers
    LEFT JOIN cells USING (dataset, column_name)
    GROUP BY ALL
)
SELECT dataset, field_name, count(column_name) AS matched_columns, coalesce(sum(filled), 0)::BIGINT AS filled_cells,
    matched_columns = 0 AS unmatched
FROM data_dictionary
LEFT JOIN per_column USING (dataset, field_name)
WHERE withheld = 'y'
GROUP BY dataset, field_name
