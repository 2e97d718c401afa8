-- One row per youth interview and answer column.
SELECT record_id, column_name, answer
FROM youth_interviews UNPIVOT INCLUDE NULLS (answer FOR column_name IN (COLUMNS('^(mood|item)_')))
