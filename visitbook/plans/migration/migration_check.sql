SELECT 'old_rows' AS measure, count(*) AS n FROM adult_export
UNION ALL SELECT 'new_rows', count(*) FROM adult_migrated
UNION ALL SELECT 'columns_old_only', count(*) FROM migration_schema_diff WHERE side = 'old_only'
UNION ALL SELECT 'columns_new_only', count(*) FROM migration_schema_diff WHERE side = 'new_only'
UNION ALL SELECT 'keys_old_only', count(*) FROM migration_key_diff WHERE side = 'old_only'
UNION ALL SELECT 'keys_new_only', count(*) FROM migration_key_diff WHERE side = 'new_only'
UNION ALL SELECT 'value_cells', count(*) FROM migration_cell_diff WHERE kind = 'value'
UNION ALL SELECT 'note_cells', count(*) FROM migration_cell_diff WHERE kind = 'note'
UNION ALL SELECT 'fields_old_only', count(*) FROM dictionary_diff WHERE change = 'old_only'
UNION ALL SELECT 'fields_new_only', count(*) FROM dictionary_diff WHERE change = 'new_only'
UNION ALL SELECT 'attributes_changed', count(*) FROM dictionary_diff WHERE change = 'changed'
