SELECT source_db, record_id, event_name, height,
    replace(replace(trim(replace(height, '"', ''''), ''''), ' ', ''), '''', '"') AS clean_height
FROM youth_export
WHERE NOT @blank(height)
