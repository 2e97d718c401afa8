WITH fields AS (
    SELECT field_name, field_type, list_transform(
        list_transform(string_split(choices, '|'), lambda entry: split_part(entry, ',', 1)), lambda code: @trim(code)
    ) AS codes
    FROM data_dictionary
    WHERE dataset = 'adult'
)
SELECT record_id, event_name, column_name, field_type, value
FROM adult_cells
JOIN fields ON field_name = split_part(column_name, '___', 1)
WHERE NOT @blank(value) AND CASE field_type
    WHEN 'date' THEN @date(value) IS NULL
    WHEN 'number' THEN @number(value) IS NULL
    WHEN 'checkbox' THEN @trim(value) NOT IN ('0', '1')
    WHEN 'radio' THEN NOT coalesce(list_contains(codes, @trim(value)), false) END
