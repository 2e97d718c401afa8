WITH opened AS (
    SELECT * EXCLUDE (tier, record_id) FROM release_adult_export WHERE tier = 'open' AND event IN ('Covid', 'CR')
), cells AS (
    SELECT * FROM opened UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (subject, event))))
)
SELECT subject, event, column_name, field_name, form_name, value
FROM cells
JOIN data_dictionary ON dataset = 'adult' AND field_name = split_part(column_name, '___', 1)
WHERE (form_name ILIKE '%covid%' OR contains(field_name, 'rt_screen')) AND form_name NOT ILIKE '%register%'
    AND withheld IS DISTINCT FROM 'y'
