WITH cleaned AS (
    SELECT record_id, event_name, column_name,
        if(regexp_matches(column_name, 'note|other|des|satisf'), 'note', 'value') AS kind,
        regexp_replace(@tidy(o.value), '[\r\n]', '', 'g') AS old_value,
        regexp_replace(@tidy(n.value), '[\r\n]', '', 'g') AS new_value
    FROM adult_cells o
    JOIN migrated_cells n USING (record_id, event_name, column_name)
    WHERE NOT contains(column_name, 'complete')
)
SELECT * EXCLUDE (x, y)
FROM (SELECT *, @number(old_value) AS x, @number(new_value) AS y FROM cleaned)
WHERE CASE WHEN x IS NULL OR y IS NULL THEN old_value IS DISTINCT FROM new_value
    WHEN column_name IN ('age', 'age_v2', 'age_v3', 'age_v6', 'insulin', 'creatinine', 'potassium', 'cholesterol')
        THEN floor(@even(10 * x) / 10) != floor(@even(10 * y) / 10)
    ELSE x != y END
