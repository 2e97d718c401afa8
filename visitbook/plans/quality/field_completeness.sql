SELECT event_name, column_name, count(*) - count(value) AS null_cells,
    count(*) FILTER (@trim(value) = '') AS blank_cells,
    count(@tidy(value)) AS filled_cells, count(DISTINCT value) + sign(null_cells) AS distinct_values
FROM adult_cells
GROUP BY event_name, column_name
