SELECT column_name AS question, coalesce(@tidy(value), '(blank)') AS answer, count(*) AS subjects
FROM adult_cells
JOIN (SELECT DISTINCT record_id, event_name, event FROM adult_event_sources) USING (record_id, event_name)
WHERE (event = 'Covid' AND regexp_full_match(column_name, '(bt_)?covid_(tested|positive)'))
    OR (event = 'CR' AND column_name IN ('rt_covid_tested', 'rt_covid_positive'))
GROUP BY ALL
