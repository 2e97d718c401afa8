SELECT study, site, finished::DATE AS test_day, count(*) AS row_count, count(*) FILTER (delay > 14) AS late_rows,
    max(delay) AS max_delay_days
FROM (SELECT *, floor((epoch_us(uploaded_at) - epoch_us(finished)) / 86400e6)::BIGINT AS delay FROM parsed_scores)
WHERE finished IS NOT NULL
GROUP BY ALL
