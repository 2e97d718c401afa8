SELECT subject, event, count(*) AS row_count, count(DISTINCT inst) AS tests, min(finished) AS first_finished,
    max(uploaded_at) AS last_uploaded
FROM parsed_scores
WHERE subject != '' AND event IN ('V1', 'V2', 'V3', 'CR')
GROUP BY ALL
