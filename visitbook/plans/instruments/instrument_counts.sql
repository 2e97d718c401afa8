SELECT study, event, inst, count(*) AS row_count, count(DISTINCT subject) AS subjects,
    row_number() OVER (PARTITION BY study, event ORDER BY count(*) DESC, inst NULLS LAST) AS position
FROM parsed_scores
GROUP BY study, event, inst
