WITH declared AS (
    SELECT clean_pin, inst, sum(item_count)::BIGINT AS declared_items,
        sum(raw_score) FILTER (isfinite(raw_score)) AS declared_score
    FROM (SELECT DISTINCT * EXCLUDE (uploaded_at) FROM parsed_scores WHERE item_count IS NOT NULL)
    GROUP BY ALL
), found AS (
    SELECT clean_pin, inst, count(*) AS found_items, sum(score) FILTER (isfinite(score)) AS found_score
    FROM (SELECT DISTINCT * EXCLUDE (uploaded_at) FROM pinned_items)
    GROUP BY ALL
)
SELECT clean_pin AS pin, inst,
    CASE WHEN found_items IS NULL THEN 'no_items' WHEN declared_items IS NULL THEN 'no_score'
        WHEN declared_items != found_items THEN 'count_differs'
        WHEN abs(declared_score - found_score) > 0.000001 THEN 'score_differs' END AS problem,
    declared_items, found_items, declared_score, found_score
FROM declared
FULL JOIN found USING (clean_pin, inst)
WHERE clean_pin IS NOT NULL AND NOT @blank(inst) AND problem IS NOT NULL
