WITH answers AS (SELECT * EXCLUDE (uploaded_at), count(*) AS copies FROM pinned_items GROUP BY ALL)
SELECT study, site,
    CASE WHEN NOT regexp_full_match(coalesce(clean_pin, ''), 'SY[AD]\d{7}_(V1|V2|V3|CR)') THEN 'bad_pin'
        WHEN @blank(inst) OR @blank(item_id) THEN 'no_test' ELSE 'accepted' END AS outcome,
    sum(copies)::BIGINT AS received, count(*) AS answers
FROM answers
GROUP BY ALL
