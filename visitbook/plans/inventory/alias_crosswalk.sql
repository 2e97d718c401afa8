WITH oriented AS (
    SELECT DISTINCT
        CASE WHEN contains(other, 'SYA') THEN other WHEN contains(one, 'SYA') THEN one END AS adult_id,
        CASE WHEN contains(other, 'SYD') THEN other WHEN contains(one, 'SYD') THEN one END AS youth_id
    FROM alias_pairs
)
SELECT *, count(youth_id) OVER (PARTITION BY adult_id) AS youth_ids FROM oriented WHERE adult_id IS NOT NULL
