SELECT clean_pin AS pin, count(DISTINCT (study, site)) AS places, count(*) AS row_count,
    min(finished) AS first_finished, max(finished) AS last_finished
FROM parsed_scores
WHERE regexp_full_match(clean_pin, 'SY[AD]\d{7}_(V1|V2|V3|CR)')
GROUP BY clean_pin
HAVING places > 1
