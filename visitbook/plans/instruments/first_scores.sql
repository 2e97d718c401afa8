WITH runs AS (
    SELECT clean_pin, inst, finished, uploaded_at, if(isfinite(raw_score), raw_score, NULL) AS raw,
        if(isfinite(t_score), t_score, NULL) AS t
    FROM parsed_scores
    WHERE clean_pin IS NOT NULL AND NOT @blank(inst)
)
SELECT clean_pin AS pin, inst, finished, raw AS raw_score, t AS t_score,
    count(*) OVER (PARTITION BY clean_pin, inst) AS candidates
FROM runs
QUALIFY row_number() OVER (
    PARTITION BY clean_pin, inst ORDER BY finished NULLS LAST, uploaded_at, t NULLS LAST, raw NULLS LAST
) = 1
