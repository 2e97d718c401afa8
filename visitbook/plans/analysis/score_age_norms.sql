-- Regressing on age, and then on what age leaves of its square, gives the same fit as regressing on both at once.
WITH aged AS (
    SELECT pin, inst, study, event_age, t_score, event_age - avg(event_age) OVER tests AS u
    FROM first_scores
    JOIN event_spine USING (pin)
    WHERE t_score IS NOT NULL AND event_age IS NOT NULL
    WINDOW tests AS (PARTITION BY study, inst)
    QUALIFY count(*) OVER tests >= 10 AND count(DISTINCT event_age) OVER tests >= 3
), lined AS (
    SELECT *, regr_intercept(t_score, u) OVER tests + u * regr_slope(t_score, u) OVER tests AS line,
        u * u - regr_intercept(u * u, u) OVER tests - u * regr_slope(u * u, u) OVER tests AS bend
    FROM aged
    WINDOW tests AS (PARTITION BY study, inst)
), fitted AS (
    SELECT pin, inst, study, event_age, t_score,
        line + bend * regr_slope(t_score, bend) OVER (PARTITION BY study, inst) AS expected_t
    FROM lined
), spread AS (
    SELECT *, sqrt(sum(pow(t_score - expected_t, 2)) OVER tests / (count(*) OVER tests - 3)) AS s
    FROM fitted
    WINDOW tests AS (PARTITION BY study, inst)
)
SELECT * EXCLUDE (s), if(s < 0.000001, NULL, 50 + 10 * (t_score - expected_t) / s) AS corrected_t FROM spread
