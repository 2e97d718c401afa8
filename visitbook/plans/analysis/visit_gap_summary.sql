WITH days AS (
    SELECT unnest(['days_v2', 'days_cr', 'gap_days']) AS measure, unnest([days_v2, days_cr, gap_days])::DOUBLE AS x
    FROM visit_timing
    WHERE has_both
)
SELECT measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS minimum,
    quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.1) AS p10, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90,
    quantile_cont(x, 0.95) AS p95, max(x) AS maximum
FROM (SELECT unnest(['days_v2', 'days_cr', 'gap_days']) AS measure)
LEFT JOIN days USING (measure)
GROUP BY measure
