WITH days AS (
    SELECT a.subject, b.days_from_baseline AS days_v2, c.days_from_baseline AS days_cr
    FROM adult_events a
    LEFT JOIN event_timing b ON b.subject = a.subject AND b.sub_event = '3.V2'
    LEFT JOIN event_timing c ON c.subject = a.subject AND c.sub_event = '9.Covid Remote'
    WHERE a.event = 'V1'
)
SELECT *, coalesce(days_v2 > 0 OR days_cr > 0, false) AS has_either,
    coalesce(days_v2 > 0 AND days_cr > 0, false) AS has_both, coalesce(days_v2 > days_cr, false) AS reversed,
    if(has_both, days_cr - days_v2, NULL) AS gap_days
FROM days
