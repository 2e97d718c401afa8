WITH counted AS (
    SELECT site, instrument, count(*) AS total, count(*) FILTER (status = 'NO') AS missing
    FROM (SELECT * FROM youth_coverage UNION ALL SELECT * FROM youth_interview_coverage)
    JOIN event_spine USING (subject, event)
    WHERE event IN ('V1', 'V2', 'V3') AND status NOT IN ('NE', 'NE AGE') AND abs(event_date - DATE '2022-02-04') > 14
        AND site IS NOT NULL
    GROUP BY ALL
)
SELECT *, @even(1000 * missing / total) / 10 AS pct_missing FROM counted
