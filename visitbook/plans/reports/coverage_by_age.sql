WITH visits AS (
    SELECT floor(@even(100 * event_age) / 100)::BIGINT AS age_years, imaging, bool_or(status = 'YES') AS has_data
    FROM event_spine
    JOIN youth_coverage USING (subject, event)
    JOIN imaging_availability USING (subject, event)
    WHERE event_age IS NOT NULL AND instrument IN ('battery', 'battery_parent')
    GROUP BY subject, event, event_age, imaging
)
SELECT scope, age_years, count(*) FILTER (has_data) AS covered, count(*) FILTER (NOT has_data) AS uncovered
FROM (SELECT 'all' AS scope, * FROM visits UNION ALL SELECT 'imaged', * FROM visits WHERE imaging = 'STAGED')
GROUP BY ALL
