SELECT study, site, event, instrument, count(*) FILTER (status = 'YES') AS found,
    count(*) FILTER (status = 'YES BUT') AS found_but, count(*) FILTER (status = 'NO') AS missing,
    count(*) FILTER (status IN ('NE', 'NE AGE')) AS not_expected, count(*) FILTER (status LIKE 'SEE%') AS elsewhere,
    count(*) - found - found_but - missing - not_expected - elsewhere AS excused
FROM (
    SELECT 'adult' AS study, subject, event, instrument, status FROM adult_coverage
    UNION ALL
    SELECT 'youth', * FROM youth_coverage
)
JOIN subject_roster USING (subject)
WHERE site IS NOT NULL
GROUP BY study, site, event, instrument
