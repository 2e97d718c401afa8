SELECT site, count(*) AS adults, count(*) FILTER (days_v2 > 0) AS with_v2, count(*) FILTER (days_cr > 0) AS with_cr,
    count(*) FILTER (has_either) AS with_either, count(*) FILTER (has_both) AS with_both,
    count(*) FILTER (reversed) AS reversed
FROM visit_timing
JOIN subject_roster USING (subject)
GROUP BY site
