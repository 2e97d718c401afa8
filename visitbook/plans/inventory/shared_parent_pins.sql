SELECT parent_pin, count(DISTINCT subject) AS children, count(*) AS visits,
    first(subject ORDER BY abs(gap_days) NULLS LAST, subject) AS closest_subject,
    min(abs(gap_days)) AS smallest_gap, max(abs(gap_days)) AS largest_gap
FROM parent_child_battery_gap
WHERE parent_found
GROUP BY parent_pin
HAVING children >= 2
