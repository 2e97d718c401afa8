WITH listed AS (
    SELECT subject, event, count(*) AS votes, max(reason) FILTER (reviewer = 'scan') AS scan_reason,
        max(reason) FILTER (reviewer = 'ethics') AS ethics_reason,
        max(reason) FILTER (reviewer = 'roster') AS roster_reason, max(age) FILTER (reviewer = 'roster') AS listed_age
    FROM exclusion_lists_normalize
    GROUP BY ALL
), visits AS (
    SELECT *, coalesce(event_age, listed_age) AS exact_age
    FROM (SELECT subject, event, event_age, imaging, sessions FROM event_spine JOIN imaging_availability
        USING (subject, event))
    FULL JOIN listed USING (subject, event)
)
SELECT v.subject, v.event,
    CASE WHEN contains(v.subject, 'SYD') THEN 'youth' WHEN contains(v.subject, 'SYA') THEN 'adult'
        ELSE 'pilot' END AS study,
    sessions IS NOT NULL AS in_inventory, imaging, votes, scan_reason, ethics_reason, roster_reason,
    coalesce(imaging IN ('STAGED', 'Behavioral Only'), false) AS release_candidate,
    release_candidate AND votes IS NULL AS releasable, @even(10 * exact_age) / 10 AS age, new_value AS note
FROM visits v
LEFT JOIN latest_corrections c ON c.kind = 'note' AND c.subject = v.subject AND c.event = v.event
