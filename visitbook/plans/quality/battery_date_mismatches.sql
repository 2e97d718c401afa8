SELECT v.subject, v.event, v.site, first_finished::DATE - v.event_date AS days_after_visit,
    first(o.event ORDER BY abs(first_finished::DATE - o.event_date), o.event) AS closest_event
FROM event_spine v
JOIN presence_index p ON p.instrument = 'battery' AND p.subject || '_' || p.event = v.pin
JOIN event_spine o ON o.subject = v.subject AND o.pin IS NOT NULL AND o.event_date IS NOT NULL
WHERE abs(days_after_visit) > 14
GROUP BY ALL
