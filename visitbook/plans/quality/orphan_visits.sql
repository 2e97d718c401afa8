SELECT instrument, h.subject, h.event, w.subject IS NOT NULL AS withdrawn
FROM (SELECT instrument, subject, event FROM presence_index UNION SELECT 'scan', subject, event FROM scan_sessions) h
LEFT JOIN withdrawn_visits w ON w.subject = h.subject AND w.event = h.event
WHERE h.subject IN (SELECT subject FROM event_spine)
    AND NOT EXISTS (SELECT 1 FROM event_spine s WHERE s.subject = h.subject AND s.event = h.event)
