SELECT instrument, subject, string_agg(event, ',' ORDER BY event) AS events,
    subject IN (SELECT subject FROM flagged_subjects) AS flagged
FROM presence_index
WHERE if(instrument = 'battery', subject NOT IN (SELECT id FROM id_universe),
    subject NOT IN (SELECT subject FROM event_spine))
GROUP BY instrument, subject
