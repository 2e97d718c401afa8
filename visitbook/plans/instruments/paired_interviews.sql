-- The first regular row and the first supplement of each interview, and the record that its mood answers come from.
WITH chosen AS (
    SELECT * FROM usable_interviews QUALIFY record_id = min(record_id) OVER (PARTITION BY pin, informant, supplement)
)
SELECT pin, informant AS patienttype,
    CASE WHEN s.record_id IS NULL THEN 'regular' WHEN r.record_id IS NULL THEN 'supplement' ELSE 'both' END AS origin,
    coalesce(r.record_id, s.record_id) AS record_id, coalesce(r.patientid, pin) AS patientid,
    if(r.record_id IS NULL, s.dateofinterview, r.dateofinterview) AS dateofinterview,
    if(r.record_id IS NULL, 'Mood supplement only', r.additionalinfo) AS additionalinfo,
    coalesce(s.record_id, r.record_id) AS mood_record_id
FROM (SELECT * FROM chosen WHERE NOT supplement) r
FULL JOIN (SELECT * FROM chosen WHERE supplement) s USING (pin, informant)
