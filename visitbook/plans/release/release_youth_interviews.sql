WITH policy AS (SELECT tier, hidden FROM tier_policy WHERE dataset = 'youth_interview'),
joined AS (
    SELECT tier, record_id, left(column_name, 4) AS kind,
        string_agg(if(list_contains(hidden, column_name), '', coalesce(answer, '')),
            '|' ORDER BY column_name) AS answers
    FROM interview_answers, policy
    GROUP BY ALL
), kept AS (
    SELECT *
    FROM (SELECT left(pin, 10) AS subject, @after(pin) AS event, * FROM paired_interviews)
    ANTI JOIN withdrawn_visits USING (subject, event)
    WHERE subject IN (SELECT subject FROM event_spine WHERE study = 'youth')
)
SELECT m.tier, pin, patienttype, subject, nullif(event, '') AS event, k.record_id,
    if(list_contains(hidden, 'patientid'), NULL, nullif(patientid, '')) AS patientid,
    if(list_contains(hidden, 'dateofinterview'), NULL, nullif(dateofinterview, '')) AS dateofinterview,
    if(list_contains(hidden, 'additionalinfo'), NULL, nullif(additionalinfo, '')) AS additionalinfo,
    m.answers AS mood_answers, i.answers AS item_answers
FROM kept k
JOIN joined m ON m.kind = 'mood' AND m.record_id = k.mood_record_id
JOIN joined i ON i.kind = 'item' AND i.record_id = k.record_id AND i.tier = m.tier
JOIN policy p ON p.tier = m.tier
