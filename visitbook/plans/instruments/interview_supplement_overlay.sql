WITH joined AS (
    SELECT record_id, left(column_name, 4) AS kind,
        string_agg(coalesce(answer, ''), '|' ORDER BY column_name) AS answers
    FROM interview_answers
    GROUP BY ALL
)
SELECT p.* EXCLUDE (mood_record_id), m.answers AS mood_answers, i.answers AS item_answers
FROM paired_interviews p
JOIN joined m ON m.kind = 'mood' AND m.record_id = p.mood_record_id
JOIN joined i ON i.kind = 'item' AND i.record_id = p.record_id
