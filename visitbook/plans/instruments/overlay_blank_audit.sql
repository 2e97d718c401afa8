WITH cells AS (
    SELECT b.column_name, @blank(b.answer) AS was_blank, @blank(a.answer) AS is_blank
    FROM paired_interviews p
    JOIN interview_answers b ON b.record_id = p.record_id
    JOIN interview_answers a ON a.column_name = b.column_name
        AND a.record_id = if(starts_with(b.column_name, 'mood_'), p.mood_record_id, p.record_id)
    WHERE origin = 'both'
)
SELECT column_name, count(*) FILTER (was_blank) AS blanks_before, count(*) FILTER (is_blank) AS blanks_after,
    count(*) FILTER (was_blank AND NOT is_blank) AS filled, count(*) FILTER (is_blank AND NOT was_blank) AS emptied
FROM (SELECT column_name FROM (DESCRIBE youth_interviews) WHERE regexp_matches(column_name, '^(mood|item)_'))
LEFT JOIN cells USING (column_name)
GROUP BY column_name
