SELECT DISTINCT @trim(left_id) AS subject, string_split(@trim(right_id), '_')[2] AS event, @trim(right_id) AS label
FROM crosswalks
WHERE kind = 'scan' AND contains(right_id, '_')
