-- Trimmed pairs of ids, without those that were paired by mistake.
WITH pairs AS (SELECT @trim(left_id) AS one, @trim(right_id) AS other FROM crosswalks WHERE kind = 'alias')
SELECT *
FROM pairs
WHERE NOT EXISTS (SELECT 1 FROM corrections WHERE kind = 'not_alias' AND (subject = one OR subject = other))
