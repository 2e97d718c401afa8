SELECT DISTINCT subject, @trim(right_id) AS family
FROM subject_roster
JOIN crosswalks ON pseudo_guid = @trim(left_id)
WHERE kind = 'family' AND NOT @blank(right_id)
