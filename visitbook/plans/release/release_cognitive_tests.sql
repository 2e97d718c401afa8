SELECT study, subject, event, row_no, nullif(examiner, '') AS examiner, nullif(accuracy, '') AS accuracy,
    nullif(median_rt, '') AS median_rt
FROM (SELECT @trim(subject_id) AS subject, @tidy(visit) AS event, * FROM test_records)
JOIN (SELECT DISTINCT subject, study FROM event_spine) USING (subject)
ANTI JOIN withdrawn_visits USING (subject, event)
WHERE source = 'cognitive' AND @number(unusable) IS DISTINCT FROM 1 AND @blank(cc)
