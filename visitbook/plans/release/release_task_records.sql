SELECT subject, event, row_no, nullif(cc, '') AS cc, nullif(age, '') AS age, nullif(examiner, '') AS examiner,
    nullif(accuracy, '') AS accuracy, nullif(median_rt, '') AS median_rt
FROM (SELECT @trim(subject_id) AS subject, @tidy(visit) AS event, * FROM test_records)
ANTI JOIN withdrawn_visits USING (subject, event)
WHERE source = 'task' AND @number(unusable) = 0 AND subject IN (SELECT subject FROM event_spine WHERE study = 'youth')
