WITH usable AS (
    SELECT left(@trim(subject_id), 10) AS subject,
        if(regexp_full_match(@trim(visit), '\d+'), 'V', '') || @tidy(visit) AS event,
        coalesce(contains(assessment, 'VERBAL'), false) AS verbal, *
    FROM test_records
    WHERE source = 'q' AND @number(unusable) IS DISTINCT FROM 1 AND NOT contains(upper(subject_id), 'CC')
), tiered AS (
    SELECT tier, hidden, study, subject, event, row_no, subject_id, visit, assessment, unusable, age, test_date,
        examiner,
        if(verbal, verbal_total, NULL) AS verbal_total, if(verbal, verbal_delay, NULL) AS verbal_delay,
        if(verbal, NULL, matrix_raw) AS matrix_raw, if(verbal, NULL, matrix_scaled) AS matrix_scaled
    FROM usable
    JOIN (SELECT DISTINCT subject, study FROM event_spine) USING (subject)
    ANTI JOIN withdrawn_visits USING (subject, event)
    JOIN tier_policy ON dataset = 'q'
    WHERE study = if(verbal, 'adult', 'youth')
)
SELECT tier, study, subject, event, row_no, @shown(tier, hidden, study, subject, event, row_no) FROM tiered
