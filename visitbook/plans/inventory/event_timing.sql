WITH aged AS (
    SELECT s.*, floor(
        12 * (year(event_date) - year(dob)) + month(event_date) - month(dob) + (day(event_date) - day(dob)) / 31
    )::BIGINT AS months
    FROM event_spine s
    JOIN subject_roster USING (subject)
)
SELECT subject, sub_event, event_date - min(event_date) OVER (PARTITION BY subject) AS days_from_baseline,
    if(study = 'adult' AND months > 1260, months - 63, months) AS age_months,
    date_trunc('quarter', event_date - 1)::DATE AS quarter_date,
    if(study = 'adult' AND event_age > 90, 90, event_age) AS capped_age
FROM aged
