WITH aged AS (
    SELECT e.*, dob, v.event_date AS v1_date, (e.event_date - dob) / 365.2425::DOUBLE AS age_by_date
    FROM event_spine e
    JOIN subject_roster USING (subject)
    LEFT JOIN event_spine v ON v.subject = e.subject AND v.event = 'V1'
)
SELECT subject, sub_event, site,
    CASE WHEN event_date < dob THEN 'before_birth' WHEN event_date > DATE '2022-02-04' THEN 'in_the_future'
        WHEN event_date < v1_date THEN 'before_v1' WHEN abs(event_age - age_by_date) > 0.5 THEN 'age_differs'
    END AS problem,
    event_date, event_age, age_by_date
FROM aged
WHERE problem IS NOT NULL
