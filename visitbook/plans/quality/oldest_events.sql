SELECT row_number() OVER (ORDER BY event_age DESC NULLS LAST, subject, sub_event) AS position,
    subject, sub_event, event_date, event_age, age_months
FROM adult_events
JOIN event_timing USING (subject, sub_event)
QUALIFY position <= 100
