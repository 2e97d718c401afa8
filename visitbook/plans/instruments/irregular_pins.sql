SELECT coalesce(clean_pin, '') AS pin,
    CASE WHEN clean_pin IS NULL THEN 'blank' WHEN event IS NULL THEN 'no_event'
        WHEN NOT regexp_full_match(subject, 'SY[AD]\d{7}') THEN 'bad_subject'
        WHEN event NOT IN ('V1', 'V2', 'V3', 'CR') THEN 'odd_event' END AS problem,
    CASE WHEN contains(clean_pin, 'X3') THEN 'V3' WHEN regexp_matches(clean_pin, '[XV]2') THEN 'V2'
        WHEN contains(clean_pin, 'X1') THEN 'V1' END AS guessed_event,
    count(*) AS row_count, min(finished) AS first_finished
FROM parsed_scores
WHERE problem IS NOT NULL
GROUP BY ALL
