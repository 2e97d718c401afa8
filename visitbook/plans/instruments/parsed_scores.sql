-- The battery scores with their clean pin, its two sides, and the time of finishing.
WITH spaced AS (
    SELECT *, regexp_replace(@trim(date_finished), ' +', ' ') AS typed,
        regexp_replace(upper(@tidy(pin)), '[ \t\r\n]*_[ \t\r\n]*', '_') AS clean_pin
    FROM battery_scores
), pieces AS (
    SELECT *, list_transform(regexp_extract_all(typed, '\d+'), lambda digits: try_cast(digits AS INTEGER)) AS n,
        CASE WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d \d\d?:\d\d(:\d\d)?') THEN [n[1], n[2], n[3]]
            WHEN regexp_full_match(typed, '\d\d?/\d\d?/\d{4} \d\d?:\d\d(:\d\d)?') THEN [n[3], n[1], n[2]]
            WHEN regexp_full_match(typed, '\d\d?/\d\d?/\d\d \d\d?:\d\d(:\d\d)?') THEN [2000 + n[3], n[1], n[2]]
        END AS ymd
    FROM spaced
)
SELECT * EXCLUDE (typed, n, ymd), string_split(clean_pin, '_')[1] AS subject, @after(clean_pin) AS event,
    CASE WHEN ymd[1] NOT IN (0, 2929) AND n[4] < 24 AND n[5] < 60 AND coalesce(n[6], 0) < 60 THEN
        try(make_date(ymd[1], ymd[2], ymd[3])) + to_seconds(n[4] * 3600 + n[5] * 60 + coalesce(n[6], 0))
    END AS finished
FROM pieces
