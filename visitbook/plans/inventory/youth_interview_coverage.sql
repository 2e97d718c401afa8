WITH cells AS (
    SELECT *, unnest(['interview_t', 'interview_p', 'mood_t', 'mood_p']) AS instrument,
        unnest(['T', 'P', 'T', 'P']) AS informant, unnest([false, false, true, true]) AS mood
    FROM youth_event_sources
), started AS (
    SELECT subject, event, instrument, informant, teen,
        CASE
            WHEN EXISTS (
                SELECT 1 FROM usable_interviews i WHERE i.pin = c.pin AND i.informant = c.informant
                    AND supplement = mood
            ) THEN 'YES'
            WHEN informant = 'T' AND event_age < 12 THEN 'NE AGE'
            WHEN mood AND event_date < DATE '2020-08-01' THEN 'NE'
            ELSE 'NO'
        END AS s2,
        misscat___5 = '1' AND (teen OR if(informant = 'T', missint___1, missint___2) = '1') AS declared
    FROM cells c
)
SELECT subject, event, instrument,
    CASE WHEN event NOT IN ('V1', 'V2', 'V3') THEN 'NE' WHEN teen AND informant = 'P' THEN 'NE AGE'
        WHEN declared AND s2 = 'NO' THEN 'NE PM' WHEN declared AND s2 = 'YES' THEN 'YES BUT' ELSE s2 END AS status
FROM started
