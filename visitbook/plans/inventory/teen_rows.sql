-- The rows of the teen database with their event, and whether each is a placeholder.
WITH listed AS (
    SELECT source_db, record_id, event_name, covid_complete, covid_2_complete,
        CASE event_name
            WHEN 'visit_arm_1' THEN ['V1', intake_date, age, visit_type]
            WHEN 'follow_up_arm_1' THEN ['F1', v3_date, age_v3, visit]
            WHEN 'covid_arm_1' THEN ['Covid', covid_dt, NULL, visit7]
            WHEN 'covid_2_arm_1' THEN ['Covid2', covid18_dt, covid18_age, visit8]
            ELSE [event_name]
        END AS facts
    FROM youth_export
    WHERE source_db = 'teen'
)
SELECT source_db, record_id, event_name, facts[1] AS event, @date(facts[2]) AS event_date,
    @number(facts[3]) AS recorded_age, @tidy(facts[4]) AS registration,
    event_date IS NULL AND coalesce(
        (event = 'Covid' AND covid_complete = '0') OR (registration = '8' AND covid_2_complete = '0'), false
    ) AS placeholder
FROM listed
