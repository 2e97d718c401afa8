-- The rows of the child and the parent database with their event, and whether each is a placeholder.
WITH listed AS (
    SELECT source_db, record_id, event_name, parent_id_dif,
        CASE
            WHEN event_name = 'visit_1_arm_1' THEN ['V1', intake_date, age, visit]
            WHEN event_name = 'follow_up_arm_1' THEN ['F1', intake_date, age, visit4]
            WHEN event_name = 'visit_2_arm_1' THEN ['V2', intake_date, age, visit2]
            WHEN event_name = 'visit_3_arm_1' THEN ['V3', intake_date, age, visit3]
            WHEN event_name = 'covid_2_arm_1' THEN ['Covid2', covidy_dt, covidy_age, visit8, covid_2_complete]
            WHEN event_name = 'covid_arm_1' AND source_db = 'parent' THEN ['Covid', covid_dt, NULL, visit7,
                covid_complete]
            ELSE [event_name]
        END AS facts
    FROM youth_export
    WHERE source_db IN ('child', 'parent')
)
SELECT * EXCLUDE (facts), facts[1] AS event, @date(facts[2]) AS event_date, @number(facts[3]) AS event_age,
    @tidy(facts[4]) AS registration,
    CASE len(facts)
        WHEN 4 THEN registration IS NULL AND NOT (source_db = 'parent' AND event = 'V1')
        WHEN 5 THEN event_date IS NULL AND facts[5] IS NOT DISTINCT FROM '0'
        ELSE false END AS placeholder
FROM listed
