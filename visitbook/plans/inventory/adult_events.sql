WITH listed AS (
    SELECT record_id, event_name,
        CASE event_name
            WHEN 'visit_1_arm_1' THEN ['1.V1', 'V1', v1_date, age, visit]
            WHEN 'follow_up_1_arm_1' THEN ['2.F1', 'F1', v3_date, age_v3, visit3]
            WHEN 'visit_2_arm_1' THEN ['3.V2', 'V2', v2_date, age_v2, visit2]
            WHEN 'follow_up_2_arm_1' THEN ['4.F2', 'F2', v3_date, age_v3, visit4]
            WHEN 'follow_up_3_arm_1' THEN ['5.F3', 'F3', v3_date, age_v3, visit5]
            WHEN 'actigraphy_arm_1' THEN ['6.A', 'A', v6_startdate, age_v6, visit6]
            WHEN 'covid_arm_1' THEN ['7.Covid1', 'Covid', covid_dt, NULL, visit7, covid_complete]
            WHEN 'covid_remote_arm_1' THEN ['9.Covid Remote', 'CR', rt_covid_dt, NULL, visit9, covid_remote_complete]
            ELSE [event_name, event_name]
        END AS facts
    FROM adult_export
    UNION ALL
    SELECT record_id, event_name, ['8.Covid2', 'Covid', bt_covid_dt, NULL, visit8, covid_2_complete]
    FROM adult_export
    WHERE event_name = 'covid_arm_1' AND contains(visit8, '8')
), parsed AS (
    SELECT subject, facts[1] AS sub_event, facts[2] AS event, record_id, @date(facts[3]) AS event_date,
        if(len(facts) = 6, (event_date - dob) / 365.2425::DOUBLE, @number(facts[4])) AS event_age,
        @tidy(facts[5]) AS registration, facts
    FROM listed
    JOIN subject_roster USING (record_id)
    WHERE source_db = 'adult'
)
SELECT * EXCLUDE (facts)
FROM parsed
ANTI JOIN withdrawn_visits USING (subject, event)
WHERE CASE len(facts)
    WHEN 5 THEN registration IS NOT NULL
    WHEN 6 THEN event_date IS NOT NULL OR facts[6] IS DISTINCT FROM '0'
    ELSE true END
