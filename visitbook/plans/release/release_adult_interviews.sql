WITH owners AS (
    SELECT study_id, @tidy(subject_id) AS subject FROM adult_interviews WHERE event_name = 'visit_1_arm_1'
), coded AS (
    SELECT CASE event_name WHEN 'visit_1_arm_1' THEN 'V1' WHEN 'visit_2_arm_1' THEN 'V2' ELSE event_name END AS event, *
    FROM adult_interviews
), taken AS (
    SELECT DISTINCT subject, event, study_id
    FROM adult_coverage
    LEFT JOIN owners USING (subject)
    WHERE instrument = 'interview' AND status IN ('YES', 'YES BUT')
), extra AS (
    SELECT subject, event, study_id
    FROM coded
    SEMI JOIN (SELECT subject AS study_id, event FROM corrections WHERE kind = 'extra_interview')
        USING (study_id, event)
    ANTI JOIN taken USING (study_id, event)
    LEFT JOIN owners USING (study_id)
), tiered AS (
    SELECT tier, hidden, k.subject, k.event, c.* EXCLUDE (study_id, event)
    FROM (SELECT * FROM taken UNION ALL SELECT * FROM extra) k
    LEFT JOIN coded c ON c.study_id = k.study_id AND c.event = k.event
    JOIN tier_policy ON dataset = 'adult_interview'
)
SELECT tier, subject, event, @shown(tier, hidden, subject, event) FROM tiered
