-- Each adult sub-event beside the export row that gave it.
SELECT e.subject, e.sub_event, e.event, e.event_date, e.registration, x.*
FROM adult_events e
JOIN adult_export x ON x.record_id = e.record_id AND x.event_name = CASE e.sub_event
    WHEN '1.V1' THEN 'visit_1_arm_1' WHEN '2.F1' THEN 'follow_up_1_arm_1' WHEN '3.V2' THEN 'visit_2_arm_1'
    WHEN '4.F2' THEN 'follow_up_2_arm_1' WHEN '5.F3' THEN 'follow_up_3_arm_1' WHEN '6.A' THEN 'actigraphy_arm_1'
    WHEN '7.Covid1' THEN 'covid_arm_1' WHEN '8.Covid2' THEN 'covid_arm_1'
    WHEN '9.Covid Remote' THEN 'covid_remote_arm_1' ELSE e.sub_event END
