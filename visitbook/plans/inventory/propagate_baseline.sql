SELECT r.record_id, r.event_name, b.record_id IS NOT NULL AS has_baseline, b.subject_id, b.dob, b.pseudo_guid, b.gender,
    b.site, b.racial, b.ethnic
FROM adult_export r
LEFT JOIN adult_export b ON b.record_id = r.record_id AND b.event_name = 'visit_1_arm_1'
