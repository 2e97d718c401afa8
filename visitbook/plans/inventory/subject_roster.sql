WITH kept AS (
    SELECT @trim(subject_id) AS subject, *
    FROM baseline_records
    WHERE starts_with(subject, if(source_db = 'adult', 'SYA', 'SYD'))
        AND NOT regexp_matches(upper(subject), '_|TEST|TRAINING')
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY source_db, record_id) = 1
), parents AS (
    SELECT @trim(child_id) AS child, record_id, @tidy(parent_id) AS parent_at_v1
    FROM youth_export
    WHERE source_db = 'parent' AND event_name = 'visit_1_arm_1'
    QUALIFY row_number() OVER (PARTITION BY child ORDER BY record_id) = 1
)
SELECT subject, source_db, k.record_id, @date(dob) AS dob, @tidy(site) AS site, @tidy(pseudo_guid) AS pseudo_guid,
    p.record_id AS parent_record_id, p.parent_at_v1
FROM kept k
LEFT JOIN parents p ON p.child = if(k.source_db = 'child', k.subject, NULL)
