WITH released(source_db, dataset) AS (
    VALUES ('adult', 'adult_export'), ('child', 'child_teen_exports'), ('teen', 'child_teen_exports'),
        ('parent', 'parent_export'), ('adult_interview', 'adult_interviews'), ('youth_interview', 'youth_interviews'),
        ('q', 'q_tests')
), released_columns AS (
    SELECT 'adult_export' AS dataset, column_name FROM (DESCRIBE FROM release_adult_export)
    UNION SELECT 'child_teen_exports', column_name FROM (DESCRIBE FROM release_child_teen_exports)
    UNION SELECT 'parent_export', column_name FROM (DESCRIBE FROM release_parent_export)
    UNION SELECT 'adult_interviews', column_name FROM (DESCRIBE FROM release_adult_interviews)
    UNION SELECT 'q_tests', column_name FROM (DESCRIBE FROM release_q_tests)
    UNION SELECT 'youth_interviews', column_name
        FROM (DESCRIBE SELECT * EXCLUDE (mood_answers, item_answers) FROM release_youth_interviews)
    UNION SELECT 'youth_interviews', column_name FROM (DESCRIBE SELECT COLUMNS('^(mood|item)_') FROM youth_interviews)
), field_columns AS (
    SELECT dataset, split_part(column_name, '___', 1) AS field_name,
        string_agg(column_name, ',' ORDER BY column_name) AS column_names
    FROM released_columns
    GROUP BY ALL
)
SELECT tier, DATE '2022-02-04' AS snapshot_date, r.dataset, source_db, nullif(d.field_name, '') AS field_name,
    nullif(form_name, '') AS form_name, nullif(section_header, '') AS section_header,
    nullif(field_type, '') AS field_type, nullif(field_label, '') AS field_label, nullif(choices, '') AS choices,
    nullif(branching_logic, '') AS branching_logic, nullif(field_annotation, '') AS field_annotation,
    d.withheld IS NOT DISTINCT FROM 'y' AS withheld,
    if(tier = 'open' AND d.withheld = 'y', NULL, column_names) AS column_names
FROM data_dictionary d
JOIN released r ON r.source_db = d.dataset
LEFT JOIN field_columns c ON c.dataset = r.dataset AND c.field_name = d.field_name,
    (VALUES ('open'), ('restricted')) tiers(tier)
