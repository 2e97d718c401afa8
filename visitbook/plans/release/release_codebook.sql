WITH opened AS (
    SELECT 'adult' AS dataset, * FROM release_adult_export
    UNION ALL BY NAME SELECT source_db AS dataset, * FROM release_child_teen_exports
    UNION ALL BY NAME SELECT 'parent' AS dataset, * FROM release_parent_export
    UNION ALL BY NAME SELECT 'adult_interview' AS dataset, * FROM release_adult_interviews
), cells AS (
    SELECT dataset, column_name, answer
    FROM opened UNPIVOT INCLUDE NULLS (answer FOR column_name IN (COLUMNS(* EXCLUDE (dataset, tier, record_id))))
    WHERE tier = 'open'
    UNION ALL
    SELECT 'youth_interview', column_name, answer
    FROM (SELECT pin, patienttype, unnest([record_id, mood_record_id]) AS id, unnest(['item', 'mood']) AS kind
        FROM paired_interviews)
    SEMI JOIN release_youth_interviews USING (pin, patienttype)
    JOIN interview_answers ON record_id = id AND left(column_name, 4) = kind
    UNION ALL
    SELECT 'youth_interview', unnest(['patienttype', 'k_unusable']), unnest([patienttype, k_unusable])
    FROM youth_interviews
    SEMI JOIN release_youth_interviews USING (record_id)
), labels AS (
    SELECT dataset, field_name, split_part(entry, ',', 1) AS front, regexp_extract(entry, ',(.*)', 1) AS back
    FROM (SELECT dataset, field_name, unnest(string_split(choices, '|')) AS entry FROM data_dictionary)
)
SELECT c.dataset, column_name, @tidy(answer) AS code, @trim(back) AS label, count(*) AS row_count
FROM cells c
JOIN data_dictionary d ON d.dataset = c.dataset AND d.field_name = column_name
LEFT JOIN labels l ON l.dataset = c.dataset AND l.field_name = column_name AND @trim(front) = @tidy(answer)
WHERE field_type = 'radio' AND withheld IS DISTINCT FROM 'y'
GROUP BY ALL
