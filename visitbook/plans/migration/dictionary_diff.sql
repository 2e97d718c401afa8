WITH attributes AS (
    SELECT dataset, field_name, attribute, nullif(
        if(attribute IN ('choices', 'branching_logic', 'field_annotation'), replace(stored, ' ', ''), stored), ''
    ) AS compared
    FROM data_dictionary UNPIVOT INCLUDE NULLS (
        stored FOR attribute IN (form_name, section_header, field_type, choices, branching_logic, field_annotation,
            withheld)
    )
)
SELECT field_name, 'field_name' AS attribute, if(min(dataset) = 'adult', 'old_only', 'new_only') AS change,
    NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM data_dictionary
WHERE dataset IN ('adult', 'adult_migrated')
GROUP BY field_name
HAVING count(*) = 1
UNION ALL
SELECT field_name, attribute, 'changed', o.compared, n.compared
FROM attributes o
JOIN attributes n USING (field_name, attribute)
WHERE o.dataset = 'adult' AND n.dataset = 'adult_migrated' AND o.compared IS DISTINCT FROM n.compared
