-- Per released dataset and tier, the fields that the tier does not show.
SELECT dataset, unnest(['restricted', 'open']) AS tier, unnest([[], coalesce(fields, [])]) AS hidden
FROM (SELECT unnest(['adult', 'child', 'parent', 'teen', 'adult_interview', 'youth_interview', 'q']) AS dataset)
LEFT JOIN (SELECT dataset, list(field_name) AS fields FROM data_dictionary WHERE withheld = 'y' GROUP BY ALL)
    USING (dataset)
