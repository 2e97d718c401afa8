SELECT kind, subject, event, new_value
FROM corrections
WHERE new_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, subject, event ORDER BY seq DESC) = 1
