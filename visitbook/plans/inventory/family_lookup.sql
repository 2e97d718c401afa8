WITH chosen AS (
    SELECT subject, min(family) AS family_id, count(family) AS families
    FROM subject_roster
    LEFT JOIN subject_families USING (subject)
    GROUP BY subject
)
SELECT *, nullif(count(family_id) OVER (PARTITION BY family_id), 0) AS family_size FROM chosen
