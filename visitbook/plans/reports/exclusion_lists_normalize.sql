WITH cut AS (
    SELECT *, if(reviewer = 'roster' AND contains(upper(entry), 'CC'), entry,
        regexp_extract(entry, '^[^_(]*')) AS front,
        if(reviewer = 'ethics' AND contains(entry, 'V2'), 'V2', 'V1') AS event,
        nullif(concat_ws('...', @tidy(reason), @tidy(more_info)), '') AS explained
    FROM exclusion_lists
    WHERE reviewer IN ('scan', 'ethics', 'roster')
)
SELECT reviewer, @trim(front) AS subject, event,
    CASE reviewer WHEN 'scan' THEN first(@tidy(reason) ORDER BY row_no)
        WHEN 'roster' THEN first(@tidy(entry) ORDER BY row_no)
        ELSE nullif(concat_ws(
            '...', first(explained ORDER BY row_no) FILTER (sheet = 'board'),
            first(explained ORDER BY row_no) FILTER (sheet = 'release')
        ), '') END AS reason,
    first(@number(age) ORDER BY row_no) AS age, count(*) AS entries
FROM cut
WHERE NOT @blank(front) AND NOT (
    reviewer = 'roster' AND EXISTS (SELECT 1 FROM corrections c WHERE kind = 'reinstate' AND c.subject = @trim(front))
)
GROUP BY 1, 2, 3
