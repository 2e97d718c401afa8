WITH tested AS (SELECT split_part(subject_id, '_', 1) AS front FROM test_records)
SELECT subject,
    (SELECT count(*) FROM pinned_items WHERE split_part(clean_pin, '_', 1) = f.subject) AS item_rows,
    (SELECT count(*) FROM parsed_scores s WHERE s.subject = f.subject) AS score_rows,
    (SELECT count(*) FROM tested WHERE @trim(front) = f.subject) AS test_rows
FROM (SELECT subject FROM flagged_subjects WHERE subject != '' EXCEPT SELECT subject FROM subject_roster) f
