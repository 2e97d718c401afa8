WITH flagged AS (
    SELECT source_db, subject_id, split_part(subject_id, '_', 1) AS front, @after(subject_id) AS back, record_id,
        @number(age) AS years
    FROM baseline_records
    WHERE contains(subject_id, '_')
)
SELECT source_db, subject_id, @trim(front) AS subject, @trim(back) AS flag, record_id, years AS age
FROM flagged
QUALIFY row_number() OVER (PARTITION BY source_db, subject_id ORDER BY years DESC NULLS FIRST, record_id DESC) = 1
