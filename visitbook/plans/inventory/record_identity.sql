WITH ids AS (
    SELECT 'adult' AS source_db, record_id, subject_id AS typed FROM adult_export
    UNION ALL
    SELECT source_db, record_id, if(source_db = 'parent', parent_id, subject_id) FROM youth_export
), records AS (
    SELECT source_db, record_id, count(*) AS row_count, count(DISTINCT @tidy(typed)) AS distinct_ids,
        distinct_ids >= 2 AS conflict, max(@tidy(typed)) AS raw_id, split_part(raw_id, '_', 1) AS front,
        @after(raw_id) AS back
    FROM ids
    GROUP BY source_db, record_id
)
SELECT * EXCLUDE (front, back), if(raw_id IS NULL, NULL, @trim(front)) AS subject, @trim(back) AS flag FROM records
