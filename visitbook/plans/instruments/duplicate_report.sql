WITH usable AS (
    SELECT row_no, source, @tidy(subject_id) AS subject, @tidy(r.visit) AS visit,
        to_json(list_value(*COLUMNS(* EXCLUDE (row_no))))::VARCHAR AS content
    FROM test_records r
    WHERE @number(unusable) IS DISTINCT FROM 1
)
SELECT row_no, source, subject, visit, count(*) OVER (PARTITION BY source, subject, visit) AS copies,
    row_number() OVER in_order AS copy_no, content = first_value(content) OVER in_order AS same_as_first
FROM usable
WINDOW in_order AS (PARTITION BY source, subject, visit ORDER BY row_no)
QUALIFY copies > 1
