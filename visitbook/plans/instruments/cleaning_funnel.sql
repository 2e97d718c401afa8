WITH judged AS (
    SELECT *, @number(unusable) IS DISTINCT FROM 1 AS usable,
        usable AND cc IS DISTINCT FROM '_CC' AND NOT coalesce(contains(upper(subject_id), 'CC'), false) AS not_cc,
        not_cc AND NOT @blank(subject_id) AND NOT @blank(visit) AS identified
    FROM test_records
), counted AS (
    SELECT source, [
        count(*), count(*) FILTER (usable), count(*) FILTER (not_cc), count(*) FILTER (identified),
        count(DISTINCT [@trim(subject_id), @trim(visit)]) FILTER (identified)
    ] AS counts
    FROM judged
    GROUP BY source
), steps AS (
    SELECT source, unnest([1, 2, 3, 4, 5]) AS step_no,
        unnest(['loaded', 'usable', 'not_cc', 'identified', 'distinct']) AS step, unnest(counts) AS rows_left
    FROM counted
)
SELECT *, coalesce(lag(rows_left) OVER (PARTITION BY source ORDER BY step_no) - rows_left, 0) AS rows_removed FROM steps
