-- The true ten nearest neighbours of every hundredth embedding, for measuring the recall of the approximate search.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_distance(q.vector, v.vector) AS score
    FROM usable q JOIN usable v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
