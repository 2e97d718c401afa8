import random
import runpy

import pytest

from tests.llm.support import table
from tests.support import assert_matches_sql, assert_rows_equal
from visitbook.llm import blocks, top_k
from visitbook.llm.top_k import top_k_search
from visitbook.llm.vectors import quantize
from visitbook.sql_checks import PACKAGE_FOLDER, SqlChecks

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, rows, k):
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("lists, largest", [(1, 2), (2, 2), (3, 100), (2, 700_000_000)])
def test_top_k_matches_brute_force_with_tied_negative_and_large_scores(
    spark, lists, largest
):
    rng = random.Random(lists)
    vectors = [
        [rng.randint(0, largest) for _ in range(rng.choice([7, 7, 7, 4]))]
        for _ in range(200)
    ]
    rows = list(
        enumerate([[-largest] * 7, [0] * 7, [], *vectors, *[vectors[0]] * 100], -10)
    )
    queries = rows[:3] + rows[3::4]
    actual = top_k_search(
        table(spark, queries, VECTOR_SCHEMA),
        table(spark, rows, VECTOR_SCHEMA),
        5,
        lists,
        block_size=60,
    )
    assert_rows_equal(actual, brute_force_top_k(queries, rows, 5))


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [None, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]]
    rows = [
        (1, [1.0, -0.001]),
        (2, [0.5, 0.5]),
        (2, [0.5, 0.5]),
        (3, [-1.0, 0.0]),
        (None, [1.0]),
    ]
    rows += enumerate(invalid_embeddings, 4)
    vectors = table(spark, rows, "vec_id long, embedding array<float>").withColumn(
        "vector", quantize("embedding")
    )
    valid_rows = [(1, [256, -1]), (2, [128, 128]), (3, [-256, 0])]
    assert_rows_equal(
        top_k_search(vectors, vectors, 5), brute_force_top_k(valid_rows, valid_rows, 5)
    )
    assert_rows_equal(top_k_search(vectors, vectors.limit(0), 5), [])
    assert_rows_equal(top_k_search(vectors.limit(0), vectors, 5), [])


def test_scores_large_magnitude_vectors_exactly_and_raises_on_overflow(spark):
    def create_quantized_df(rows):
        return table(spark, rows, "vec_id long, embedding array<float>").withColumn(
            "vector", quantize("embedding")
        )

    large_value = 2.0**127
    rows = [
        (1, [1e7, 0.0, 0.0]),
        (2, [0.5, large_value, -large_value]),
        (3, [-large_value, 0.0, 0.0]),
        (4, [0.25, 0.0, 0.0]),
    ]
    query = create_quantized_df([(0, [1.0, 1.0, 1.0])])
    vectors = create_quantized_df(rows)
    assert_rows_equal(
        top_k_search(query, vectors, 3),
        [(0, 1, 1, 655_360_000_000), (0, 2, 2, 32_768), (0, 3, 4, 16_384)],
    )
    with pytest.raises(Exception, match="query 0 and vector 3 does not fit"):
        top_k_search(query, vectors, 4).collect()


def test_computes_each_dot_product_once_across_query_blocks(spark, monkeypatch):
    product_count = spark.sparkContext.accumulator(0)
    original_partial_scores = top_k._DimensionLists.partial_scores

    def partial_scores_spy(dimension_lists, queries):
        product_count.add(len(dimension_lists.ids) * len(queries))
        return original_partial_scores(dimension_lists, queries)

    monkeypatch.setattr(top_k._DimensionLists, "partial_scores", partial_scores_spy)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 8_000)
    rng = random.Random(0)
    rows = [(n, [rng.randint(-50, 50) for _ in range(8)]) for n in range(400)]
    queries, vectors = rows[::10], rows + rows[:200]
    actual = top_k_search(
        table(spark, queries, VECTOR_SCHEMA),
        table(spark, vectors, VECTOR_SCHEMA),
        5,
        block_size=100,
    )
    assert_rows_equal(actual, brute_force_top_k(queries, rows, 5))
    assert product_count.value == len(queries) * len(vectors)


def test_nearest_vectors_cli_matches_reference_sql(spark, data, output, monkeypatch):
    input_dir = str(data / "sf0.1")
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "nearest_vectors", "--input-dir", input_dir, "--result", str(output)],
    )
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("visitbook.llm", run_name="__main__")
    assert_matches_sql(
        spark.read.parquet(str(output)),
        SqlChecks(PACKAGE_FOLDER).statement("nearest_vectors"),
        input_dir,
    )
