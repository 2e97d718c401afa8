"""Test approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.support import table
from tests.support import assert_rows_equal, run_sql
from visitbook.llm import blocks, collision_counting
from visitbook.llm.collision_counting import (
    EXHAUSTIVE_CONFIG,
    CollisionIndex,
    LshConfig,
    TopKNeighbours,
    find_nearest_neighbours,
    compute_recall_by_query,
)
from visitbook.llm.queries import approximate_neighbours, neighbour_recall
from visitbook.sql_checks import PACKAGE_FOLDER, SqlChecks
from visitbook.workspace import materialize

VECTOR_SCHEMA = "vec_id long, vector array<double>"


class RecordingNeighbours(TopKNeighbours):
    def __init__(self, *args):
        super().__init__(*args)
        self.verified = []

    def add(self, ids, distances):
        self.verified += ids.tolist()
        super().add(ids, distances)


def brute_force_neighbours(queries, rows, k):
    hits = []
    for query_id, query in queries:
        distances = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(distances[:k], 1)
        ]
    return hits


def recall(hits, exact_hits):
    """Return recall against the exact hits, asserting that all hits are ordered and true positives' distances match."""
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in exact_hits}
    assert sorted(hit[:2] for hit in hits) == sorted(hit[:2] for hit in exact_hits)
    assert sorted(hits) == sorted(
        hits, key=lambda hit: (hit.query_id, hit.score, hit.vec_id)
    )
    true_positives = [hit for hit in hits if (hit.query_id, hit.vec_id) in scores]
    assert all(
        hit.score == pytest.approx(scores[hit.query_id, hit.vec_id], rel=1e-14)
        for hit in true_positives
    )
    return len(true_positives) / len(exact_hits)


def make_clustered_vectors(count, scale=1.0):
    rng = np.random.default_rng(count)
    return scale * (
        rng.normal(0, 5, (40, 24))[np.arange(count) % 40]
        + rng.normal(0, 1, (count, 24))
    )


@pytest.mark.parametrize("walked_share", [0, 1])
def test_verifies_exactly_the_vectors_meeting_collision_threshold(
    monkeypatch, walked_share
):
    monkeypatch.setattr(collision_counting, "_WALKED_SHARE", walked_share)
    config = LshConfig()
    vectors = make_clustered_vectors(2_000)
    neighbours = RecordingNeighbours(0, 1)
    neighbours.ids, neighbours.distances = np.array([-1]), np.array([6.0])
    CollisionIndex(np.arange(2_000), vectors, config).search(vectors[0], neighbours)
    collisions = (
        np.abs((vectors - vectors[0]) @ config.directions(24))
        <= config.half_width * 6.0
    ).sum(axis=1)
    assert [0, *neighbours.verified] == np.flatnonzero(
        collisions >= config.threshold
    ).tolist()
    assert 10 < len(neighbours.verified) < 49


def test_miss_rate_at_search_radius_is_within_bound():
    config = LshConfig()
    collisions = (
        np.abs(np.random.default_rng(0).normal(size=(20_000, 128))) <= config.half_width
    ).sum(axis=1)
    assert (
        (collisions < config.threshold).mean()
        <= 0.05
        < (collisions < config.threshold + 1).mean()
    )


@pytest.mark.parametrize("scale", [1e-20, 1.0, 1e20])
def test_search_adapts_to_scale_and_skips_most_distance_computations(scale):
    vectors = make_clustered_vectors(4_000, scale)
    num_found = 0
    num_verified = 0
    index = CollisionIndex(np.arange(4_000), vectors, LshConfig())
    for query_id in range(50):
        index.search(vectors[query_id], neighbours := RecordingNeighbours(query_id, 10))
        num_found += len(
            {*np.argsort(np.linalg.norm(vectors - vectors[query_id], axis=1))[1:11]}
            & {*neighbours.ids}
        )
        num_verified += len(neighbours.verified)
    assert num_found > 0.95 * 50 * 10 and num_verified < 0.03 * 50 * 4_000


def test_high_recall_across_shards_and_blocks_with_many_duplicate_vectors(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    vectors = make_clustered_vectors(1_200)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    queries = rows[::25]
    config = LshConfig(vectors_per_shard=250)
    hits = find_nearest_neighbours(
        table(spark, queries, VECTOR_SCHEMA),
        table(spark, rows, VECTOR_SCHEMA),
        10,
        config,
    ).collect()
    assert recall(hits, brute_force_neighbours(queries, rows, 10)) > 0.95
    assert [hit.vec_id for hit in sorted(hits) if hit.query_id == 75] == list(
        range(0, 30, 3)
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (4, [0.0, 0.0]),
        (5, [3e38, 1.0]),
    ]
    invalid = [
        (None, [1.0, 1.0]),
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan, 1.0]),
        (9, [math.inf, 1.0]),
    ]
    vectors = table(
        spark,
        [(1, [1.0]), *valid[1:], *[valid[1]] * 30, (4, []), *invalid],
        VECTOR_SCHEMA,
    )
    assert_rows_equal(
        find_nearest_neighbours(vectors, vectors, 10),
        brute_force_neighbours(valid, valid, 10),
    )
    assert_rows_equal(find_nearest_neighbours(vectors, vectors.limit(0), 10), [])
    assert_rows_equal(find_nearest_neighbours(vectors.limit(0), vectors, 10), [])


def test_query_excludes_zero_vectors(spark, tmp_path):
    rows = [(0, [0.0, -0.0]), (1, [0.0, 0.0]), (2, [0.0, 4.0]), (100, [3.0, 0.0])]
    table(spark, rows, "vec_id long, embedding array<float>").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_rows_equal(approximate_neighbours(spark, str(tmp_path)), [(100, 1, 2, 5.0)])
    assert_rows_equal(neighbour_recall(spark, str(tmp_path)), [(1, 1.0, 1.0)])


def test_query_has_high_recall(spark, data):
    sf_dir = str(data / "sf0.1")
    _, exact_hits = run_sql(
        SqlChecks(PACKAGE_FOLDER).statement("exact_neighbours"), sf_dir
    )
    assert recall(approximate_neighbours(spark, sf_dir).collect(), exact_hits) > 0.95


def test_reported_recall_matches_brute_force_for_lossy_config(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(800, 24)).tolist()))
    lossy_config = LshConfig(projections=16, miss_probability=0.6)
    vectors = materialize(table(spark, [*rows, (800, None)], VECTOR_SCHEMA))
    queries = table(spark, rows[::50], VECTOR_SCHEMA)
    exact_hits = brute_force_neighbours(rows[::50], rows, 10)
    assert_rows_equal(
        find_nearest_neighbours(queries, vectors, 10, EXHAUSTIVE_CONFIG), exact_hits
    )

    hits = {
        (hit.query_id, hit.vec_id)
        for hit in find_nearest_neighbours(queries, vectors, 10, lossy_config).collect()
    }
    matches = [
        query_id for query_id, _, vec_id, _ in exact_hits if (query_id, vec_id) in hits
    ]
    assert 0 < len(matches) < len(exact_hits)
    assert_rows_equal(
        compute_recall_by_query(queries, vectors, 10, lossy_config),
        [(n, 10, matches.count(n)) for n, _ in rows[::50]],
    )
    assert_rows_equal(compute_recall_by_query(queries, vectors.limit(0), 10), [])


def test_limit_duplicates_keeps_smallest_distinct_ids():
    ids = np.array([9, 3, 3, 7, 5, 8, 1])
    matrix = np.array([[1.0], [1.0], [1.0], [1.0], [1.0], [2.0], [3.0]])
    result_ids, result_vectors = collision_counting._limit_duplicates(ids, matrix, 2)
    assert list(zip(result_ids.tolist(), result_vectors[:, 0].tolist())) == [
        (3, 1.0),
        (5, 1.0),
        (8, 2.0),
        (1, 3.0),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_duplicate_groups_of_any_size_match_brute_force(spark, partitions):
    group_sizes = [1, 2, 3, 4, 5, 6, 120]
    vectors = np.repeat(
        make_clustered_vectors(len(group_sizes)), group_sizes, axis=0
    ).tolist()
    rows = list(
        zip(np.random.default_rng(0).permutation(len(vectors)).tolist(), vectors)
    )
    vectors_df = materialize(
        table(spark, rows * 2, VECTOR_SCHEMA).repartition(partitions)
    )
    config = LshConfig(miss_probability=1e-9, vectors_per_shard=100)
    assert_rows_equal(
        find_nearest_neighbours(vectors_df, vectors_df, 4, config),
        brute_force_neighbours(rows, rows, 4),
    )
