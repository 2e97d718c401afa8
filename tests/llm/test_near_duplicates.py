import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    replace_random_words,
    sort_rows,
    collect_id_text_pairs,
    generate_text,
    table,
)
from tests.support import assert_matches_sql, assert_rows_equal
from visitbook.llm import near_duplicates
from visitbook.llm.corpus import select_texts
from visitbook.llm.minhash import CirculantMinHash, SimilarityConfig, sketch_documents
from visitbook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from visitbook.llm.queries import near_duplicate_documents
from visitbook.llm.rare_passages import rare_passage_buckets
from visitbook.sql_checks import PACKAGE_FOLDER, SqlChecks


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        " ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {""}


def brute_force_groups(rows):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    components = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        overlap = len(left_set & right_set)
        if (
            None not in (left_id, right_id)
            and overlap
            and 100 * overlap >= 75 * (len(left_set) + len(right_set) - overlap)
        ):
            min_label, max_label = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingle_set), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets
    ]


def test_minhash_signature_is_derived_from_two_permutations():
    minhash = CirculantMinHash(40, seed=3, domain_bits=10)
    members = np.arange(0, 1024, 3, dtype=np.uint64)
    expected = [
        np.roll(minhash.circle, -shift)[minhash.scatter[members]].min()
        for shift in range(40)
    ]
    assert minhash.signature(members << np.uint64(54)).tolist() == expected
    assert sorted(minhash.scatter) == sorted(minhash.circle) == list(range(1024))


def test_signature_agreement_estimates_jaccard_similarity():
    hashes = np.random.default_rng(1).integers(0, 2**64, 400, np.uint64)
    minhash = CirculantMinHash(4_000, seed=0)
    assert (
        abs(
            (minhash.signature(hashes[:350]) == minhash.signature(hashes[50:])).mean()
            - 0.75
        )
        < 0.03
    )


def test_groups_match_brute_force(spark, no_broadcast, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": 3})
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_SHARD", 20)
    monkeypatch.setattr(near_duplicates, "PIVOT_GROWTH", 12)
    words = generate_text("chain", 400).split()
    texts = [
        *[
            replace_random_words(generate_text("family", 120), n, 1 + n % 5)
            for n in range(150)
        ],
        *[" ".join(words[start : start + 100]) for start in range(0, 300, 12)],
        *[
            f"{generate_text('passage', 60)} {generate_text(n, 5 + n % 30)}"
            for n in range(100)
        ],
        # Threshold boundary: this pair shares 75 of 100 shingles, and the next pair shares 74.
        *[generate_text("at the limit", count) for count in (79, 104)],
        *[generate_text("below it", count) for count in (78, 104)],
        *[
            "Three short words",
            "three\tSHORT\nwords ",
            "three short",
            "É",
            "é",
            None,
            "",
        ],
    ]
    rows = [
        *zip(range(800, 0, -1), texts),
        *EDGE_CASE_ROWS,
        (-5, replace_random_words(EDGE_CASE_ROWS[8][1], "long", 300)),
        (None, "one"),
    ]
    assert_rows_equal(
        near_duplicate_groups(table(spark, rows)), brute_force_groups(rows)
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs whose texts are fetched in each iteration."""
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    return pair_counts


def test_comparison_count_is_bounded_for_long_documents_with_shared_passage(
    spark, compared
):
    passage = generate_text("passage", 2_000)
    texts = [f"{passage} {generate_text(n, 1_000)}" for n in range(1_000)]
    copy_to_original = {
        1_000 + n: original_id for n, original_id in enumerate(range(0, 1_000, 20))
    }
    rows = [
        *enumerate(texts),
        *[
            (n, replace_random_words(texts[original_id], n, 80))
            for n, original_id in copy_to_original.items()
        ],
    ]
    groups = near_duplicate_groups(table(spark, rows))
    assert_rows_equal(
        groups.select("doc_id", "component_id"),
        [(n, copy_to_original.get(n, n)) for n, _ in rows],
    )
    assert sum(compared) < len(rows)


def test_parity_filter_has_no_false_negatives_across_sketch_sizes(spark):
    texts = [
        replace_random_words(generate_text("nested", n_words), n_words, n)
        for n_words in (400, 516, 517, 660, 900, 1_100)
        for n in (0, 9, 60)
    ]
    sketches = sketch_documents(
        select_texts(table(spark, list(enumerate(texts)))), SimilarityConfig()
    )
    joined = sketches.alias("member").join(
        sketches.alias("pivot"), near_duplicates._is_candidate_pair(SimilarityConfig())
    )
    candidates = set(
        map(tuple, joined.select("member.doc_id", "pivot.doc_id").collect())
    )
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(map(shingles, texts)), 2
    ):
        jaccard = len(left_set & right_set) / len(left_set | right_set)
        assert (
            (left_id, right_id) in candidates
            if jaccard >= 0.75
            else jaccard > 0.68 or (left_id, right_id) not in candidates
        )


def test_comparison_count_is_bounded_for_large_duplicate_cluster(spark, compared):
    rows = [
        (n, replace_random_words(generate_text("family", 200), n, n % 3))
        for n in range(900)
    ]
    docs = table(spark, rows + EDGE_CASE_ROWS)
    deduplicated = drop_near_duplicates(docs)
    assert collect_id_text_pairs(deduplicated) == sort_rows([rows[0], *EDGE_CASE_ROWS])
    assert sum(compared) < 5 * len({text for _, text in rows})
    assert_preserves_columns(deduplicated, docs)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    pivot_counts = []
    original_candidates = near_duplicates._candidates

    def candidates_spy(bucket_members, *args):
        pivot_counts.extend(
            row["count"]
            for row in bucket_members.filter("is_pivot")
            .groupBy("bucket")
            .count()
            .collect()
        )
        return original_candidates(bucket_members, *args)

    monkeypatch.setattr(near_duplicates, "_candidates", candidates_spy)
    monkeypatch.setattr(near_duplicates, "PIVOT_GROWTH", 12)
    overlapping_texts = [
        f"{generate_text('passage', 100)} {generate_text(n, 18 + n % 20)}"
        for n in range(1_200)
    ]
    rows = list(
        enumerate(
            [
                *overlapping_texts,
                *[
                    replace_random_words(text, n, 1)
                    for n, text in enumerate(overlapping_texts[::10])
                ],
            ]
        )
    )
    assert_rows_equal(
        near_duplicate_groups(table(spark, rows)), brute_force_groups(rows)
    )
    assert max(pivot_counts) < 40


def test_groups_match_brute_force_with_single_bucket(spark, monkeypatch):
    def sketch_with_single_bucket(*args):
        return sketch_documents(*args).withColumn("buckets", F.expr("array(0L)"))

    monkeypatch.setattr(near_duplicates, "sketch_documents", sketch_with_single_bucket)
    monkeypatch.setattr(near_duplicates, "PIVOT_GROWTH", 10)
    overlapping_texts = [
        f"{generate_text(n % 2, 60)} {generate_text(10 + n, 5 + n % 40)}"
        for n in range(200)
    ]
    cluster_texts = [
        replace_random_words(generate_text("family", 120), n, 1 + n % 5)
        for n in range(60)
    ]
    rows = [
        *enumerate(
            [
                *overlapping_texts,
                *cluster_texts,
                *[
                    replace_random_words(text, n, 2)
                    for n, text in enumerate(overlapping_texts[::3])
                ],
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    assert_rows_equal(
        near_duplicate_groups(table(spark, rows)), brute_force_groups(rows)
    )


def test_near_duplicates_always_share_a_rare_passage_bucket(spark, no_broadcast):
    texts = [
        *[
            replace_random_words(generate_text("family", 80), n, n % 4)
            for n in range(60)
        ],
        *[
            f"{generate_text(n % 3, 40)} {generate_text(10 + n % 5, 20)} {generate_text(100 + n, n % 25)}"
            for n in range(120)
        ],
        *[generate_text("at the limit", count) for count in (79, 104)],
    ]
    singletons = {
        n: f"{generate_text(0, 40)} {generate_text(n, 40)}" for n in range(500, 520)
    }
    rows = [
        *enumerate(texts),
        *singletons.items(),
        *EDGE_CASE_ROWS[:-1],
        (0, texts[0]),
        (1, texts[70]),
        (600, "ONE"),
    ]
    docs = table(spark, rows).selectExpr("doc_id", "doc_id AS component", "text")
    buckets = defaultdict(set)
    for row in rare_passage_buckets(docs, SimilarityConfig()).collect():
        buckets[row.doc_id].add(row.bucket)
    assert not buckets.keys() & singletons.keys()
    for (left_id, left_set), (right_id, right_set) in combinations(
        [(doc_id, shingles(text)) for doc_id, text in rows], 2
    ):
        if (
            left_id != right_id
            and left_set
            and 100 * len(left_set & right_set) >= 75 * len(left_set | right_set)
        ):
            assert buckets[left_id] & buckets[right_id]


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(near_duplicate_groups(table(spark, [])), [])


def test_near_duplicate_query_matches_reference_sql(spark, data):
    input_dir = str(data / "sf0.01")
    statement = SqlChecks(PACKAGE_FOLDER).statement("near_duplicate_documents")
    assert_matches_sql(near_duplicate_documents(spark, input_dir), statement, input_dir)
