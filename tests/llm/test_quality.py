"""Tests for the quality classifier and quality rules."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    sort_rows,
    collect_id_text_pairs,
    generate_text,
    table,
)
from tests.support import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from visitbook.llm import quality_classifier
from visitbook.llm.boosted_trees import BoostingParams, fit_boosted_trees
from visitbook.llm.quality_classifier import Ftrl, NgramFeatures, train_classifier
from visitbook.llm.quality_rules import fit_quality_rules
from visitbook.llm.queries import quality_scores, quality_verdicts
from visitbook.llm.words import HASH_MULTIPLIER
from visitbook.sql_checks import PACKAGE_FOLDER, SqlChecks

LABEL_SCHEMA = "doc_id long, label int"


def generate_corrupted_text(seed):
    """Generate synthetic low-quality text by inserting symbols between words."""
    return generate_text(seed, 80).replace(" ", "### ")


@pytest.fixture(scope="module")
def labelled(spark):
    """Return rows (every fourth corrupted), their DataFrame, and labels for the first half plus some unusable labels."""
    rows = [
        (n, generate_text(n, 80) if n % 4 else generate_corrupted_text(n))
        for n in range(160)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(80)] + [
        (1, 1),
        (81, None),
        (82, 7),
        (None, 0),
        (900, 0),
        (5_000, 0),
    ]
    return (
        rows,
        table(spark, rows + EDGE_CASE_ROWS),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def read_labels(input_dir):
    columns = pq.read_table(input_dir / "labels.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["quality"]))


def test_ftrl_updates_match_per_coordinate_formulas():
    rng = np.random.default_rng(0)
    ftrl = Ftrl(alpha=0.5, beta=1.0, l1=0.3, l2=0.2, epochs=2)
    examples = [
        (rng.permutation(8)[:3], rng.random(3), float(n % 2)) for n in range(30)
    ]
    z, n = [0.0] * 9, [0.0] * 9

    def compute_weight(i):
        return (
            0.0
            if abs(z[i]) <= 0.3
            else -(z[i] - np.sign(z[i]) * 0.3) / ((1.0 + n[i] ** 0.5) / 0.5 + 0.2)
        )

    for features, values, label in examples * 2:
        error = (
            1
            / (
                1
                + np.exp(-sum(compute_weight(i) * x for i, x in zip(features, values)))
            )
            - label
        )
        for i, x in zip(features, values):
            z[i] += error * x - (
                (n[i] + (error * x) ** 2) ** 0.5 - n[i] ** 0.5
            ) / 0.5 * compute_weight(i)
            n[i] += (error * x) ** 2
    assert ftrl.run(examples, 9)[0] == pytest.approx(
        [compute_weight(i) for i in range(9)]
    )


def reference_features(text, bits):
    """Compute a text's hashed feature indices and values, one n-gram at a time."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    feature_counts = Counter()
    word_hashes = [xxh3_64_intdigest(word.lower().encode()) for word in words]
    punct_hashes = [
        ~xxh3_64_intdigest(re.sub(r"\w+", "", word).encode()) for word in words
    ]
    shape_hashes = [
        1 if word == prev_word else punct_hash
        for word, prev_word, punct_hash in zip(words, [None, *words], punct_hashes)
    ]
    for hashes in (word_hashes, shape_hashes):
        for ngram_hash in [
            *hashes,
            *[
                left * int(HASH_MULTIPLIER) + right
                for left, right in zip(hashes, hashes[1:])
            ],
        ]:
            feature_counts[ngram_hash * int(HASH_MULTIPLIER) % 2**64 >> 64 - bits] += 1
    return np.array([*feature_counts, 2**bits]), np.sqrt(
        [*[count / feature_counts.total() for count in feature_counts.values()], 1]
    )


def test_classifier_scores_match_in_memory_reference(spark, monkeypatch):
    texts = {
        n: (
            f"{generate_text(n % 9, 30)} Echo Echo"
            if n % 3
            else generate_corrupted_text(n % 9)
        )
        for n in range(60)
    } | {60: "", 61: "Éa!"}
    docs = table(spark, list(texts.items()))
    labels = {n: int(n % 3 > 0) for n in range(45)}
    monkeypatch.setattr(
        quality_classifier,
        "TEXT_BYTES_PER_SHARD",
        sum(len(texts[n]) for n in labels) * 2 // 5,
    )
    id_hashes = dict(docs.select("doc_id", F.xxhash64("doc_id")).collect())
    weighted_sum, total_curvature = np.zeros((2, 2**10 + 1))
    for shard in range(3):
        shard_doc_ids = sorted(
            (n for n in labels if id_hashes[n] % 3 == shard), key=id_hashes.get
        )
        weights, curvature = Ftrl().run(
            [(*reference_features(texts[n], 10), labels[n]) for n in shard_doc_ids],
            len(weighted_sum),
        )
        weighted_sum = weighted_sum + weights * curvature
        total_curvature = total_curvature + curvature * (weights != 0)
    weights = weighted_sum / np.maximum(total_curvature, 1e-300)

    model = train_classifier(
        docs,
        spark.createDataFrame(list(labels.items()), LABEL_SCHEMA),
        NgramFeatures(bits=10),
    )
    for doc_id, score in model.score(docs).collect():
        features, values = reference_features(texts[doc_id], 10)
        assert score == pytest.approx(
            1 / (1 + np.exp(-weights[features] @ values)), abs=1e-5
        )


def test_classifier_generalizes_to_unseen_text_and_scores_edge_cases(labelled):
    rows, docs, labels = labelled
    model = train_classifier(docs, labels, examples_per_shard=30)
    scores = collect_sorted_rows(model.score(docs))
    assert len(scores) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    score_by_id = dict(scores)
    assert (
        all((score_by_id[n] > 0.5) == (n % 4 > 0) for n in range(80, 160))
        and score_by_id[900] == score_by_id[901] == score_by_id[902]
    )
    assert (
        train_classifier(docs.repartition(5), labels, examples_per_shard=30).weights
        == model.weights
    ).all()


def test_predicts_held_out_labels_without_leakage(spark, data, tmp_path):
    input_dir = data / "sf0.01"
    labels = read_labels(input_dir)
    scores = collect_sorted_rows(quality_scores(spark, str(input_dir)))
    held_out_ids = {
        doc_id for doc_id, *_ in scores if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert all(
        is_held_out == (doc_id in held_out_ids) and prediction == (score >= 0.3)
        for doc_id, is_held_out, score, prediction in scores
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    prediction == label
                    for n, is_held_out, _, prediction in scores
                    if is_held_out and labels.get(n) == label
                ]
            )
            >= 0.9
        )

    flipped_labels = {
        "doc_id": list(labels),
        "quality": [
            label ^ (doc_id in held_out_ids) for doc_id, label in labels.items()
        ],
    }
    pq.write_table(pa.table(flipped_labels), tmp_path / "labels.parquet")
    text_only_docs = pq.read_table(
        input_dir / "documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(text_only_docs, tmp_path / "documents.parquet")
    assert_rows_equal(quality_scores(spark, str(tmp_path)), scores)


def test_boosted_trees_learn_and_enforce_monotonic_constraints_on_non_monotonic_labels():
    rng = np.random.default_rng(0)
    rows = rng.random((3_000, 3))
    labels = (
        rows[:, 0] + 0.2 * np.sin(20 * rows[:, 0]) - rows[:, 1] + abs(rows[:, 2] - 0.5)
        > 0.25
    ).astype(float)
    unconstrained, constrained = (
        fit_boosted_trees(rows[:2_000], labels[:2_000], constraints, BoostingParams())
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert (
        (constrained.probability(rows[2_000:]) > 0.5) == labels[2_000:]
    ).mean() > 0.88

    def probability_deltas(forest, feature):
        grid = np.repeat(rows[:50], 100, axis=0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 100), 50)
        return np.diff(forest.probability(grid).reshape(50, 100))

    assert (
        probability_deltas(unconstrained, 0).min() < -0.01
        and probability_deltas(constrained, 0).min() >= 0
        and probability_deltas(constrained, 1).max() <= 0
    )
    assert (
        probability_deltas(constrained, 2).min()
        < 0
        < probability_deltas(constrained, 2).max()
    )


def test_vectorized_scoring_matches_tree_traversal():
    rows = np.random.default_rng(1).integers(0, 4, (60, 2)).astype(float)
    forest = fit_boosted_trees(
        rows, (rows[:, 0] == rows[:, 1]).astype(float), [0, 0], BoostingParams(trees=5)
    )

    def get_leaf_value(node, row):
        while forest.left[node] != node:
            node = (
                forest.left
                if row[forest.feature[node]] <= forest.threshold[node]
                else forest.right
            )[node]
        return forest.value[node]

    margins = np.array(
        [
            forest.base_margin + sum(get_leaf_value(root, row) for root in forest.roots)
            for row in rows
        ]
    )
    assert forest.probability(rows) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_rules_keep_prose_and_drop_corrupted_and_degenerate_texts(labelled):
    rows, docs, labels = labelled
    filtered = fit_quality_rules(docs, labels).filter(docs)
    assert collect_id_text_pairs(filtered) == sort_rows(
        [*[row for row in rows if row[0] % 4], EDGE_CASE_ROWS[8], EDGE_CASE_ROWS[-1]]
    )
    assert_preserves_columns(filtered, docs)


def test_statistics_match_reference_sql_and_verdicts_match_held_out_labels(
    spark, data, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c A b c",
        "a b",
        "c a b c",
        "x\n\n \nx\n \nx \ny\nx",
        "<#*$%&|>",
    ]
    docs = pq.read_table(
        data / "sf0.01" / "documents.parquet", columns=["doc_id", "text"]
    )
    edge_case_docs = pa.table(
        {"doc_id": range(-len(texts), 0), "text": texts}, docs.schema
    )
    pq.write_table(
        pa.concat_tables([docs, edge_case_docs]), tmp_path / "documents.parquet"
    )
    labels = read_labels(data / "sf0.01")
    train_ids = list(labels)[::2]
    held_out_ids = list(labels)[1::2]
    pq.write_table(
        pa.table({"doc_id": train_ids, "quality": [labels[n] for n in train_ids]}),
        tmp_path / "labels.parquet",
    )

    verdicts = quality_verdicts(spark, str(tmp_path))
    statement = SqlChecks(PACKAGE_FOLDER).statement("base_statistics")
    assert_matches_sql(verdicts.drop("kept", "probability"), statement, str(tmp_path))
    verdict_by_id = {row.doc_id: row for row in verdicts.collect()}
    assert not any(row.kept for row in verdict_by_id.values() if row.base_failed)
    base_passed_ids = [n for n in held_out_ids if not verdict_by_id[n].base_failed]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    verdict_by_id[n].kept == label
                    for n in base_passed_ids
                    if labels[n] == label
                ]
            )
            > 0.9
        )


def test_empty_training_set_produces_neutral_models(spark):
    empty_docs = table(spark, [])
    labels = spark.createDataFrame([], LABEL_SCHEMA)
    classifier = train_classifier(empty_docs, labels)
    rules = fit_quality_rules(empty_docs, labels)
    assert (
        classifier.score(empty_docs).collect()
        == rules.assess(empty_docs).collect()
        == []
    )
    docs = table(spark, [(1, generate_corrupted_text(1)), (2, "short")])
    assert_rows_equal(classifier.score(docs), [(1, 0.5), (2, 0.5)])
    assert_rows_equal(
        rules.assess(docs).select("doc_id", "kept"), [(1, True), (2, False)]
    )
