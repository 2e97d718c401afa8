from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, assert_preserves_columns, table
from tests.support import assert_rows_equal, collect_sorted_rows
from visitbook.llm.corpus import uniform
from visitbook.llm.mixing import MixConfig, sample_mix, mix_documents
from visitbook.llm.queries import MIX_CONFIG

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    """Compute per-source word targets, redistributing the excess from capped sources until none exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def reference_pareto_copies(sizes, draws, target):
    """Compute copy counts for one source by bisecting for inclusion probabilities and ranking all its documents."""
    base_copies, remainder = divmod(target, sum(sizes.values()))
    low, high = 0.0, 1.0
    for _ in range(60):
        inclusion_probs = {
            doc_id: min((low + high) / 2 * size**0.5, 1)
            for doc_id, size in sizes.items()
        }
        below_target = (
            sum(sizes[doc_id] * prob for doc_id, prob in inclusion_probs.items())
            < remainder
        )
        low, high = (
            ((low + high) / 2, high) if below_target else (low, (low + high) / 2)
        )
    ranked_ids = sorted(
        sizes,
        key=lambda n: draws[n]
        / (1 - draws[n])
        * (1 - inclusion_probs[n])
        / inclusion_probs[n],
    )
    cum_words = list(accumulate(map(sizes.get, ranked_ids), initial=0))
    num_sampled = min(
        range(len(cum_words)),
        key=lambda count: (abs(cum_words[count] - remainder), -count),
    )
    return {
        doc_id: int(base_copies) + (rank < num_sampled)
        for rank, doc_id in enumerate(ranked_ids)
    }


def test_sample_matches_reference_pareto_sampling(spark):
    sources = {
        name: {n: 1 + n**3 % 400 for n in range(i, 700, 5)}
        for i, name in enumerate([*"abcd", None])
    }
    rows = [
        (n, "w " * size, source)
        for source, sizes in sources.items()
        for n, size in sizes.items()
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    draws = dict(
        docs.select("doc_id", uniform("doc_id", F.lit(MIX_CONFIG.seed))).collect()
    )
    targets = reference_targets(
        {source: sum(sizes.values()) for source, sizes in sources.items()}
    )
    expected = [
        row
        for source in sources
        for row in reference_pareto_copies(
            sources[source], draws, targets[source]
        ).items()
    ]
    assert {copies for _, copies in expected} == {0, 1, 2}
    assert_rows_equal(sample_mix(docs, MIX_CONFIG).select("doc_id", "copies"), expected)


def test_source_totals_approximate_targets_regardless_of_partitioning(spark, configure):
    sources = ["hot", "hot", "hot", "hot", "B", "a", "é", "￿", "🙂", "", None]
    rows = [(n, "w " * (1 + n * n % 97), sources[n % 11]) for n in range(1_100)] + [
        (-1, None, "empty"),
        (-2, " ", "B"),
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    sampled_rows = collect_sorted_rows(sample_mix(docs, MIX_CONFIG))
    doc_metadata = {
        doc_id: (source, len((text or "").split())) for doc_id, text, source in rows
    }
    sizes = defaultdict(int)
    sampled_words = defaultdict(int)
    for source, size in doc_metadata.values():
        sizes[source] += size
    targets = reference_targets(sizes)

    assert len(sampled_rows) == len(rows)
    for doc_id, size, source_size, target, words, copies in sampled_rows:
        source, expected_size = doc_metadata[doc_id]
        assert (size, source_size, target) == (
            expected_size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            words == size * copies
            and copies <= 2
            and abs(copies - target / max(source_size, 1)) < 1
        )
        sampled_words[source] += words
    assert all(
        abs(sampled_words[source] - target) <= 97 / 2
        for source, target in targets.items()
    )

    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert_rows_equal(sample_mix(docs.repartition(3), MIX_CONFIG), sampled_rows)


def test_sampling_rates_match_size_weighted_inclusion_probabilities(spark):
    sizes = [1] * 4_000 + [3] * 2_000 + [50] * 20
    docs = table(
        spark, [(n, "w " * size, "a") for n, size in enumerate(sizes)], DOCUMENT_SCHEMA
    )
    config = MixConfig(
        {"a": 1},
        total_share=(4_000 * 0.2 + 6_000 * 0.6 + 1_000) / 11_000,
        size_exponent=1,
    )
    sampling_rates = dict(
        sample_mix(docs, config).groupBy("size").avg("copies").collect()
    )
    assert sampling_rates == {
        1: pytest.approx(0.2, abs=0.03),
        3: pytest.approx(0.6, abs=0.03),
        50: 1,
    }


def test_mix_upsamples_full_rows_and_excludes_unweighted_sources(spark):
    rows = [
        *[(*row, "wanted") for row in EDGE_CASE_ROWS],
        (1, "left out", "other"),
        (2, "left out", None),
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    mixed = mix_documents(docs, MixConfig({"wanted": 1}, total_share=5, max_copies=3))
    assert Counter(map(tuple, mixed.select("doc_id", "text").collect())) == Counter(
        EDGE_CASE_ROWS * 3
    )
    assert_preserves_columns(mixed, docs)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(sample_mix(table(spark, [], DOCUMENT_SCHEMA), MIX_CONFIG), [])
