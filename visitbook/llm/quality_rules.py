"""Quality filtering with two fixed thresholds and boosted trees over per-document text statistics."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitbook.llm.boosted_trees import BoostingParams, TreeEnsemble, fit_boosted_trees
from visitbook.llm.corpus import map_text_column, sample_labelled_documents
from visitbook.llm.words import TokenizedTexts, tally

MAX_EXAMPLES = 50_000
SYMBOL_PATTERN = r"[#*$%&|<>]"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letter_words",
)
# Ratio features as (numerator, denominator, monotonic constraint): 1 is increasing, -1 decreasing, 0 unconstrained.
FEATURES = (
    ("word_chars", "n_words", 0),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_upper_words", "n_words", -1),
    ("n_letter_words", "n_words", 1),
    ("n_symbols", "n_words", -1),
)
_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)


@dataclass(frozen=True)
class QualityRules:
    """Keeps documents that pass both fixed thresholds and have a predicted probability of at least ``min_probability``.

    Statistics cover the full text. Null text is treated as empty and fails. The result depends only on the text, so
    duplicate rows and rows with a null id are evaluated normally. Other columns have no effect, regardless of their
    names, and empty input returns no rows.
    """

    forest: TreeEnsemble
    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``STATISTICS`` columns, ``base_failed``, ``kept`` and ``probability``."""
        return docs.select("doc_id", self._verdict().alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the quality rules, without a shuffle."""
        return docs.filter(self._verdict()["kept"])

    def _verdict(self) -> Column:
        ensemble = self.forest
        min_probability = self.min_probability
        min_words = self.min_words
        max_repeat_percent = self.max_repeat_percent

        def evaluate_rules(texts: pa.Array) -> pa.Array:
            counts = compute_text_statistics(texts)
            repetitive = (
                100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
            )
            base_failed = (counts["n_words"] < min_words) | repetitive
            probability = ensemble.probability(_build_feature_matrix(counts))
            passed = ~base_failed & (probability >= min_probability)
            return _to_struct_array(
                {
                    **counts,
                    "base_failed": base_failed,
                    "kept": passed,
                    "probability": probability,
                }
            )

        return map_text_column(
            evaluate_rules,
            f"{_STATISTICS_SCHEMA}, base_failed boolean, kept boolean, probability double",
        )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    params: BoostingParams = BoostingParams(),
    max_examples: int = MAX_EXAMPLES,
) -> QualityRules:
    """Fit the trees on the statistics of at most ``max_examples`` documents with a ``label`` of 1 (good) or 0 (bad).

    Null labels and ids are ignored, and rows are deduplicated. With no examples, only the fixed thresholds reject rows.
    """
    examples, _ = sample_labelled_documents(docs, labels, max_examples)
    stats_col = map_text_column(
        lambda texts: _to_struct_array(compute_text_statistics(texts)),
        _STATISTICS_SCHEMA,
    )
    doc_stats = examples.select("doc_id", "label", stats_col.alias("counts"))
    deduplicated = doc_stats.groupBy("doc_id", "label").agg(
        F.max("counts").alias("counts")
    )
    sample = (
        deduplicated.select("doc_id", "label", "counts.*").toArrow().sort_by("doc_id")
    )
    features = _build_feature_matrix(
        {name: sample[name].to_numpy() for name in STATISTICS}
    )
    return QualityRules(
        fit_boosted_trees(
            features,
            sample["label"].to_numpy(),
            [constraint for *_, constraint in FEATURES],
            params,
        )
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute per-text counts, keyed by the names in ``STATISTICS``.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts words in a trigram that occurs more than once.
    ``n_upper_words`` counts uppercase words, and ``n_letter_words`` counts words that contain a letter.
    """
    words = TokenizedTexts(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.totals(vocab_values.to_numpy(zero_copy_only=False)[words.codes])

    line_counts, distinct_line_counts = _count_lines(texts)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": words.totals(_repeated_ngram_mask(words, 3)),
        "n_lines": line_counts,
        "n_upper_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        "n_letter_words": sum_per_text(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
    }


def _build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _to_struct_array(columns: Mapping[str, np.ndarray]) -> pa.Array:
    return pa.record_batch(columns).to_struct_array()


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    doc_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    distinct_line_doc_indices = tally(doc_indices << 32 | codes)[0] >> 32
    return np.bincount(doc_indices, minlength=len(texts)), np.bincount(
        distinct_line_doc_indices, minlength=len(texts)
    )


def _repeated_ngram_mask(words: TokenizedTexts, width: int) -> np.ndarray:
    """Return a mask of the words in any ``width``-word n-gram that repeats within its text, using exact matching."""
    num_windows = max(len(words.codes) - width + 1, 0)
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(words.owners[:num_windows] == words.owners[width - 1 :])
    ngram_keys = words.owners[starts]
    for offset in range(width):
        if (int(ngram_keys.max(initial=0)) + 1) * vocab_size >= 1 << 63:
            ngram_keys = np.unique(ngram_keys, return_inverse=True)[1]
        ngram_keys = ngram_keys * vocab_size + words.codes[starts + offset]
    distinct_keys, counts = tally(ngram_keys)
    repeated_starts = starts[
        pc.is_in(ngram_keys, pa.array(distinct_keys[counts > 1])).to_numpy(
            zero_copy_only=False
        )
    ]
    mask = np.zeros(len(words.codes), bool)
    for offset in range(width):
        mask[repeated_starts + offset] = True
    return mask
