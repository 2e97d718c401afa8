"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The updates follow McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitbook.llm.corpus import (
    map_text_column,
    sample_labelled_documents,
    split_batches,
    sigmoid,
)
from visitbook.llm.words import TokenizedTexts, tally, window_hashes

MAX_EXAMPLES = 200_000
EXAMPLES_PER_SHARD = 4_096
TEXT_BYTES_PER_SHARD = 32 << 20


@dataclass(frozen=True)
class NgramFeatures:
    """Hashes a text's n-grams of up to ``longest`` words into ``2 ** bits`` features, followed by a bias feature.

    Each n-gram is hashed twice: as lower-cased words and as word shapes. A word's shape is its punctuation, or a
    repeat marker if it equals the previous word. Shape features let the model generalize to texts with unseen words.
    """

    bits: int = 18
    longest: int = 2

    @property
    def count(self) -> int:
        return (1 << self.bits) + 1

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse feature vector for each text as (indices, values).

        Values are the square roots of the relative frequencies, and 1 for the bias.
        """
        words = TokenizedTexts(texts)
        shape_hashes = ~words.hashes(
            pc.replace_substring_regex(words.vocabulary, r"[\pL\pM\pN]+", "")
        )
        shape_hashes[1:][(np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)] = 1
        ngrams = [
            (
                width,
                (window_hashes(hashes, width) >> np.uint64(64 - self.bits)).astype(
                    np.int32
                ),
            )
            for hashes in (words.hashes(pc.utf8_lower(words.vocabulary)), shape_hashes)
            for width in range(1, self.longest + 1)
        ]
        for start, stop in pairwise(words.bounds.tolist()):
            doc_ngrams = np.concatenate(
                [
                    hashed[start : max(stop - width + 1, start)]
                    for width, hashed in ngrams
                ]
            )
            indices, counts = tally(doc_ngrams)
            values = np.append(np.sqrt(counts / max(len(doc_ngrams), 1)), 1).astype(
                np.float32
            )
            yield np.append(indices, np.int32(self.count - 1)), values


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimizer with a per-feature learning rate of ``alpha / (beta + gradient norm)``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 4

    def run(
        self, examples: list[tuple[np.ndarray, np.ndarray, float]], count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on one example at a time and return the weight and loss curvature for each of ``count`` features."""
        linear = np.zeros(count)
        squared_gradients = np.zeros(count)
        for indices, values, label in examples * self.epochs:
            active_linear = linear[indices]
            active_squares = squared_gradients[indices]
            weights, curvature = self._leader(active_linear, active_squares)
            gradient = (sigmoid(weights @ values) - label) * values
            squared_gradients[indices] = active_squares = active_squares + gradient**2
            linear[indices] = (
                active_linear
                + gradient
                - (self._curvature(active_squares) - curvature) * weights
            )
        return self._leader(linear, squared_gradients)

    def _curvature(self, squared_gradients: np.ndarray) -> np.ndarray:
        return (self.beta + np.sqrt(squared_gradients)) / self.alpha + self.l2

    def _leader(
        self, linear: np.ndarray, squared_gradients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        curvature = self._curvature(squared_gradients)
        return (np.clip(linear, -self.l1, self.l1) - linear) / curvature, curvature


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression model with one weight per hashed feature."""

    features: NgramFeatures
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability of label 1 based solely on its full text.

        Null or empty text is scored by the bias alone. Duplicate rows get equal scores. Other columns are ignored,
        and empty input returns no rows.
        """
        features, weights = self.features, self.weights

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    np.array(
                        [
                            weights[indices] @ values
                            for indices, values in features.of(texts)
                        ]
                    )
                )
            )

        return docs.select(
            "doc_id", map_text_column(predict_probabilities, "double").alias("score")
        )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    optimizer: Ftrl = Ftrl(),
    max_examples: int = MAX_EXAMPLES,
    examples_per_shard: int = EXAMPLES_PER_SHARD,
) -> QualityClassifier:
    """Train a classifier on at most ``max_examples`` documents that have a ``label`` of 0 or 1.

    Examples are hash-partitioned into shards sized by row count and bytes, and each shard is trained in one task. Each
    feature's weights are then averaged over the shards where they are non-zero, weighted by curvature as a measure of
    confidence. The model does not depend on partitioning or retries. Null labels and ids are ignored, and with no
    training examples every score is 0.5.
    """
    examples, num_examples = sample_labelled_documents(docs, labels, max_examples)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_examples = []
        for batch in split_batches(
            shard.sort_by([("turn", "ascending"), ("text", "ascending")]).to_batches()
        ):
            vectors = features.of(batch["text"].fill_null(""))
            shard_examples += [
                (*vector, label)
                for vector, label in zip(vectors, batch["label"].to_pylist())
            ]
        weights, curvature = optimizer.run(shard_examples, features.count)
        nonzero = np.flatnonzero(weights)
        return pa.table(
            {
                "feature": nonzero,
                "weight": weights[nonzero],
                "curvature": curvature[nonzero],
            }
        )

    text_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = (
        max(num_examples // examples_per_shard, text_bytes // TEXT_BYTES_PER_SHARD) + 1
    )
    doc_hash = F.xxhash64("doc_id")
    sharded = examples.select(
        F.pmod(doc_hash, num_shards).alias("shard"), doc_hash.alias("turn"), "*"
    )
    shard_weights = sharded.groupBy("shard").applyInArrow(
        train_shard, "feature long, weight double, curvature double"
    )
    averaged = (
        shard_weights.groupBy("feature")
        .agg(F.expr("float(sum(weight * curvature) / sum(curvature)) AS weight"))
        .toArrow()
    )
    weights = np.zeros(features.count)
    weights[averaged["feature"].to_numpy()] = averaged["weight"].to_numpy()
    return QualityClassifier(features, weights)
