"""Whitespace tokenization of texts into flat arrays. A word is a run of characters other than ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from visitbook.llm.corpus import map_text_column

# The odd number closest to 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts, in order.

    ``codes`` holds each word's index in ``vocabulary``, and ``owners`` the index of its text. The words of text
    ``i`` span ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(is_non_empty).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.owners: np.ndarray = (
            pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
        )
        self.bounds: np.ndarray = np.searchsorted(
            self.owners, np.arange(len(texts) + 1)
        )

    def hashes(self, word_forms: pa.Array | None = None) -> np.ndarray:
        """Return a 64-bit hash per word. If given, ``word_forms`` supplies the form to hash per vocabulary entry."""
        entries = (
            (self.vocabulary if word_forms is None else word_forms)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )[self.codes]

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or booleans for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(word_values, dtype=np.int64)])[self.bounds]
        )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined += hashes[offset : offset + num_windows]
        combined *= HASH_MULTIPLIER
    return combined


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""

    def count_words(texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        text_indices = pc.list_parent_indices(word_lists).filter(
            pc.not_equal(word_lists.flatten(), "")
        )
        return pa.array(np.bincount(text_indices.to_numpy(), minlength=len(texts)))

    return map_text_column(count_words, "long")
