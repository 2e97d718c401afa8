"""Circulant MinHash sketches of documents' word shingles.

The method follows Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from visitbook.llm.corpus import map_text_column, split_batches
from visitbook.llm.words import HASH_MULTIPLIER, TokenizedTexts, tally, window_hashes

DOMAIN_BITS = 20
# A parity sketch starts at this many 64-bit words and doubles until it has PARITY_BITS_PER_SHINGLE bits per shingle.
PARITY_WORDS = 16
PARITY_BITS_PER_SHINGLE = 2
SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A pair with Jaccard similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** bands``. With the
    defaults, this false negative rate is 2 in a million at 0.75, and 5 in a billion at 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_rows: int = 5
    seed: int = 0


class CirculantMinHash:
    """Compute MinHash signatures of any length from two permutations.

    The first permutation scatters a set over the domain. Signature value ``k`` is the minimum of the second
    permutation, circularly shifted by ``k``, over the permuted set. An element's values for all shifts are therefore
    contiguous in memory, and no separate hash is needed for each signature value.
    """

    def __init__(
        self, signature_length: int, seed: int, domain_bits: int = DOMAIN_BITS
    ):
        rng = np.random.default_rng(seed)
        domain = np.arange(1 << domain_bits, dtype=np.int32)
        self.scatter = rng.permutation(domain)
        self.circle = rng.permutation(domain)
        self._shifts = sliding_window_view(
            np.resize(self.circle, len(domain) + signature_length - 1), signature_length
        )
        self._spare_bits = np.uint64(64 - domain_bits)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the signature of a set of 64-bit hashes, using their high bits as indices into the domain."""
        indices = self.scatter[hashes >> self._spare_bits]
        min_values = np.full(self._shifts.shape[1], len(self.circle), np.int32)
        for start in range(0, len(indices), SHINGLE_BATCH_SIZE):
            np.minimum(
                min_values,
                self._shifts[indices[start : start + SHINGLE_BATCH_SIZE]].min(axis=0),
                out=min_values,
            )
        return min_values


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased ``width``-word shingles. A shorter text yields one, or none if it has no words."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def _hashed_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's shingles, as defined by ``shingle_set``, as sorted 64-bit hashes."""
    words = TokenizedTexts(pc.ascii_lower(texts.fill_null("")))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= width:
            yield tally(shingle_hashes[start : stop - width + 1])[0]
        else:
            yield window_hashes(word_hashes[start:stop], max(stop - start, 1))


def hashed_shingles(width: int) -> Column:
    """Return the distinct shingles of ``text`` as an array of 64-bit hashes."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles.view(np.int64)
                for shingles in _hashed_shingle_sets(texts, width)
            ],
            pa.list_(pa.int64()),
        )

    return map_text_column(hash_shingles, "array<long>")


def _compute_parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute a bitmap with one bit per hash bin, set if the bin holds an odd number of shingles.

    XORing the two halves of a sketch gives the sketch of half the size.
    """
    num_bins = max(
        64 * PARITY_WORDS,
        1 << (PARITY_BITS_PER_SHINGLE * len(shingles) - 1).bit_length(),
    )
    return np.packbits(
        np.bincount(shingles.view(np.int64) & (num_bins - 1), minlength=num_bins) & 1
    ).view(np.int64)


def _compute_band_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute an LSH bucket key for each signature and band by hashing the band's index and values."""
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * HASH_MULTIPLIER
    for band_row in (
        signatures.astype(np.uint64)
        .reshape(len(signatures), num_bands, -1)
        .transpose(2, 0, 1)
    ):
        keys = (keys ^ (keys >> np.uint64(32)) ^ band_row) * HASH_MULTIPLIER
    return keys.view(np.int64)


def _to_list_array(rows: Sequence[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, rows)]), np.concatenate(rows)
    )


def sketch_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, 128-bit shingle set ``digest``, ``parity`` and LSH ``buckets``.

    The Hamming distance between two parity sketches, folded to the same size, is a lower bound on the size of the
    symmetric difference of their shingle sets.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(
            similarity.bands * similarity.band_rows, similarity.seed
        )
        for batch in split_batches(batches):
            shingle_sets = list(
                _hashed_shingle_sets(batch["text"], similarity.shingle_words)
            )
            signatures = np.stack(
                [minhash.signature(shingles) for shingles in shingle_sets]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "parity": _to_list_array(
                        [_compute_parity_sketch(shingles) for shingles in shingle_sets]
                    ),
                    "buckets": _to_list_array(
                        _compute_band_buckets(signatures, similarity.bands)
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, parity array<long>, buckets array<long>"
    return docs.mapInArrow(sketch_batches, schema)
