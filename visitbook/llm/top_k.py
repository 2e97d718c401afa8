"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). Dimensions are assigned
round-robin to a few *lists*, so a score is the sum of one partial score per list.

1. Each list reports its top entries. The k-th best of their scores is a cutoff that the true top k must reach.
2. A vector that reaches the cutoff scores at least ``cutoff / num_lists`` in some list, so each list reports only
   the entries that meet this threshold.
3. Partial scores are summed for those candidates only, which gives their exact scores.

Any k scores give a valid cutoff, so phase 1 runs on a sample of the vectors. The cutoff is then broadcast, and the
remaining vectors go straight to phase 2, so no partial score is computed twice. Queries are broadcast in blocks to
avoid shuffling the vectors.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitbook.llm.vectors import (
    search_in_blocks,
    as_matrix,
    rank_top_k_hits,
    rebatch,
    filter_searchable,
    max_dimension,
)
from visitbook.workspace import frees_scratch, materialize

NUM_LISTS = 2
VECTORS_PER_BLOCK = 8_192
# One in this many vectors is sampled to compute the initial cutoffs.
EARLY_SPACING = 8
_QUERY_BATCH_SIZE = 128
# The score of two vectors with norms below this threshold is exactly representable as a double.
_LARGE_NORM_THRESHOLD = 1 << 26
# Scores are clamped to these bounds. Returning a score at either bound raises an error.
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    num_lists: int = NUM_LISTS,
    block_size: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` vectors for each query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer-valued ``vector`` of any magnitude. Scores are exact, and the search
    fails only if a returned score overflows a long. A query never matches its own id, ties are broken by the smaller
    id, and a query with fewer than ``k`` candidates returns them all. Shorter vectors are zero-padded. Rows with a
    null id, a null vector, or a null or non-finite component are skipped. Duplicate ids are returned once, with their
    best score. Other columns are ignored, and the result is empty if either input is empty.
    """
    sc, vectors = vectors.sparkSession.sparkContext, filter_searchable(vectors)
    is_sampled = F.pmod(F.xxhash64("vec_id"), F.lit(EARLY_SPACING)) == 0

    def find_hits(
        df: DataFrame,
        query_block: Broadcast[pa.Table],
        cutoffs: Broadcast[pa.Table] | None,
    ) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_batches = list(
                _iter_query_batches(query_block.value, cutoffs and cutoffs.value, k)
            )
            for block in rebatch(batches, block_size):
                matrix = as_matrix(block["vector"], max_dimension(block["vector"]))
                groups = [
                    _DimensionLists(
                        block["vec_id"].to_numpy()[idx], matrix[idx], num_lists
                    )
                    for idx in _split_by_norm(matrix)
                ]
                for group, query_batch in product(groups, query_batches):
                    query_batch.search(group)
            return (query_batch.hits() for query_batch in query_batches)

        return df.mapInArrow(search_partition, "query_id long, vec_id long, score long")

    @frees_scratch
    def search_block(query_block: Broadcast[pa.Table]) -> DataFrame:
        sample_hits = materialize(
            rank_top_k_hits(
                find_hits(vectors.filter(is_sampled), query_block, None),
                k,
                highest=True,
            )
        )
        # Collects at most one row per query in the block.
        cutoffs = sc.broadcast(
            sample_hits.filter(F.col("rank") == k).select("query_id", "score").toArrow()
        )
        remaining_hits = find_hits(vectors.filter(~is_sampled), query_block, cutoffs)
        return rank_top_k_hits(
            remaining_hits.unionByName(sample_hits.drop("rank")), k, highest=True
        )

    error_msg = F.format_string(
        "The score of query %d and vector %d does not fit in a long",
        "query_id",
        "vec_id",
    )
    checked_score = F.when(
        F.col("score").isin(_LOWEST, _HIGHEST), F.raise_error(error_msg)
    ).otherwise(F.col("score"))
    return search_in_blocks(queries, k, search_block).withColumn("score", checked_score)


class _DimensionLists:
    """A block of vectors with their dimensions assigned round-robin to the lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, num_lists: int):
        self.ids = ids
        self._longest = _l2_norms(vectors).max()
        self._parts = [
            np.ascontiguousarray(vectors[:, i::num_lists].T) for i in range(num_lists)
        ]

    def partial_scores(self, queries: np.ndarray) -> np.ndarray:
        """Return partial scores of shape (lists, queries, vectors) in the fastest dtype that keeps them exact."""
        max_score = max(self._longest, 1) * max(_l2_norms(queries).max(), 1)
        scores = []
        for i, part in enumerate(self._parts):
            query_part = queries[:, i :: len(self._parts)][:, : len(part)]
            scores.append(
                _to_exact_dtype(query_part, max_score)
                @ _to_exact_dtype(part[: query_part.shape[1]], max_score)
            )
        return np.stack(scores)


class _QueryBatch:
    """Tracks the running top k for a batch of queries within one task, raising the cutoffs as better hits are found."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, cutoffs: np.ndarray, k: int
    ):
        self._ids = ids
        self._vectors = vectors
        self._cutoffs = cutoffs
        self._k = k
        self._best = np.empty((3, 0), np.int64)

    def search(self, lists: _DimensionLists) -> None:
        partial_scores = lists.partial_scores(self._vectors)
        if (self._cutoffs == _LOWEST).any():
            # Take k + 1 candidates, since one of them may be the query itself.
            self._resolve(
                _top_candidate_mask(partial_scores, self._k + 1),
                partial_scores,
                lists.ids,
            )
        thresholds = self._cutoffs[:, None] // len(partial_scores)
        candidate_mask = (partial_scores >= thresholds).any(axis=0)
        candidate_mask[self._cutoffs == _LOWEST] = True
        self._resolve(candidate_mask, partial_scores, lists.ids)

    def hits(self) -> pa.RecordBatch:
        query_idx, vec_ids, scores = self._best
        return pa.record_batch(
            {"query_id": self._ids[query_idx], "vec_id": vec_ids, "score": scores}
        )

    def _resolve(
        self,
        candidate_mask: np.ndarray,
        partial_scores: np.ndarray,
        vec_ids: np.ndarray,
    ) -> None:
        query_idx, vec_idx = np.nonzero(candidate_mask)
        scores = np.clip(
            partial_scores[:, query_idx, vec_idx].sum(axis=0), _LOWEST, _HIGHEST
        ).astype(np.int64)
        is_hit = (vec_ids[vec_idx] != self._ids[query_idx]) & (
            scores >= self._cutoffs[query_idx]
        )
        hits = np.hstack(
            [self._best, np.stack([query_idx, vec_ids[vec_idx], scores])[:, is_hit]]
        )
        hits = hits[:, np.lexsort([~hits[2], hits[1], hits[0]])]
        hits = hits[:, np.diff(hits[:2], prepend=-1).any(axis=0)]
        hits = hits[:, np.lexsort([~hits[2], hits[0]])]
        ranks = np.arange(1, hits.shape[1] + 1) - np.searchsorted(hits[0], hits[0])
        self._best = hits[:, ranks <= self._k]
        self._cutoffs[hits[0, ranks == self._k]] = hits[2, ranks == self._k]


def _iter_query_batches(
    queries: pa.Table, cutoffs: pa.Table | None, k: int
) -> Iterator[_QueryBatch]:
    ids = queries["vec_id"].to_numpy()
    vectors = as_matrix(queries["vector"], max_dimension(queries["vector"]))
    initial_cutoffs = np.full(len(ids), _LOWEST)
    if cutoffs:
        initial_cutoffs[
            pc.index_in(cutoffs["query_id"], queries["vec_id"]).to_numpy()
        ] = cutoffs["score"].to_numpy()
    for norm_group in _split_by_norm(vectors):
        for idx in np.split(
            norm_group, range(_QUERY_BATCH_SIZE, len(norm_group), _QUERY_BATCH_SIZE)
        ):
            yield _QueryBatch(ids[idx], vectors[idx], initial_cutoffs[idx], k)


def _top_candidate_mask(partial_scores: np.ndarray, top_n: int) -> np.ndarray:
    """Return a per-query mask of the vectors that rank in the ``top_n`` of any list."""
    top_n = min(top_n, partial_scores.shape[2])
    mask = np.zeros(partial_scores.shape[1:], bool)
    for scores in partial_scores:
        np.put_along_axis(
            mask, np.argpartition(scores, -top_n)[:, -top_n:], True, axis=1
        )
    return mask


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


def _split_by_norm(vectors: np.ndarray) -> list[np.ndarray]:
    """Split row indices by norm, so that only large-norm vectors pay for slow wide-integer arithmetic."""
    has_small_norm = _l2_norms(vectors) < _LARGE_NORM_THRESHOLD
    return [
        np.flatnonzero(mask) for mask in (has_small_norm, ~has_small_norm) if mask.any()
    ]


def _to_exact_dtype(matrix: np.ndarray, max_score: float) -> np.ndarray:
    """Cast to the first of float64, int64 or Python int that represents scores up to ``max_score`` exactly."""
    if max_score < 1 << 62:
        return np.ascontiguousarray(
            matrix, np.float64 if max_score <= 1 << 52 else np.int64
        )
    return np.frompyfunc(int, 1, 1)(matrix)
