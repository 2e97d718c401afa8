"""Approximate nearest neighbour search by Euclidean distance, using LSH collision counting.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search" (2015).
Each hash function is a single random projection, and its hash table holds the vectors sorted by projected value.
A vector *collides* with a query if it falls in the window centred on the query's projection. Increasing the search
radius only widens the windows (virtual rehashing). Exact distances are computed only for vectors that reach the
collision threshold.

Each task indexes its partition one shard at a time, and queries are broadcast in blocks. This avoids both shuffling
the vectors and bucket skew from duplicates. Large groups of duplicates are also cheap: identical queries share one
search, and each shard indexes only the duplicates that can win a tie-break.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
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

# Minimum and maximum growth factor of the search radius per iteration.
RADIUS_GROWTH_BOUNDS = (1.3, 64.0)
# Pad windows by this fraction of the query's norm so that rounding errors cannot exclude an exact duplicate.
_ROUNDING_TOLERANCE = 1e-12
# If an iteration adds more than this fraction of all index entries, a full recount beats an incremental scan.
_WALKED_SHARE = 0.05


@dataclass(frozen=True)
class LshConfig:
    """LSH indexing and search parameters.

    Each window extends ``half_width`` times the radius on either side of the query. A vector just inside the radius
    is missed with probability at most ``miss_probability``, and closer vectors less often. More ``projections`` meet
    this bound with fewer exact distance computations. A shard's index uses 26 bytes per vector per projection.
    """

    projections: int = 128
    half_width: float = 1.36
    miss_probability: float = 0.05
    vectors_per_shard: int = 8_192
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The collision count at which a vector becomes a candidate: the highest that meets ``miss_probability``."""
        trials = self.projections
        collision_prob = math.erf(self.half_width / math.sqrt(2))
        pmf = np.ones(1)
        for _ in range(trials):
            pmf = np.convolve(pmf, [1 - collision_prob, collision_prob])
        return int(np.searchsorted(np.cumsum(pmf), self.miss_probability, "right"))

    def directions(self, width: int) -> np.ndarray:
        """Return the projection matrix, with one column per hash function. A larger ``width`` only appends rows."""
        return np.random.default_rng(self.seed).standard_normal(
            (width, self.projections)
        )


# A miss probability of 0 gives a threshold of 0, which makes the search exact.
EXHAUSTIVE_CONFIG = LshConfig(projections=1, miss_probability=0.0)


def find_nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``; other columns are ignored. The score is the exact distance in double
    precision. Rows with the query's own id are excluded, ties are broken by smallest id, and a query with fewer than
    ``k`` candidates returns all of them. Shorter vectors are zero-padded. Rows with a null id, a null vector, or a
    null or non-finite component are skipped. Duplicate ids are returned once, with their minimum distance. The result
    is empty if either input is empty. Which neighbours are missed may depend on how the vectors are partitioned.
    """

    def search_block(broadcast_queries: Broadcast[pa.Table]) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_table = broadcast_queries.value
            query_ids = query_table["vec_id"].to_numpy()
            group_ids = _duplicate_group_ids(
                as_matrix(query_table["vector"], max_dimension(query_table["vector"]))
            )
            _, first_indices, group_sizes = np.unique(
                group_ids, return_index=True, return_counts=True
            )
            # Identical queries share a search, which needs k + 1 results because self-matches are dropped later.
            group_results = [
                (
                    TopKNeighbours(query_id, k)
                    if size == 1
                    else TopKNeighbours(None, k + 1)
                )
                for query_id, size in zip(
                    query_ids[first_indices].tolist(), group_sizes
                )
            ]
            for shard in rebatch(batches, config.vectors_per_shard):
                width = max_dimension(shard["vector"], query_table["vector"])
                candidates = _limit_duplicates(
                    shard["vec_id"].to_numpy(), as_matrix(shard["vector"], width), k + 1
                )
                index = CollisionIndex(*candidates, config)
                for query, neighbours in zip(
                    as_matrix(query_table["vector"].take(first_indices), width),
                    group_results,
                ):
                    index.search(query, neighbours)
            if results := [group_results[group_id] for group_id in group_ids]:
                yield pa.record_batch(
                    {
                        "query_id": np.repeat(
                            query_ids, [len(result.ids) for result in results]
                        ),
                        "vec_id": np.concatenate([result.ids for result in results]),
                        "score": np.concatenate(
                            [result.distances for result in results]
                        ),
                    }
                )

        hits = filter_searchable(vectors).mapInArrow(
            search_partition, "query_id long, vec_id long, score double"
        )
        return rank_top_k_hits(hits.filter("vec_id != query_id"), k, highest=False)

    return search_in_blocks(queries, k, search_block)


def compute_recall_by_query(
    queries: DataFrame, vectors: DataFrame, k: int, config: LshConfig = LshConfig()
) -> DataFrame:
    """Measure per-query recall against an exact search, for tuning ``config`` on a dataset.

    For each ``query_id``, ``n_true`` counts the true neighbours and ``n_found`` counts the hits no farther than the
    farthest true neighbour, so tied vectors are interchangeable. Rows are filtered as in
    ``find_nearest_neighbours``, and queries with no candidates are omitted.
    """
    exact_by_query = find_nearest_neighbours(
        queries, vectors, k, EXHAUSTIVE_CONFIG
    ).groupBy("query_id")
    ground_truth = exact_by_query.agg(
        F.count("*").alias("n_true"), F.max("score").alias("farthest")
    )
    hits = ground_truth.join(
        find_nearest_neighbours(queries, vectors, k, config), "query_id", "left"
    )
    return hits.groupBy("query_id", "n_true").agg(
        F.count_if(F.col("score") <= F.col("farthest")).alias("n_found")
    )


def _duplicate_group_ids(matrix: np.ndarray) -> np.ndarray:
    """Assign each row a 0-based group id, shared only by byte-identical rows."""
    group_ids: dict[bytes, int] = {}
    return np.array(
        [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in matrix],
        np.int64,
    )


def _limit_duplicates(
    ids: np.ndarray, matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``count`` smallest distinct ids per group of identical rows. The others can never win a tie-break."""
    pairs, row_indices = np.unique(
        np.column_stack([_duplicate_group_ids(matrix), ids]), axis=0, return_index=True
    )
    group_ids = pairs[:, 0]
    keep_indices = np.sort(
        row_indices[
            np.arange(len(row_indices)) - np.searchsorted(group_ids, group_ids) < count
        ]
    )
    return ids[keep_indices], matrix[keep_indices]


class TopKNeighbours:
    """Running top-k results for one query. If ``query_id`` is set, the search skips vectors with that id."""

    def __init__(self, query_id: int | None, k: int):
        self.query_id, self.k = query_id, k
        self.ids = np.empty(0, np.int64)
        self.distances = np.empty(0)

    @property
    def radius(self) -> float:
        """The pruning radius: the k-th smallest distance, or infinity until ``k`` neighbours are found."""
        return self.distances[-1] if len(self.ids) == self.k else math.inf

    def add(self, ids: np.ndarray, distances: np.ndarray) -> None:
        in_radius = distances <= self.radius
        ids = np.append(self.ids, ids[in_radius])
        distances = np.append(self.distances, distances[in_radius])
        order = np.lexsort([ids, distances])
        top_k_indices = order[
            np.sort(np.unique(ids[order], return_index=True)[1])[: self.k]
        ]
        self.ids, self.distances = ids[top_k_indices], distances[top_k_indices]


class CollisionIndex:
    """LSH index over one shard, with the vectors sorted by each projection."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LshConfig):
        self._ids = ids
        self._vectors = np.asarray(vectors, np.float64)
        self._hashing = config
        self._directions = config.directions(vectors.shape[1])
        self._threshold = config.threshold
        projected = self._directions.T @ self._vectors.T
        order = np.argsort(projected)
        self._rows = order.ravel()
        self._keys = _keys(np.take_along_axis(projected, order, axis=1))
        self._firsts = np.arange(config.projections) * len(ids)
        self._places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)

    def search(self, query: np.ndarray, neighbours: TopKNeighbours) -> None:
        """Update ``neighbours``, growing the radius until it covers the k-th neighbour or all vectors are verified."""
        centres = (query @ self._directions)[:, None]
        low = high = np.searchsorted(self._keys, _keys(centres))
        tolerance = max(
            _ROUNDING_TOLERANCE * np.linalg.norm(query), np.finfo(float).tiny
        )
        is_bounded = neighbours.radius < math.inf
        radius = (
            neighbours.radius
            if is_bounded
            else max(self._first_radius(low, neighbours.k), tolerance)
        )
        collisions = np.zeros(len(self._ids), np.int64)
        unverified = self._ids != neighbours.query_id
        while unverified.any() and radius < math.inf:
            half_window = self._hashing.half_width * radius + tolerance
            new_low, new_high = (
                np.searchsorted(
                    self._keys, _keys(centres + [-half_window, half_window])
                )
                .reshape(-1, 2)
                .T
            )
            starts = np.append(new_low, high)
            stops = np.append(low, new_high)
            if (stops - starts).sum() < _WALKED_SHARE * len(self._rows):
                collisions += self._walk(starts, stops)
            else:
                collisions[:] = self._recount(new_low, new_high)
            low, high = new_low, new_high

            candidates = np.flatnonzero(unverified & (collisions >= self._threshold))
            unverified[candidates] = False
            neighbours.add(
                self._ids[candidates],
                np.linalg.norm(self._vectors[candidates] - query, axis=1),
            )
            if neighbours.radius <= radius:
                return
            kth_highest_count = np.searchsorted(
                np.cumsum(np.bincount(collisions)), len(collisions) - neighbours.k
            )
            radius = min(radius * self._growth(kth_highest_count), neighbours.radius)

    def _growth(self, collisions: int) -> float:
        """Estimate the radius growth factor needed for a vector with this collision count to reach the threshold."""
        rates = (
            (count + 0.5) / (self._hashing.projections + 1)
            for count in (collisions, self._threshold)
        )
        current_z, target_z = (NormalDist().inv_cdf((1 + rate) / 2) for rate in rates)
        return min(
            max(target_z / current_z, RADIUS_GROWTH_BOUNDS[0]), RADIUS_GROWTH_BOUNDS[1]
        )

    def _walk(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Count each vector's occurrences in the given ranges of the sorted arrays."""
        row_slices = [
            self._rows[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        return np.bincount(np.concatenate(row_slices), minlength=len(self._ids))

    def _recount(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Recount collisions from the vectors' sorted positions, given one window per projection.

        Positions below a window wrap around in the unsigned subtraction, so one comparison checks both bounds.
        """
        starts, sizes = (
            values.astype(self._places.dtype)[:, None]
            for values in (low - self._firsts, high - low)
        )
        return (
            (self._places - starts < sizes)
            .view(np.uint8)
            .sum(axis=0, dtype=np.min_scalar_type(len(low)))
        )

    def _first_radius(self, positions: np.ndarray, k: int) -> float:
        """Estimate the initial radius: the smallest at which a typical window holds ``k`` vectors on each side."""
        low, high = (
            np.clip(positions + step, self._firsts, self._firsts + len(self._ids) - 1)
            for step in (-k, k)
        )
        return (
            np.median(self._keys.imag[high] - self._keys.imag[low])
            / 2
            / self._hashing.half_width
        )


def _keys(projected: np.ndarray) -> np.ndarray:
    """Flatten projected values into composite sort keys of (projection index, value).

    Keys are complex numbers, which NumPy sorts lexicographically, so one binary search covers all projections.
    """
    keys = np.empty(projected.shape, complex)
    keys.real, keys.imag = np.arange(len(projected))[:, None], projected
    return keys.ravel()
