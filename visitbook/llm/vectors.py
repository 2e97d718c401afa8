"""Helpers for tables of ``vec_id`` and ``vector``: row filtering, matrix conversion and shared search logic."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitbook.llm.blocks import map_table_blocks
from visitbook.workspace import temporary_table


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector``, dropping vectors that are null or have null or non-finite components."""
    is_finite = F.forall(
        "vector", lambda component: F.abs(component.cast("double")) < math.inf
    )
    return df.select(F.col("vec_id").cast("long"), "vector").filter(is_finite)


def quantize(embedding_col: str, scale: int = 256) -> Column:
    """Compute ``floor(scale * x)`` for each component. Results are doubles, which are exact at any magnitude."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(
            F.abs(scaled) < float(1 << 53), F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.transform(embedding_col, quantize_component)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of ``batch_size`` rows. The last batch may be smaller."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer:
        yield buffer


def max_dimension(*columns: pa.Array | pa.ChunkedArray) -> int:
    """Return the largest vector dimension across the given columns."""
    return max(
        pc.max(pc.list_value_length(vectors)).as_py() or 0 for vectors in columns
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row each: int64 for signed integers, float64 otherwise."""
    lengths = pc.list_value_length(vectors).to_numpy()
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros(
        (len(vectors), width), np.int64 if components.dtype.kind == "i" else np.float64
    )
    matrix[np.arange(width) < lengths[:, None]] = components
    return matrix


def filter_searchable(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite vector."""
    return filter_finite_vectors(df).filter(F.isnotnull("vec_id"))


def search_in_blocks(
    queries: DataFrame, k: int, search_block: Callable[[Broadcast[pa.Table]], DataFrame]
) -> DataFrame:
    """Run ``search_block`` over all searchable queries, broadcast in blocks sized to allow for ``k`` hits per query.

    Queries are deduplicated by id, keeping the lexicographically greatest vector.
    """
    with temporary_table(
        filter_searchable(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    ) as deduped_df:
        width = deduped_df.agg(F.max(F.size("vector"))).first()[0] or 0
        return map_table_blocks(
            deduped_df, ["vec_id"], 8 * (1 + 2 * width + 3 * k), search_block
        )


def rank_top_k_hits(hits: DataFrame, k: int, highest: bool) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` hits, deduplicated by id."""
    agg_fn, sort_order = (F.max, F.desc) if highest else (F.min, F.asc)
    deduped_df = hits.groupBy("query_id", "vec_id").agg(agg_fn("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(sort_order("score"), "vec_id")
    )
    return deduped_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
