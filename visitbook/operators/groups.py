"""Skew-resistant alternatives to per-group window functions.

A window sorts an entire group in one task. These operators aggregate before shuffling or range-partition large groups.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitbook.functions.basics import ColumnOrName, column, quoted
from visitbook.operators.joins import join_lookup
from visitbook.workspace import materialize, materialize_if_large


def _pick_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    count_col: str | None,
) -> DataFrame:
    keys = [quoted(key) for key in keys]
    selected_row = agg_func(
        F.struct(*map(column, columns)), F.struct(*map(column, order_by))
    )
    grouped = df.groupBy(*keys).agg(
        selected_row.alias("_kept"), F.count("*").alias("_rows")
    )
    return grouped.select(
        *keys, "_kept.*", *([F.col("_rows").alias(count_col)] if count_col else [])
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Return ``columns`` from the first row per key, with the group's row count in ``count_col`` if given.

    Nulls sort first unless wrapped in ``nulls_last_key``. ``order_by`` should break all ties between distinct rows.
    """
    return _pick_per_key(F.min_by, df, keys, order_by, columns, count_col)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``columns`` from the last row per key, using the same ordering as ``first_per_key``."""
    return _pick_per_key(F.max_by, df, keys, order_by, columns, None)


def propagate_from_source_row(
    df: DataFrame,
    keys: Sequence[str],
    is_source: Column,
    columns: Sequence[str],
    flag_col: str,
) -> DataFrame:
    """Copy ``columns``, including null values, from each key's single source row to all rows with that key.

    Rows whose key has no source row are kept, with nulls in ``columns`` and ``flag_col`` set to false.
    """
    source_rows = df.filter(is_source).select(
        *keys, *columns, F.lit(True).alias(flag_col)
    )
    return join_lookup(df.drop(*columns), source_rows, keys).fillna({flag_col: False})


def with_running_total(
    df: DataFrame, key: str, order_by: str, weight: Column
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``weight`` within each group, and ``total``, the group's sum.

    ``key`` must not be null (wrap it in a struct) and ``order_by`` must be unique within a group. Range
    partitioning splits a large group across tasks; only the per-partition subtotals are combined in a single task.
    """
    repartitioned = df.withColumn("_weight", weight).repartitionByRange(key, order_by)
    with_partition_id = materialize(
        repartitioned.withColumn("_slice", F.spark_partition_id())
    )
    group_window = Window.partitionBy(key)
    subtotals = with_partition_id.groupBy(key, "_slice").agg(
        F.sum("_weight").alias("_subtotal")
    )
    offsets = subtotals.select(
        key,
        "_slice",
        (
            F.sum("_subtotal").over(group_window.orderBy("_slice")) - F.col("_subtotal")
        ).alias("_before"),
        F.sum("_subtotal").over(group_window).alias("total"),
    )
    partition_cumsum = F.sum("_weight").over(
        Window.partitionBy(key, "_slice").orderBy(order_by)
    )
    result = with_partition_id.join(offsets, [key, "_slice"]).withColumn(
        "running", F.col("_before") + partition_cumsum
    )
    return result.drop("_weight", "_slice", "_before")


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, content: Column
) -> DataFrame:
    """Find all rows with a duplicate key, including null keys. ``order_by`` must be unique.

    Returns the keys, the ``order_by`` column, ``copies`` (rows per key), ``copy_no`` (1-based row number within
    the key) and ``same_as_first`` (whether ``content`` matches the key's first row).
    """
    keyed_df = df.select(
        F.struct(*keys).alias("_key"), order_by, content.alias("_content")
    )
    key_stats = keyed_df.groupBy("_key").agg(
        F.min_by("_content", order_by).alias("_first"), F.count("*").alias("copies")
    )
    duplicates = join_lookup(
        keyed_df,
        materialize_if_large(key_stats.filter(F.col("copies") > 1)),
        ["_key"],
        "inner",
    )
    same_as_first = F.col("_content").eqNullSafe(F.col("_first")).alias("same_as_first")
    numbered = with_running_total(
        duplicates.select("_key", order_by, "copies", same_as_first),
        "_key",
        order_by,
        F.lit(1),
    )
    return numbered.select(
        order_by, "_key.*", "copies", F.col("running").alias("copy_no"), "same_as_first"
    )
