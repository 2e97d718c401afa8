"""Skew-resistant joins and joins with match indicators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitbook.functions.basics import any_of, typed_literal, null_as_false, quoted
from visitbook.workspace import (
    has_small_inputs,
    is_file_scan,
    is_small,
    materialize,
    materialize_if_large,
    get_shuffle_partitions,
    guard_broadcast,
)

# Hot keys are detected from a sample. Sampling only affects partitioning, not the join result.
SAMPLED_SHARE = 0.01
ROWS_PER_SHARD = 10_000
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Maximum Bloom filter size in 64-bit words, and the key count above which a filter is not worth building.
FILTER_WORDS = 1 << 20
BLOOM_FILTER_CAPACITY = 16 * FILTER_WORDS


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with one or a few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. A lookup known to be small is broadcast.
    Otherwise hot keys are salted: their rows are spread across tasks and the matching lookup rows are replicated.
    ``counts`` identifies hot keys: pass the result of ``estimate_key_counts``, or the lookup itself if it has one
    row per key with a ``count`` column. If omitted, counts are estimated from ``rows``, which is materialized first
    to avoid recomputation unless it is a plain file scan.
    Null keys never match; wrap the keys in a struct for a null-safe join.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined as {how!r}")
    keys = list(keys)
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), keys, how)

    if counts is None:
        rows = rows if is_file_scan(rows) else materialize(rows)
        counts = estimate_key_counts(rows, keys)
    elif counts is lookup:
        counts = lookup.filter(F.col("count") > ROWS_PER_SHARD)
    max_buckets = get_shuffle_partitions(rows.sparkSession)
    num_buckets = _num_salt_buckets(counts, keys, max_buckets)
    salt_range = F.when(
        any_of(F.isnull(quoted(key)) for key in keys), max_buckets
    ).otherwise(num_buckets)
    salted_rows = rows.withColumn(
        "_salt",
        F.when(salt_range > 1, F.pmod(_row_hash(rows), salt_range))
        .otherwise(0)
        .cast("int"),
    )
    salted_lookup = guard_broadcast(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_rows.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def estimate_key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a weighted sample whose ``count`` sums to each key's approximate row count. Reads only the key columns."""
    return (
        rows.select(*map(quoted, keys))
        .sample(SAMPLED_SHARE, seed=0)
        .withColumn("count", F.lit(1 / SAMPLED_SHARE))
    )


def _num_salt_buckets(counts: DataFrame, keys: list[str], max_buckets: int) -> Column:
    """Return the number of salt buckets for a row's key. Only the hashes of hot keys are collected to the driver."""
    # Cast to string so that keys hash consistently across tables with different integer widths.
    key_hash = F.xxhash64(*[F.col(quoted(name)).cast("string") for name in keys])
    required_buckets = counts.groupBy(key_hash).agg(
        F.ceil(F.sum("count") / ROWS_PER_SHARD).alias("shards")
    )
    hot_keys = (
        required_buckets.filter("shards > 1")
        .orderBy(F.desc("shards"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    if not hot_keys:
        return F.lit(1)
    hashes, bucket_counts = zip(*hot_keys)
    buckets_by_hash = F.map_from_arrays(
        typed_literal(hashes, "array<long>"), typed_literal(bucket_counts, "array<int>")
    )
    return F.when(
        key_hash.isin(*hashes), F.least(buckets_by_hash[key_hash], F.lit(max_buckets))
    ).otherwise(1)


def _row_hash(rows: DataFrame) -> Column:
    """Return a per-row hash that is deterministic across task retries."""
    if is_file_scan(rows):
        return F.xxhash64(F.monotonically_increasing_id())
    # After a shuffle, a retried task gets the same rows in a different order, so hash the row contents.
    return F.xxhash64(
        F.spark_partition_id(),
        *[quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype],
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for a materialized lookup with the same key types.

    Uses a fixed-size Bloom filter, so ``rows`` is not shuffled. If the input is small or the lookup exceeds the
    filter's capacity, all rows are returned as possible matches.
    """
    if has_small_inputs(rows) or lookup.count() > BLOOM_FILTER_CAPACITY:
        return rows, rows.limit(0)
    probed = _probe_bloom_filter(rows, lookup, keys)
    return probed.filter("_may_match").drop("_may_match"), probed.filter(
        "NOT _may_match"
    ).drop("_may_match")


def _probe_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``_may_match``, indicating whether each row's key passes a Bloom filter built from ``lookup``."""
    hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    word_index = F.expr(f"pmod({hash_sql} >> 12, {FILTER_WORDS})")
    bitmask = F.expr(
        f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(({hash_sql} >> 6) & 63))"
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    return probed.withColumn(
        "_may_match", null_as_false(F.col("_bits").bitwiseAND(bitmask) == bitmask)
    ).drop(*bloom_filter.columns)


def filter_by_key_flag(
    rows: DataFrame, key_stats: DataFrame, key: str, flag: str
) -> DataFrame:
    """Keep the rows whose key has ``flag`` set in ``key_stats``, a materialized table of every key and its ``count``.

    Intended for large inputs where most rows are kept. Rows are checked against a Bloom filter of the excluded keys.
    Since every key is known, the few false positives are listed separately, so the result is exact and ``rows`` is
    read once. It is shuffled only if the false positive list is too large to broadcast. Rows with a null key are dropped.
    """
    rows = rows.filter(F.isnotnull(quoted(key)))
    included_keys = key_stats.filter(F.col(flag)).select(quoted(key))
    excluded_keys = materialize(
        key_stats.filter(~null_as_false(F.col(flag))).select(quoted(key))
    )
    if is_small(excluded_keys):
        return rows.join(F.broadcast(excluded_keys), key, "left_anti")
    false_positives = materialize(
        _probe_bloom_filter(included_keys, excluded_keys, [key])
        .filter("_may_match")
        .toDF(key, "_spared")
        .distinct()
    )
    if not is_small(false_positives):
        return join_lookup(rows, included_keys, [key], "left_semi", key_stats)
    probed = _probe_bloom_filter(rows, excluded_keys, [key]).join(
        F.broadcast(false_positives), key, "left"
    )
    return probed.filter("NOT _may_match OR _spared").drop("_may_match", "_spared")


def join_sparse(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``join_lookup``, for a large input with few matches in a materialized lookup with the same key types.

    ``split_by_bloom_filter`` keeps most unmatched rows out of the shuffle, at the cost of reading ``rows`` twice for
    ``left`` and ``left_anti``. If keys are skewed, the lookup must provide each key's row count as ``count``.
    """
    if is_small(lookup):
        return join_lookup(rows, lookup, keys, how)
    counts = (
        lookup
        if "count" in lookup.columns
        else lookup.limit(0).withColumn("count", F.lit(0))
    )
    candidates, unmatched = split_by_bloom_filter(rows, lookup, keys)
    joined = join_lookup(candidates, lookup, keys, how, counts)
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _distinct_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize_if_large(table.select(*map(quoted, keys)).distinct())


def semi_join_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``lookup``."""
    return join_lookup(rows, _distinct_keys(lookup, keys), keys, "left_semi")


def anti_join_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``lookup``. Rows with a null key are kept."""
    return join_lookup(rows, _distinct_keys(lookup, keys), keys, "left_anti")


def flag_matching_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether each row's key is in ``lookup``."""
    joined = join_lookup(
        rows, _distinct_keys(lookup, keys).withColumn(flag, F.lit(True)), keys
    )
    return joined.withColumn(flag, F.isnotnull(flag))


def join_indicator(in_left: Column, in_right: Column, labels: Sequence[str]) -> Column:
    """Return a row's match label, given ``labels`` in the order: both, left only, right only."""
    both, left_only, right_only = labels
    return (
        F.when(in_left & in_right, both).when(in_left, left_only).otherwise(right_only)
    )


def outer_join_with_indicator(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str],
    indicator_col: str = "side",
) -> DataFrame:
    """Full outer join two tables with unique keys, adding a column that indicates which side had each key."""
    flagged_left = left.withColumn("_left", F.lit(True))
    flagged_right = right.withColumn("_right", F.lit(True))
    joined = flagged_left.join(flagged_right, list(keys), "full")
    return joined.withColumn(
        indicator_col, join_indicator(F.col("_left"), F.col("_right"), labels)
    ).drop("_left", "_right")


def conform_to_spine(
    spine: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    extra_keys: DataFrame | None = None,
) -> DataFrame:
    """Restrict a table with unique keys to the keys in ``spine``, adding the spine's other columns.

    Unmatched spine keys are kept with nulls. Rows whose key is in ``extra_keys`` are kept even if not in the spine.
    """
    keys = list(keys)
    target_spine = spine.distinct()
    rows = guard_broadcast(rows)
    if extra_keys is not None:
        matched_extra_keys = (
            extra_keys.select(*keys).distinct().join(rows, keys, "left_semi")
        )
        target_spine = target_spine.join(matched_extra_keys, keys, "full")
    return target_spine.join(rows, keys, "left")


def carry_forward(
    current: DataFrame, previous: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Copy the named columns from a previous snapshot with unique keys. ``carried`` flags the rows found in it."""
    previous_values = guard_broadcast(
        previous.select(*keys, *names, F.lit(True).alias("carried"))
    )
    return (
        current.drop(*names)
        .join(previous_values, list(keys), "left")
        .withColumn("carried", F.isnotnull("carried"))
    )


def redact_cells(
    rows: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    groups: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Set column groups to null on selected rows. Each row of ``targets`` gives a key and the ``group`` to redact."""
    flags = {group: f"_redact_{index}" for index, group in enumerate(groups)}
    key_flags = targets.groupBy(*keys).agg(
        *[F.max(F.col("group") == group).alias(flag) for group, flag in flags.items()]
    )
    rows = join_lookup(rows, materialize_if_large(key_flags), keys)
    for group, flag in flags.items():
        should_redact = F.col(flag)
        rows = rows.withColumns(
            {
                name: F.when(should_redact, None).otherwise(F.col(quoted(name)))
                for name in groups[group]
            }
        )
    return rows.drop(*flags.values())
