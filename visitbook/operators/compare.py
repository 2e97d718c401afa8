"""Diff and upsert operations for two versions of a table with unique keys."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from visitbook.functions.basics import column, null_as_false, quoted, to_string_array
from visitbook.functions.numbers import read_number, round_half_even
from visitbook.functions.text import is_filled, single_line
from visitbook.operators.checks import CheckFailed, require_columns
from visitbook.operators.columns import (
    cast_to_string,
    select_columns,
    name_at,
    union_by_name,
    expand_array_columns,
    with_column_no_pushdown,
)
from visitbook.operators.joins import outer_join_with_indicator, join_indicator
from visitbook.workspace import materialize, materialize_if_large, guard_broadcast

BOTH = "both"
OLD_ONLY = "old_only"
NEW_ONLY = "new_only"
_CHANGE_COLUMNS = ["column_name", "old_value", "new_value"]


def _key(keys: Sequence[str]) -> Column:
    """Combine the key columns into a struct for null-safe matching."""
    return F.struct(*map(column, keys)).alias("_key")


def count_key_overlap(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> Row:
    """Count ``old_rows``, ``new_rows`` and ``shared_rows`` from keys only. Raise on duplicate keys in either version."""
    versions = {"old": old_df, "new": new_df}
    for name, df in versions.items():
        require_columns(df.columns, keys, f"The {name} export")
    all_keys = union_by_name(
        df.select(_key(keys), F.lit(1).alias(name)) for name, df in versions.items()
    )
    key_counts = all_keys.groupBy("_key").agg(
        *[F.count(name).alias(name) for name in versions]
    )
    totals = key_counts.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(f"{name}_rows") for name in versions],
        F.count_if(F.expr("old > 0 AND new > 0")).alias("shared_rows"),
        *[
            F.min(F.when(F.col(name) > 1, F.col("_key"))).alias(name)
            for name in versions
        ],
    ).first()
    for name in versions:
        if totals[name] is not None:
            raise CheckFailed(
                f"Keys repeat in the {name} export, for example {totals[name].asDict()}"
            )
    return totals


def schema_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the columns present in only one version, with their ``filled_cells`` and both versions' row counts."""
    exclusive_columns = {
        OLD_ONLY: (old_df, sorted(set(old_df.columns) - set(new_df.columns))),
        NEW_ONLY: (new_df, sorted(set(new_df.columns) - set(old_df.columns))),
    }
    combined = union_by_name(
        cast_to_string(table, columns).select(
            F.lit(side).alias("side"), to_string_array(columns).alias("values")
        )
        for side, (table, columns) in exclusive_columns.items()
    )
    column_stats = [
        F.struct(
            F.lit(name),
            F.lit(side),
            F.count_if((F.col("side") == side) & is_filled(F.get("values", position))),
        )
        for side, (_, columns) in exclusive_columns.items()
        for position, name in enumerate(columns)
    ]
    totals = combined.agg(
        F.array(*column_stats)
        .cast("array<struct<column_name:string,side:string,filled_cells:long>>")
        .alias("findings"),
        F.count_if(F.col("side") == OLD_ONLY).alias("old_rows"),
        F.count_if(F.col("side") == NEW_ONLY).alias("new_rows"),
    )
    return totals.select(F.inline("findings"), "old_rows", "new_rows")


def anti_join(table: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is missing from ``other``. If there are few such rows, only keys are shuffled."""
    unmatched_keys = table.select(_key(keys)).join(
        guard_broadcast(other.select(_key(keys))), "_key", "left_anti"
    )
    return (
        table.select("*", _key(keys))
        .join(materialize_if_large(unmatched_keys), "_key", "left_semi")
        .drop("_key")
    )


def filled_cells(
    df: DataFrame, keys: Sequence[str], side: str, ignore_columns: Collection[str] = ()
) -> DataFrame:
    """Return each row's keys, ``side`` and ``filled_cells`` count, which excludes keys and ``ignore_columns``."""
    columns = [
        name for name in df.columns if name not in keys and name not in ignore_columns
    ]
    filled_count = F.size(F.filter("_cells", is_filled)).cast("long")
    return packed(df, keys, columns).select(
        *map(quoted, keys),
        F.lit(side).alias("side"),
        filled_count.alias("filled_cells"),
    )


def key_diff(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    ignore_columns: Collection[str] = (),
) -> DataFrame:
    """Return ``filled_cells`` for the rows present in only one version."""
    dropped = anti_join(old_df, new_df, keys)
    added = anti_join(new_df, old_df, keys)
    return filled_cells(dropped, keys, OLD_ONLY, ignore_columns).unionByName(
        filled_cells(added, keys, NEW_ONLY, ignore_columns)
    )


def packed(table: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Select the keys and pack ``columns`` into the string array ``_cells``, so query plans don't grow with table width."""
    return cast_to_string(table, columns).select(
        *map(quoted, keys), to_string_array(columns).alias("_cells")
    )


def _join_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Force a sort-merge join: Spark sizes an array as one element, so it would broadcast a packed table of any width.
    new_df = new_df.withColumnRenamed("_cells", "_new").hint("merge")
    return old_df.withColumnRenamed("_cells", "_old").join(new_df, list(keys))


def _explode_unequal_cells(
    joined: DataFrame, columns: Sequence[str], normalize: Callable[[Column], Column]
) -> DataFrame:
    """Explode the ``_old`` and ``_new`` arrays into one row per cell whose normalized text differs.

    Identical rows and cells are filtered out before normalization. A row that is missing either array is kept
    as a single row with a null ``column_name``.
    """
    passthrough_columns = [
        quoted(name) for name in joined.columns if name not in ("_old", "_new")
    ]
    cells = F.posexplode_outer(F.when(F.isnotnull("_new"), F.col("_old"))).alias(
        "position", "old_value"
    )
    exploded = joined.filter("NOT _old <=> _new").select(
        *passthrough_columns, "_new", cells
    )
    raw_cells = exploded.withColumns(
        {"new_value": F.get("_new", F.col("position")), "column_name": name_at(columns)}
    )
    differs = F.isnull("position") | ~F.col("old_value").eqNullSafe(F.col("new_value"))
    normalized = raw_cells.filter(differs).drop("_new")
    for value_col in ("old_value", "new_value"):
        normalized = with_column_no_pushdown(
            normalized, value_col, normalize(F.col(value_col))
        )
    return normalized.filter(differs).select(*passthrough_columns, *_CHANGE_COLUMNS)


def _explode_changed_cells(
    joined: DataFrame, columns: Sequence[str], low_precision_columns: Collection[str]
) -> DataFrame:
    is_low_precision = F.col("column_name").isin(*low_precision_columns)

    def normalize_number(value_col: str) -> Column:
        number = read_number(value_col)
        rounded = round_half_even(number, 1)
        return F.when(is_low_precision, F.rint(rounded - F.pmod(rounded, 1))).otherwise(
            number
        )

    return _explode_unequal_cells(joined, columns, single_line).filter(
        ~null_as_false(normalize_number("old_value") == normalize_number("new_value"))
    )


def find_unequal_cells(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    normalize: Callable[[Column], Column],
) -> DataFrame:
    """Return the cells whose normalized text differs, for keys present in both versions.

    The result has the keys, ``column_name``, ``old_value`` and ``new_value``. ``normalize`` may reference ``column_name``.
    """
    return _explode_unequal_cells(
        _join_versions(
            packed(old_df, keys, columns), packed(new_df, keys, columns), keys
        ),
        columns,
        normalize,
    )


def packed_cell_diff(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    low_precision_columns: Collection[str] = (),
) -> DataFrame:
    """Compute ``cell_diff`` for two versions that are already ``packed``."""
    return _explode_changed_cells(
        _join_versions(old_df, new_df, keys), columns, low_precision_columns
    )


def cell_diff(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    low_precision_columns: Collection[str] = (),
) -> DataFrame:
    """Return the changed cells for keys present in both versions, ignoring padding, line breaks and number formatting.

    Numbers in ``low_precision_columns`` were stored with varying precision. They are considered equal if they have
    the same integer part after rounding to one decimal place.
    """
    return packed_cell_diff(
        packed(old_df, keys, columns),
        packed(new_df, keys, columns),
        keys,
        columns,
        low_precision_columns,
    )


def table_diff(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    low_precision_columns: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Return the full ``OLD_ONLY`` and ``NEW_ONLY`` rows as strings, and the ``cell_diff`` under ``BOTH``.

    A single full outer join produces all three, and only the differences are materialized.
    """
    versions = {OLD_ONLY: old_df, NEW_ONLY: new_df}
    compared_columns = {*keys, *columns}
    extra_columns = {
        side: [name for name in df.columns if name not in compared_columns]
        for side, df in versions.items()
    }

    def pack_version(side: str, alias: str) -> DataFrame:
        arrays = to_string_array(columns).alias(alias), to_string_array(
            extra_columns[side]
        ).alias(f"{alias}_others")
        return cast_to_string(versions[side], [*columns, *extra_columns[side]]).select(
            _key(keys), *arrays
        )

    indicator = join_indicator(
        F.isnotnull("_old"), F.isnotnull("_new"), (BOTH, OLD_ONLY, NEW_ONLY)
    )
    full_row = F.when(
        indicator != BOTH,
        F.coalesce(F.concat("_old", "_old_others"), F.concat("_new", "_new_others")),
    )
    joined = pack_version(OLD_ONLY, "_old").join(
        pack_version(NEW_ONLY, "_new"), "_key", "full"
    )
    joined = joined.select(
        "_key.*", indicator.alias("_side"), full_row.alias("_row"), "_old", "_new"
    )
    diff_df = materialize(
        _explode_changed_cells(joined, columns, low_precision_columns)
    )

    def select_side(side: str, *output_columns: str) -> DataFrame:
        return select_columns(
            diff_df.filter(F.col("_side") == side), [*keys, *output_columns]
        )

    unmatched = {
        side: expand_array_columns(
            select_side(side, "_row"), {"_row": [*columns, *extra_columns[side]]}
        )
        for side in versions
    }
    reordered = {
        side: select_columns(df, versions[side].columns)
        for side, df in unmatched.items()
    }
    return {**reordered, BOTH: select_side(BOTH, *_CHANGE_COLUMNS)}


def upsert_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``new_df`` into ``old_df``, keeping all columns and adding each row's ``origin``: updated, kept or inserted.

    For rows present in the new version, each of its columns overwrites the old value, even with a null.
    """
    old_columns = [name for name in old_df.columns if name not in keys]
    new_columns = [name for name in new_df.columns if name not in keys]
    incoming = new_df.toDF(
        *[name if name in keys else f"_new_{name}" for name in new_df.columns]
    )
    select_exprs = {name: quoted(name) for name in old_columns}
    for name in new_columns:
        select_exprs[name] = (
            f"IF(origin = 'kept', {select_exprs.get(name, 'NULL')}, {quoted(f'_new_{name}')}) AS {quoted(name)}"
        )
    joined = outer_join_with_indicator(
        old_df, incoming, keys, ("updated", "kept", "inserted"), "origin"
    )
    return joined.selectExpr(*map(quoted, keys), "origin", *select_exprs.values())
