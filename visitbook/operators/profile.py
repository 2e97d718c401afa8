"""Counts and summary statistics that curators use for data profiling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.basics import typed_literal, null_as_false
from visitbook.functions.text import is_filled, tidy
from visitbook.operators.columns import cells, name_at
from visitbook.operators.groups import with_running_total


def create_labels_table(
    spark: SparkSession, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Create a table with one row per label. Joining counts to it ensures that labels without data still appear."""
    return spark.range(1, numPartitions=1).select(
        F.explode(typed_literal(list(labels), "array<string>")).alias(label_col)
    )


def fill_missing_counts(
    counts: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Return exactly one row per label, filling in zeros for labels missing from ``counts``."""
    return (
        create_labels_table(counts.sparkSession, label_col, labels)
        .join(counts, label_col, "left")
        .fillna(0)
    )


def count_where(
    rows: DataFrame, group_by: Sequence[str], **conditions: Column | bool
) -> DataFrame:
    """Count the rows that meet each condition per group, in a single pass. Pass ``True`` to count all rows."""
    return rows.groupBy(*group_by).agg(
        *[
            F.count_if(F.lit(condition)).alias(name)
            for name, condition in conditions.items()
        ]
    )


def crosstab(
    rows: DataFrame,
    group_by: str,
    pivot_col: str,
    values: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Cross-tabulate counts or summed weights, with one column per value. Null groups are excluded."""
    total = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    return (
        rows.filter(F.isnotnull(group_by))
        .groupBy(group_by)
        .pivot(pivot_col, list(values))
        .agg(total)
        .fillna(0)
    )


def value_counts(
    rows: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``count`` of each trimmed ``value`` per group and ``column_name``. Blank cells are counted as null."""
    counts = (
        cells(rows, group_by, columns)
        .groupBy(*group_by, "position", tidy("value").alias("value"))
        .count()
    )
    return counts.select(
        *group_by, name_at(columns).alias("column_name"), "value", "count"
    )


def profile_columns(
    rows: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count null, blank and filled cells and distinct values (including null) per group and column."""
    frequencies = (
        cells(rows, group_by, columns).groupBy(*group_by, "position", "value").count()
    )

    def count_cells(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return frequencies.groupBy(*group_by, name_at(columns).alias("column_name")).agg(
        count_cells(F.isnull("value")).alias("null_cells"),
        count_cells(F.isnotnull("value") & ~is_filled("value")).alias("blank_cells"),
        count_cells(is_filled("value")).alias("filled_cells"),
        F.count("*").alias("distinct_values"),
    )


def compute_filter_funnel(
    rows: DataFrame,
    group_by: str,
    filters: Mapping[str, Column],
    distinct_on: Sequence[Column],
) -> DataFrame:
    """Count the rows remaining and removed at each step per group, in a single scan.

    The steps are ``loaded``, the named filters in order, and ``distinct``, which deduplicates on ``distinct_on``.
    """
    failure_indices = [
        F.when(~null_as_false(condition), index)
        for index, condition in enumerate(filters.values())
    ]
    rows = rows.withColumn("passed", F.coalesce(*failure_indices, F.lit(len(filters))))
    num_passed = F.col("passed")
    dedup_key = F.when(num_passed == len(filters), F.struct(*distinct_on)).alias(
        "survivor"
    )
    remaining_counts = [
        F.sum(F.when(num_passed >= index, F.col("count")).otherwise(0))
        for index in range(len(filters) + 1)
    ]
    totals = (
        rows.groupBy(group_by, num_passed, dedup_key)
        .count()
        .groupBy(group_by)
        .agg(F.array(*remaining_counts, F.count("survivor")).alias("n"))
    )
    steps = totals.select(
        group_by, "n", F.posexplode("n").alias("position", "rows_left")
    )
    return steps.select(
        group_by,
        (F.col("position") + 1).alias("step_no"),
        name_at(["loaded", *filters, "distinct"]).alias("step"),
        "rows_left",
        F.coalesce(
            F.get("n", F.col("position") - 1) - F.col("rows_left"), F.lit(0)
        ).alias("rows_removed"),
    )


def describe(
    rows: DataFrame, measures: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per measure with ``n``, ``mean``, ``stddev``, ``minimum``, exact percentiles and ``maximum``.

    Percentiles are interpolated between the two nearest values. They use a cumulative count over the distinct
    values, because Spark's exact ``percentile`` collects all distinct values in one task. ``rows`` is read twice.
    """
    numeric_df = rows.select(*[F.col(name).cast("double") for name in measures])
    unpivoted = numeric_df.unpivot([], list(measures), "measure", "value").filter(
        F.isnotnull("value")
    )
    basic_stats = unpivoted.groupBy("measure").agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )

    def interpolate_percentile(percentile: int) -> Column:
        rank = (F.col("total") - 1) * percentile / 100
        lower = F.min(F.when(F.col("running") > F.floor(rank), F.col("value")))
        upper = F.min(F.when(F.col("running") > F.ceil(rank), F.col("value")))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    percentile_exprs = {
        f"p{percentile:02d}": interpolate_percentile(percentile)
        for percentile in percentiles
    }
    cumulative_counts = with_running_total(
        unpivoted.groupBy("measure", "value").count(),
        "measure",
        "value",
        F.col("count"),
    )
    percentile_stats = cumulative_counts.groupBy("measure").agg(
        *[expr.alias(name) for name, expr in percentile_exprs.items()]
    )
    summary = create_labels_table(rows.sparkSession, "measure", measures).join(
        basic_stats, "measure", "left"
    )
    summary = summary.join(percentile_stats, "measure", "left").fillna({"n": 0})
    return summary.select(
        "measure", "n", "mean", "stddev", "minimum", *percentile_exprs, "maximum"
    )
