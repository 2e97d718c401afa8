"""Tablet battery data: one score row per test run and one item row per answer.

Tablets ship with a default pin that examiners forget to change, so both tables are heavily skewed on ``pin``.
To handle the skew, every aggregation here either supports map-side partial aggregation or groups by test run.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitbook.functions.basics import nulls_last_key
from visitbook.functions.dates import read_time
from visitbook.functions.ids import (
    classify_by_substring,
    clean_pin,
    strip_id_suffix,
    tail,
)
from visitbook.functions.numbers import finite
from visitbook.functions.text import is_filled
from visitbook.operators.columns import with_column_no_pushdown
from visitbook.operators.groups import first_per_key
from visitbook.operators.joins import outer_join_with_indicator
from visitbook.protocol import ALL_VISITS, ID_PATTERN
from visitbook.sources.tables import StudyTables
from visitbook.workspace import get_shuffle_partitions

# Substrings used to infer the visit from a mistyped pin, in priority order.
_EVENT_HINTS = {"X3": "V3", "X2": "V2", "V2": "V2", "X1": "V1"}
_SCORE_TOLERANCE = 1e-6
# Together with the end time, these columns uniquely identify a test run.
_RUN_KEY = ("pin", "inst", "device_id")
# Number of full-width rows a task can group without spilling.
ROWS_PER_TASK = 1_000_000

# Relative standard error of the approximate distinct visit count.
_REACH_RELATIVE_ERROR = 0.01
RESPONSE_TIME_PERCENTILES = (5, 10, 25, 50, 75, 90, 95)
# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def with_clean_pin(df: DataFrame) -> DataFrame:
    """Replace the manually entered ``pin`` with its normalized value."""
    return with_column_no_pushdown(df, "pin", clean_pin("pin"))


def repartition_by_run(df: DataFrame, end_time_col: str) -> DataFrame:
    """Repartition a file-backed DataFrame by run key and ``end_time_col`` so each test run is in one partition.

    Rows can then be deduplicated without another shuffle, with enough partitions to do so in memory. Co-located rows
    of a run compress far better than scattered ones, and the default pin's runs are spread across partitions.
    """
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), df.count() // ROWS_PER_TASK + 1
    )
    return df.repartition(num_partitions, *_RUN_KEY, end_time_col)


def summarize_battery_pins(scores_df: DataFrame) -> DataFrame:
    """Return the ``row_count`` and ``first_finished`` time per normalized ``pin`` (null for blank pins)."""
    by_pin = with_clean_pin(scores_df).groupBy("pin")
    return by_pin.agg(
        F.count("*").alias("row_count"),
        F.min(read_time("date_finished")).alias("first_finished"),
    )


def is_regular_pin(pin: Column) -> Column:
    """Check whether a normalized pin is a well-formed subject ID followed by a visit suffix."""
    return pin.rlike(rf"\A{ID_PATTERN}_(?:{'|'.join(ALL_VISITS)})\z")


def _filter_identified_rows(df: DataFrame) -> DataFrame:
    """Normalize pins and keep the rows that have both a pin and a test name."""
    return with_clean_pin(df).filter(F.isnotnull("pin") & is_filled("inst"))


def get_earliest_scores(scores_df: DataFrame) -> DataFrame:
    """Return the earliest finished run per normalized pin and test, with the group's row count in ``candidates``."""
    runs_df = _filter_identified_rows(scores_df).withColumns(
        {
            "finished": read_time("date_finished"),
            "raw_score": finite("raw_score"),
            "t_score": finite("t_score"),
        }
    )
    sort_keys = [
        nulls_last_key("finished"),
        "uploaded_at",
        nulls_last_key("t_score"),
        nulls_last_key("raw_score"),
    ]
    return first_per_key(
        runs_df,
        ["pin", "inst"],
        sort_keys,
        ["finished", "raw_score", "t_score"],
        "candidates",
    )


def first_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep the earliest score per pin and test, since retakes have practice effects and uploads may be duplicated."""
    return get_earliest_scores(StudyTables(spark, input_dir)["battery_scores"])


def irregular_pins(spark: SparkSession, input_dir: str) -> DataFrame:
    """List pins that do not parse as a subject and visit, with the problem type and the inferred visit."""
    pins_df = summarize_battery_pins(
        StudyTables(spark, input_dir)["battery_scores"]
    ).fillna({"pin": ""})
    problem = (
        F.when(F.col("pin") == "", "blank")
        .when(F.isnull(tail("pin")), "no_event")
        .when(~strip_id_suffix("pin").rlike(rf"\A{ID_PATTERN}\z"), "bad_subject")
        .otherwise("odd_event")
    )
    inferred_event = classify_by_substring("pin", _EVENT_HINTS).alias("guessed_event")
    malformed_df = pins_df.filter(~is_regular_pin(F.col("pin")))
    return malformed_df.select(
        "pin", problem.alias("problem"), inferred_event, "row_count", "first_finished"
    )


def overused_pins(spark: SparkSession, input_dir: str) -> DataFrame:
    """List well-formed pins used at multiple sites or in both studies, such as the tablets' default pin.

    Such a pin is shared by several people, but all of its rows would be released under a single subject.
    """
    scores_df = with_clean_pin(StudyTables(spark, input_dir)["battery_scores"])
    runs_df = with_column_no_pushdown(
        scores_df.filter(is_regular_pin(F.col("pin"))),
        "finished",
        read_time("date_finished"),
    )
    return (
        runs_df.groupBy("pin")
        .agg(
            F.count_distinct("study", "site").alias("places"),
            F.count("*").alias("row_count"),
            F.min("finished").alias("first_finished"),
            F.max("finished").alias("last_finished"),
        )
        .filter("places > 1")
    )


def instrument_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows and subjects of each test per study and event, and rank the tests by row count."""
    runs_df = with_clean_pin(StudyTables(spark, input_dir)["battery_scores"])
    by_test = runs_df.groupBy("study", tail("pin").alias("event"), "inst")
    counts_df = by_test.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(strip_id_suffix("pin")).alias("subjects"),
    )
    rank_window = Window.partitionBy("study", "event").orderBy(
        F.desc("row_count"), F.asc_nulls_last("inst")
    )
    return counts_df.withColumn(
        "position", F.row_number().over(rank_window).cast("long")
    )


def item_score_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """List tests whose score and item rows do not match, or that appear in only one of the two tables."""
    tables = StudyTables(spark, input_dir)

    def aggregate_by_test(
        df: DataFrame,
        end_time_col: str,
        prefix: str,
        item_count: Column,
        score_col: str,
    ) -> DataFrame:
        # Aggregate each run within its partition first, so pins are normalized once per run instead of per answer.
        by_run = (
            repartition_by_run(df.drop("uploaded_at"), end_time_col)
            .distinct()
            .groupBy(*_RUN_KEY, end_time_col)
        )
        run_totals_df = by_run.agg(
            F.sum(item_count).alias("items"), F.sum(finite(score_col)).alias("score")
        )
        by_test = _filter_identified_rows(run_totals_df).groupBy("pin", "inst")
        return by_test.agg(
            F.sum("items").alias(f"{prefix}_items"),
            F.sum("score").alias(f"{prefix}_score"),
        )

    # Exclude composite scores, which have no item rows.
    scores_df = tables["battery_scores"].filter(F.isnotnull("item_count"))
    declared_df = aggregate_by_test(
        scores_df, "date_finished", "declared", F.col("item_count"), "raw_score"
    )
    found_df = aggregate_by_test(
        tables["battery_items"], "inst_ended", "found", F.lit(1), "score"
    )
    problem = (
        F.when(F.col("side") != "both", F.col("side"))
        .when(F.col("declared_items") != F.col("found_items"), "count_differs")
        .when(
            F.abs(F.col("declared_score") - F.col("found_score")) > _SCORE_TOLERANCE,
            "score_differs",
        )
    )
    joined_df = outer_join_with_indicator(
        declared_df, found_df, ["pin", "inst"], ("both", "no_items", "no_score")
    )
    return (
        joined_df.withColumn("problem", problem)
        .filter(F.isnotnull("problem"))
        .select(
            "pin",
            "inst",
            "problem",
            "declared_items",
            "found_items",
            "declared_score",
            "found_score",
        )
    )


def approx_item_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct visit count per item, using HyperLogLog sketches to avoid shuffling all pins."""
    items_df = _filter_identified_rows(
        StudyTables(spark, input_dir)["battery_items"]
    ).filter(is_filled("item_id"))
    pin_count = F.approx_count_distinct("pin", _REACH_RELATIVE_ERROR)
    return items_df.groupBy("study", "inst", "item_id").agg(
        F.count("*").alias("row_count"), pin_count.alias("approx_pins")
    )


def approx_response_time_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate response time percentiles per site and test, to identify sites that administer a test differently."""
    items_df = StudyTables(spark, input_dir)["battery_items"]
    valid_df = items_df.filter(is_filled("inst") & F.isnotnull(finite("response_time")))
    probabilities = [percent / 100 for percent in RESPONSE_TIME_PERCENTILES]
    percentiles = F.percentile_approx("response_time", probabilities, _RANK_ACCURACY)
    stats_df = valid_df.groupBy("site", "inst").agg(
        F.count("*").alias("n"), percentiles.alias("seconds")
    )
    labelled_df = stats_df.withColumn("percent", F.lit(list(RESPONSE_TIME_PERCENTILES)))
    exploded_df = labelled_df.select(
        "site", "inst", "n", F.inline(F.arrays_zip("percent", "seconds"))
    )
    return exploded_df.select("site", "inst", "percent", "n", "seconds")
