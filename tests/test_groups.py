import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_sorted_rows
from visitbook.functions.basics import nulls_last_key
from visitbook.operators import groups, profile
from visitbook.operators.checks import CheckFailed, collect_bounded, require_unique
from visitbook.operators.columns import drop_columns
from visitbook.operators.events import days_since_first_event
from visitbook.operators.regression import fit_quadratic


def test_first_and_last_per_key_respect_null_ordering(spark):
    df = spark.createDataFrame(
        [(1, None, "undated"), (1, 5, "late"), (1, 2, "early")], ["key", "day", "tag"]
    )
    assert_rows_equal(
        groups.first_per_key(df, ["key"], [nulls_last_key("day")], ["tag"], "n"),
        [(1, "early", 3)],
    )
    assert_rows_equal(
        groups.last_per_key(df, ["key"], [nulls_last_key("day")], ["tag"]),
        [(1, "undated")],
    )


def test_propagates_source_row_value_even_when_null(spark):
    df = spark.createDataFrame(
        [(1, 0, None), (1, 1, "stray"), (2, 1, "stray")],
        "key long, event long, id string",
    )
    propagated_df = groups.propagate_from_source_row(
        df, ["key"], F.col("event") == 0, ["id"], "has_source"
    )
    assert_rows_equal(
        propagated_df, [(1, 0, None, True), (1, 1, None, True), (2, 1, None, False)]
    )


def test_running_total_across_partitions_matches_window_sum(spark, no_broadcast):
    key = F.struct(F.when(F.col("id") % 3 != 0, F.col("id") % 50).alias("k"))
    df = spark.range(6_000).select(
        key.alias("key"), F.xxhash64("id").alias("place"), (F.col("id") % 4).alias("w")
    )
    window = Window.partitionBy("key")
    expected = df.select(
        "place", F.sum("w").over(window.orderBy("place")), F.sum("w").over(window)
    )
    actual = groups.with_running_total(df, "key", "place", F.col("w"))
    assert collect_sorted_rows(
        actual.select("place", "running", "total")
    ) == collect_sorted_rows(expected)


def test_days_since_first_event_counts_from_earliest_date(spark):
    df = spark.createDataFrame(
        [("V1", "2020-01-10"), ("F1", "2020-01-01"), ("X", None)],
        "event string, day string",
    )
    events_df = df.select(
        F.lit("a").alias("subject"), "event", F.col("day").cast("date")
    )
    assert_rows_equal(
        events_df.select("event", days_since_first_event("subject", "event", "day")),
        [("V1", 9), ("F1", 0), ("X", None)],
    )


def test_describe_matches_numpy(spark, no_broadcast):
    values = np.concatenate([np.random.default_rng(1).normal(size=400), np.zeros(200)])
    rows = [(float(value), None, None) for value in values] + [(None, 4.0, None)]
    df = spark.createDataFrame(rows, "many double, one double, none double")
    stats = [
        values.mean(),
        values.std(ddof=1),
        *np.percentile(values, [0, 5, 50, 90, 100]),
    ]
    expected = [
        ("many", 600, *map(float, stats)),
        ("one", 1, 4.0, None, *[4.0] * 5),
        ("none", 0, *[None] * 7),
    ]
    assert_rows_equal(profile.describe(df, df.columns, [5, 50, 90]), expected)


def test_crosstab_fills_zeros_and_drops_null_groups(spark):
    df = spark.createDataFrame(
        [("a", "V1"), ("a", "V1"), ("b", "V2"), (None, "V1")],
        "study string, event string",
    )
    assert_rows_equal(
        profile.crosstab(df, "study", "event", ["V1", "V2"]), [("a", 2, 0), ("b", 0, 1)]
    )


def test_fit_quadratic_matches_numpy_and_requires_three_distinct_ages(spark):
    rng = np.random.default_rng(2)
    ages = rng.uniform(80, 81, 40)
    scores = {
        "noisy": 50 - ages + rng.normal(size=40),
        "exact": 3 + 2 * ages - 0.5 * ages**2,
    }
    rows = [
        (name, float(x), float(y))
        for name, values in scores.items()
        for x, y in zip(ages, values)
    ]
    rows += [("two ages", float(n % 2), float(n)) for n in range(20)] + [
        ("few", float(n), 1.0) for n in range(9)
    ]
    curves_df = fit_quadratic(
        spark.createDataFrame(rows, "name string, x double, y double"),
        ["name"],
        "x",
        "y",
        10,
    )
    fitted = {curve.name: curve for curve in curves_df.collect()}
    assert set(fitted) == set(scores)
    for name, curve in fitted.items():
        expected = np.polyfit(ages - curve.center, scores[name], 2)
        assert [curve.curvature, curve.slope, curve.intercept] == pytest.approx(
            expected, abs=1e-8
        )
    assert fitted["exact"].s < 1e-9 < 0.5 < fitted["noisy"].s


def test_checks_raise_on_duplicate_keys_excess_rows_and_unknown_columns(spark):
    df = spark.createDataFrame([(1,), (None,), (None,)], "key long")
    assert require_unique(df.distinct(), ["key"], "rows") == 2
    with pytest.raises(CheckFailed, match="1 keys repeat"):
        require_unique(df, ["key"], "rows")
    with pytest.raises(CheckFailed, match="more than 2"):
        collect_bounded(df, 2, "rows")
    with pytest.raises(CheckFailed, match="kye"):
        drop_columns(df, ["kye"])
