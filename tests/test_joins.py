import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_formatted_plan, collect_sorted_rows
from visitbook.operators import joins
from visitbook.workspace import materialize, guard_broadcast


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame (1/3 of keys are 0, 1/6 are null) and a lookup with up to two rows per key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 6 != 1, F.col("id") % 5_000
    )
    df = materialize(spark.range(240_000, numPartitions=8).select(key.alias("key")))
    return df, materialize(
        spark.range(3_000).selectExpr("id % 2000 AS key", "id AS value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, no_broadcast, how):
    df, lookup_df = skewed
    salted_df = joins.join_lookup(df, lookup_df, ["key"], how)
    plain_df = df.join(lookup_df, "key", how)
    assert salted_df.columns == plain_df.columns
    assert collect_sorted_rows(
        salted_df.groupBy(salted_df.columns).count()
    ) == collect_sorted_rows(plain_df.groupBy(plain_df.columns).count())


@pytest.mark.parametrize("counts_are_known", [False, True])
def test_hot_and_null_keys_are_spread_across_partitions(
    skewed, no_broadcast, configure, counts_are_known
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    counts_df = skewed[0].groupBy("key").count() if counts_are_known else None
    joined_df = joins.join_lookup(*skewed, ["key"], counts=counts_df).withColumn(
        "task", F.spark_partition_id()
    )
    partitions_per_key = dict(
        joined_df.groupBy("key").agg(F.count_distinct("task")).collect()
    )
    assert partitions_per_key[0] >= 4 and partitions_per_key[None] >= 4
    assert partitions_per_key[2] == 1


@pytest.mark.parametrize("from_files", [False, True])
def test_hot_key_in_single_input_partition_is_split(
    spark, skewed, no_broadcast, from_files
):
    df = spark.range(100_000, numPartitions=1).selectExpr("id", "0L AS key")
    df = materialize(df.drop("id")) if from_files else df
    joined_df = joins.join_lookup(
        df, skewed[1], ["key"], "left_semi", joins.estimate_key_counts(df, ["key"])
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 40_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_prefiltered_join_matches_plain_join(skewed, no_broadcast, monkeypatch, how):
    monkeypatch.setattr(joins, "FILTER_WORDS", 64)
    df, lookup_df = skewed
    filtered_df = joins.join_sparse(df, lookup_df, ["key"], how)
    plain_df = df.join(lookup_df, "key", how)
    assert collect_sorted_rows(
        filtered_df.groupBy(plain_df.columns).count()
    ) == collect_sorted_rows(plain_df.groupBy(plain_df.columns).count())


def test_lookup_is_broadcast_only_below_threshold(skewed, configure):
    assert "SortMergeJoin" not in get_formatted_plan(
        joins.join_lookup(*skewed, ["key"])
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": 100})
    assert "SortMergeJoin" in get_formatted_plan(joins.join_lookup(*skewed, ["key"]))


def test_key_joins_do_not_duplicate_rows_or_match_nulls(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string")
    keys_df = materialize(spark.createDataFrame([("a",), ("a",), (None,)], "id string"))
    assert_rows_equal(joins.semi_join_keys(df, keys_df, ["id"]), [("a",), ("a",)])
    assert_rows_equal(joins.anti_join_keys(df, keys_df, ["id"]), [("b",), (None,)])
    assert_rows_equal(
        joins.flag_matching_keys(df, keys_df, ["id"], "on"),
        [("a", True), ("a", True), ("b", False), (None, False)],
    )


def test_outer_join_indicator_labels_source_side(spark):
    left_df = spark.range(2)
    right_df = spark.range(1, 3)
    assert_rows_equal(
        joins.outer_join_with_indicator(left_df, right_df, ["id"], ("both", "l", "r")),
        [(0, "l"), (1, "both"), (2, "r")],
    )


def test_conform_to_spine_keeps_spine_keys_and_extra_keys_with_data(spark):
    spine_df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("b", 2)], "key string, own long"
    )
    df = spark.createDataFrame(
        [("b", "x"), ("c", "y"), ("d", "z")], "key string, value string"
    )
    extra_keys_df = spark.createDataFrame(
        [("b",), ("d",), ("d",), ("e",)], "key string"
    )
    assert_rows_equal(
        joins.conform_to_spine(spine_df, df, ["key"]), [("a", 1, None), ("b", 2, "x")]
    )
    assert_rows_equal(
        joins.conform_to_spine(spine_df, df, ["key"], extra_keys_df),
        [("a", 1, None), ("b", 2, "x"), ("d", None, "z")],
    )


def test_redaction_affects_only_target_rows_and_column_groups(spark):
    df = spark.createDataFrame(
        [(1, "x", "y"), (2, "x", "y")], "key long, a string, b string"
    )
    targets_df = spark.createDataFrame(
        [(1, "first"), (1, "first"), (3, "second")], "key long, group string"
    )
    redacted_df = joins.redact_cells(
        df, targets_df, ["key"], {"first": ["a"], "second": ["b"]}
    )
    assert_rows_equal(redacted_df, [(1, None, "y"), (2, "x", "y")])


def test_table_small_only_on_disk_is_not_broadcast(spark, skewed):
    df = skewed[0]
    large_df = materialize(spark.range(500_000).toDF("key"))
    assert "Broadcast" not in get_formatted_plan(
        joins.anti_join_keys(df, large_df, ["key"])
    )
    assert "Broadcast" not in get_formatted_plan(
        joins.conform_to_spine(df, large_df, ["key"])
    )
    assert "Broadcast" in get_formatted_plan(
        joins.anti_join_keys(df, large_df.filter("key < 9"), ["key"])
    )


@pytest.mark.parametrize("filter_words, is_shuffled", [(256, False), (1, True)])
def test_filter_by_key_flag_is_exact_when_neither_key_set_can_be_broadcast(
    skewed, no_broadcast, monkeypatch, filter_words, is_shuffled
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    monkeypatch.setattr(joins, "is_small", lambda table: table.count() < 200)
    df = skewed[0]
    key_counts_df = materialize(
        df.groupBy("key").count().withColumn("stays", F.expr("key % 4 != 1"))
    )
    filtered_df = joins.filter_by_key_flag(df, key_counts_df, "key", "stays")
    assert (
        "SortMergeJoin" in get_formatted_plan(filtered_df)
    ) == is_shuffled and filtered_df.columns == df.columns
    assert collect_sorted_rows(
        filtered_df.groupBy("key").count()
    ) == collect_sorted_rows(key_counts_df.filter("stays").drop("stays"))


def test_guard_broadcast_prevents_broadcast_based_on_size_estimate(spark, skewed):
    df = skewed[0]
    keys_df = materialize(spark.range(500_000).toDF("key")).distinct()
    assert "Broadcast" in get_formatted_plan(df.join(keys_df, "key", "left_anti"))
    assert "Broadcast" not in get_formatted_plan(
        df.join(guard_broadcast(keys_df), "key", "left_anti")
    )
