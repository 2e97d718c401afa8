"""Streaming aggregations over battery score uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.basics import null_as_false
from visitbook.functions.dates import elapsed_days, read_time
from visitbook.functions.ids import clean_pin, strip_id_suffix, tail
from visitbook.operators.columns import with_column_no_pushdown
from visitbook.protocol import ALL_VISITS, GRACE_DAYS
from visitbook.sources.stored_table import StoredTable
from visitbook.sources.tables import StudyTables
from visitbook.streaming.uploads import (
    BYTES_PER_BATCH,
    run_available_now,
    read_uploads,
    read_table_or_empty,
    build_upsert_writer,
)
from visitbook.workspace import resolve_output_folder


def stream_battery_presence(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Update the table of visits with battery data, quarantining rows whose PIN does not identify a visit.

    Aggregates are stored per visit and test to keep the state size fixed per key, and rolled up per visit on read.
    """
    output = resolve_output_folder(spark, output_dir)
    uploads_df = read_uploads(
        StudyTables(spark, input_dir), "battery_scores", bytes_per_batch
    )
    cleaned_df = with_column_no_pushdown(uploads_df, "clean_pin", clean_pin("pin"))
    parsed_df = cleaned_df.withColumns(
        {"subject": strip_id_suffix("clean_pin"), "event": tail("clean_pin")}
    )
    has_valid_visit = null_as_false(
        (F.col("subject") != "") & F.col("event").isin(*ALL_VISITS)
    )

    table = StoredTable(
        output / "tables" / "battery_presence", ["subject", "event", "inst"]
    )
    per_test_df = (
        parsed_df.filter(has_valid_visit)
        .groupBy(table.keys)
        .agg(
            F.count("*").alias("row_count"),
            F.min(read_time("date_finished")).alias("first_finished"),
            F.max("uploaded_at").alias("last_uploaded"),
        )
    )
    unmatched_writer = (
        parsed_df.filter(~has_valid_visit)
        .select(uploads_df.columns)
        .writeStream.format("parquet")
    )
    run_available_now(
        output,
        battery_presence=build_upsert_writer(per_test_df, table),
        unplaced_scores=unmatched_writer.option(
            "path", (output / "tables" / "unplaced_scores").path
        ),
    )
    return (
        read_table_or_empty(table, per_test_df)
        .groupBy("subject", "event")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("inst").alias("tests"),
            F.min("first_finished").alias("first_finished"),
            F.max("last_uploaded").alias("last_uploaded"),
        )
    )


def stream_daily_site_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Update each site's daily test counts, including the number uploaded after the grace period."""
    output = resolve_output_folder(spark, output_dir)
    uploads_df = read_uploads(
        StudyTables(spark, input_dir), "battery_scores", bytes_per_batch
    )
    finished_df = with_column_no_pushdown(
        uploads_df, "finished", read_time("date_finished")
    ).filter(F.isnotnull("finished"))
    delay_days = elapsed_days("finished", "uploaded_at")

    table = StoredTable(
        output / "tables" / "daily_site_activity", ["study", "site", "test_day"]
    )
    per_day_df = (
        finished_df.withColumn("test_day", F.col("finished").cast("date"))
        .groupBy(table.keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay_days > GRACE_DAYS).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
    run_available_now(
        output, daily_site_activity=build_upsert_writer(per_day_df, table)
    )
    return read_table_or_empty(table, per_day_df)
