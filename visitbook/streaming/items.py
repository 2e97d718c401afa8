"""Ingest the battery's item-level answers, storing each once regardless of duplicate or late uploads.

The stream is stateless. Each micro-batch is deduplicated against the digests of the stored answers, pruned to the
year partitions present in the batch. A Bloom filter built from the batch drops most of those before the shuffle.
Full rows are shuffled once, to deduplicate within the batch; duplicates of stored answers are detected by digest alone.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitbook.functions.basics import null_as_false
from visitbook.functions.dates import read_time
from visitbook.functions.ids import clean_pin
from visitbook.functions.text import is_filled
from visitbook.operators.joins import join_sparse, split_by_bloom_filter
from visitbook.plans.instruments.battery import repartition_by_run, is_regular_pin
from visitbook.sources.folders import Folder
from visitbook.sources.stored_table import BatchTable
from visitbook.sources.tables import SCHEMAS, StudyTables, parse_schema
from visitbook.streaming.uploads import BYTES_PER_BATCH, run_available_now, read_uploads
from visitbook.workspace import resolve_output_folder, guard_broadcast, temporary_table

ACCEPTED, QUARANTINE = "accepted", "quarantine"
_ADDED_COLUMNS_SCHEMA = parse_schema("outcome shelf year:int").add("digest", "binary")
_STORED_ANSWER_SCHEMA = StructType([*SCHEMAS["battery_items"], *_ADDED_COLUMNS_SCHEMA])
_GROUP_COLUMNS = ["study", "site", "outcome"]
_COUNTS_SCHEMA = parse_schema(*_GROUP_COLUMNS, "count:long")


def get_answers_table(output: Folder) -> BatchTable:
    """Return the answers table, partitioned by ``shelf`` (accepted or quarantine), study and year (0 if unknown)."""
    return BatchTable(
        output / "tables" / "item_answers",
        _STORED_ANSWER_SCHEMA,
        ["shelf", "study", "year"],
    )


def _validation_outcome() -> Column:
    return (
        F.when(~null_as_false(is_regular_pin(clean_pin("pin"))), "bad_pin")
        .when(~is_filled("inst") | ~is_filled("item_id"), "no_test")
        .otherwise(ACCEPTED)
    )


def _deduplicate_answers(uploads_df: DataFrame) -> DataFrame:
    """Deduplicate answers, keeping the earliest upload time, and add the outcome, partition and digest columns."""
    content_cols = [name for name in uploads_df.columns if name != "uploaded_at"]
    answers_df = (
        repartition_by_run(uploads_df, "inst_ended")
        .groupBy(content_cols)
        .agg(F.min("uploaded_at").alias("uploaded_at"))
    )
    return answers_df.withColumn("outcome", _validation_outcome()).withColumns(
        {
            "shelf": F.when(F.col("outcome") == ACCEPTED, ACCEPTED).otherwise(
                QUARANTINE
            ),
            "year": F.coalesce(F.year(read_time("inst_ended")), F.lit(0)),
            "digest": F.unhex(F.md5(F.to_json(F.struct(content_cols)))),
        }
    )


def stream_item_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Deduplicate and store uploaded answers, quarantining those that cannot be matched to a visit and item.

    Returns the counts of rows ``received`` and distinct ``answers`` stored per study, site and outcome.
    """
    output = resolve_output_folder(spark, output_dir)
    uploads_df = read_uploads(
        StudyTables(spark, input_dir), "battery_items", bytes_per_batch
    )
    answers_table = get_answers_table(output)
    counts_table = BatchTable(output / "tables" / "items_received", _COUNTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.append(
            batch_df.withColumn("outcome", _validation_outcome())
            .groupBy(_GROUP_COLUMNS)
            .count(),
            batch_id,
        )
        existing_df = answers_table.read()
        if existing_df.isEmpty():
            answers_table.append(_deduplicate_answers(batch_df), batch_id)
            return
        with temporary_table(_deduplicate_answers(batch_df)) as incoming_df:
            years = incoming_df.agg(F.collect_set("year")).first()[0]
            digests_df = existing_df.filter(F.col("year").isin(years)).select("digest")
            candidates_df, _ = split_by_bloom_filter(
                digests_df, incoming_df, ["digest"]
            )
            matched_df = candidates_df.join(
                guard_broadcast(incoming_df.select("digest")), "digest", "left_semi"
            )
            with temporary_table(matched_df) as duplicates_df:
                answers_table.append(
                    join_sparse(incoming_df, duplicates_df, ["digest"], "left_anti"),
                    batch_id,
                )

    run_available_now(
        output, item_intake=uploads_df.writeStream.foreachBatch(process_batch)
    )
    received_df = (
        counts_table.read()
        .groupBy(_GROUP_COLUMNS)
        .agg(F.sum("count").alias("received"))
    )
    stored_df = (
        answers_table.read().groupBy(_GROUP_COLUMNS).agg(F.count("*").alias("answers"))
    )
    return received_df.join(stored_df, _GROUP_COLUMNS, "left").fillna(0)
