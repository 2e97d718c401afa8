"""Helpers for reading an upload directory as a stream and writing streams to stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from visitbook.sources.folders import Folder
from visitbook.sources.stored_table import StoredTable
from visitbook.sources.tables import SCHEMAS, StudyTables

# A backlog is processed in micro-batches of this size to limit the work lost if a job is interrupted.
BYTES_PER_BATCH = 64 * 1024**3


def read_uploads(
    tables: StudyTables, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a study table's Parquet files as a stream, using the table's declared schema."""
    path = tables.path(table)
    # Spark's file source only accepts directories and globs, so express a single-file table as a glob.
    pattern = (
        f"{path[:-1]}[{path[-1]}]" if Folder(tables.spark, path).is_file() else path
    )
    # Copied files keep their modification time, and by default Spark skips files over a week older than the latest.
    options = {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": "36500d"}
    return (
        tables.spark.readStream.schema(SCHEMAS[table])
        .options(**options)
        .parquet(pattern)
    )


def build_upsert_writer(agg_df: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregate into ``table``. Replaying a batch is idempotent."""
    return agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )


def read_table_or_empty(table: StoredTable, agg_df: DataFrame) -> DataFrame:
    """Read ``table``, or return an empty DataFrame with ``agg_df``'s schema if no upload has created it yet."""
    return (
        table.read()
        if table.exists()
        else agg_df.sparkSession.createDataFrame([], agg_df.schema)
    )


def run_available_now(output: Folder, **writers: DataStreamWriter) -> None:
    """Run the streams concurrently until all available files are processed. Each is checkpointed under its name."""
    queries = []
    try:
        for name, writer in writers.items():
            checkpoint_dir = output / "checkpoints" / name
            queries.append(
                writer.option("checkpointLocation", checkpoint_dir.path)
                .trigger(availableNow=True)
                .start()
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
