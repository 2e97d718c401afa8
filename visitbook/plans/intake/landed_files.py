"""Ingest raw files delivered by instruments, sites and databases.

Tables are written to ``<output>/tables``, which can then be used as the input folder for the other batch jobs.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from visitbook.functions.dates import read_time
from visitbook.functions.ids import clean_pin
from visitbook.functions.numbers import read_number
from visitbook.functions.text import is_filled
from visitbook.operators.checks import require_known
from visitbook.operators.columns import conform_to_schema, build_string_schema
from visitbook.plans.instruments.records import is_usable
from visitbook.sources.files import (
    get_file_format,
    scan_csv,
    scan_export,
    scan_manifest,
)
from visitbook.sources.folders import VersionedOutput
from visitbook.sources.records import load_records, scan_records
from visitbook.sources.tables import SCHEMAS
from visitbook.workspace import resolve_output_folder

_COGNITIVE_TEXT_COLUMNS = ["subject_id", "visit", "examiner", "unusable_specify"]
_COGNITIVE_MEASURES = ["age", "accuracy", "median_rt"]
_COGNITIVE_EXPORT_SCHEMA = build_string_schema(
    [*_COGNITIVE_TEXT_COLUMNS, "unusable", *_COGNITIVE_MEASURES]
).add("row_no", LongType())
_MANIFEST_SCHEMA = build_string_schema(["table", "study", "site", "path"]).add(
    "entry_no", LongType()
)
# Battery table -> (completion timestamp column, SQL expression for the item count per row).
_BATTERY_TABLES = {
    "battery_scores": ("date_finished", "item_count"),
    "battery_items": ("inst_ended", "1"),
}


def _write_table(
    rows: DataFrame, table: str, output_dir: str | None, split_by: Sequence[str] = ()
) -> DataFrame:
    spark = rows.sparkSession
    with VersionedOutput(
        resolve_output_folder(spark, output_dir) / "tables" / table
    ).writing() as version:
        rows.write.partitionBy(*split_by).parquet(version.path)
    return spark.read.schema(rows.schema).parquet(version.path)


def read_cognitive_export(
    spark: SparkSession, path: str, encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Read the cognitive test's CSV export, preserving free text and parsing the measures as numbers."""
    return scan_csv(spark, path, _COGNITIVE_EXPORT_SCHEMA, encoding).select(
        "row_no",
        *_COGNITIVE_TEXT_COLUMNS,
        (~is_usable()).alias("is_unusable"),
        *[read_number(name).alias(name) for name in _COGNITIVE_MEASURES],
    )


def read_saved_report(
    spark: SparkSession, path: str, fields: Sequence[str]
) -> DataFrame:
    """Read ``fields`` from a database report saved as JSON, as string columns in the given order."""
    return scan_records(
        spark, path, build_string_schema(fields), lines=get_file_format(path) == "jsonl"
    )


def load_export(
    spark: SparkSession,
    path: str,
    table: str,
    output_dir: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Conform a raw JSON or CSV export to a study table's declared schema and write it as Parquet.

    If a CSV export has no multiline values, set ``line_breaks=False`` so that Spark can read it in parallel.
    """
    require_known(table, SCHEMAS, "table")
    write_fn = partial(_write_table, table=table, output_dir=output_dir)
    if get_file_format(path) in ("json", "jsonl"):
        return load_records(
            spark, path, SCHEMAS[table], get_file_format(path) == "jsonl", write_fn
        )
    return write_fn(
        conform_to_schema(
            scan_export(spark, path, line_breaks),
            SCHEMAS[table],
            path,
            keep_others=True,
        )
    )


def pool_site_files(
    spark: SparkSession,
    manifest: str,
    output_dir: str | None = None,
    table: str = "battery_scores",
    line_breaks: bool = True,
) -> DataFrame:
    """Union the sites' battery files into one table partitioned by study, and return a summary per study and site.

    ``manifest`` is a CSV file with ``entry_no``, ``table`` (battery_scores or battery_items), ``study``, ``site``
    and ``path``. Sites do not remove stale exports, so only the first entry per study and site is read. Column
    order may differ between files. If the files have no multiline values, set ``line_breaks=False`` so that
    Spark can split each file across tasks.
    """
    require_known(table, _BATTERY_TABLES, "battery table")
    finished_col, item_count_expr = _BATTERY_TABLES[table]
    manifest_df = scan_csv(spark, manifest, _MANIFEST_SCHEMA).filter(
        F.col("table") == table
    )
    source_df = scan_manifest(
        manifest_df, ["study", "site"], "entry_no", SCHEMAS[table], line_breaks
    )
    combined_df = _write_table(
        source_df.fillna("", ["study", "site"]), table, output_dir, ["study"]
    )
    return (
        combined_df.withColumn("finished", read_time(finished_col))
        .groupBy("study", "site")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(clean_pin("pin")).alias("pins"),
            F.coalesce(F.sum(F.expr(item_count_expr)), F.lit(0)).alias("item_total"),
            F.min("finished").alias("first_finished"),
            F.max("finished").alias("last_finished"),
            F.count_if(is_filled(finished_col) & F.isnull("finished")).alias(
                "unreadable_times"
            ),
        )
    )
