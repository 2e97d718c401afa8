"""Resolve which person each database record belongs to. Exports populate the id on only one row per record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.ids import strip_id_suffix, tail
from visitbook.functions.text import tidy, trim_whitespace
from visitbook.operators.groups import propagate_from_source_row
from visitbook.plans.inventory.roster import is_baseline
from visitbook.protocol import ADULT, PARENT, YOUTH
from visitbook.sources.tables import StudyTables

BASELINE_COLUMNS = [
    "subject_id",
    "dob",
    "pseudo_guid",
    "gender",
    "site",
    "racial",
    "ethnic",
]


def propagate_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Copy identifiers and demographics from each adult record's baseline row to all of the record's rows."""
    export = StudyTables(spark, input_dir).export(ADULT)
    filled = propagate_from_source_row(
        export, ["record_id"], is_baseline(ADULT), BASELINE_COLUMNS, "has_baseline"
    )
    return filled.select("record_id", "event_name", "has_baseline", *BASELINE_COLUMNS)


def record_identity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each record's person id from any row that has one, and flag records with conflicting ids."""
    tables = StudyTables(spark, input_dir)
    person_id = F.when(F.col("source_db") == PARENT, F.col("parent_id")).otherwise(
        F.col("subject_id")
    )
    adults = tables.export(ADULT).select(
        "source_db", "record_id", tidy("subject_id").alias("id")
    )
    youths = tables.export(YOUTH).select(
        "source_db", "record_id", tidy(person_id).alias("id")
    )
    per_record = adults.unionByName(youths).groupBy("source_db", "record_id")
    return per_record.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        (F.count_distinct("id") > 1).alias("conflict"),
        F.max("id").alias("raw_id"),
    ).withColumns(
        {
            "subject": trim_whitespace(strip_id_suffix("raw_id")),
            "flag": trim_whitespace(tail("raw_id")),
        }
    )
