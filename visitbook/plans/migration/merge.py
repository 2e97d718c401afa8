"""Merge successive exports of a database into a single stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.operators.checks import require_unique
from visitbook.operators.compare import upsert_versions
from visitbook.sources.stored_table import StoredTable
from visitbook.sources.tables import EXPORT_KEY, StudyTables
from visitbook.workspace import resolve_output_folder

_SPOT_CHECK_COLUMNS = [
    "subject_id",
    "v1_date",
    "age",
    "glucose",
    "general_note",
    "legacy_code",
    "access_group",
]


def upsert_export(target: StoredTable, export: DataFrame) -> None:
    """Upsert an export into the target table. Export values take precedence; target-only rows and columns are kept.

    ``origin`` records the latest merge action for each row. An export affects nearly every row, so the table is
    fully rewritten; the previous version stays current until the write succeeds.
    """
    require_unique(export, target.keys, "the export")
    if target.exists():
        target.replace(
            upsert_versions(target.read().drop("origin"), export, target.keys)
        )
    else:
        target.replace(export.withColumn("origin", F.lit("inserted")))


def export_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the migrated adult database into the stored table, initializing it from the old export on the first run.

    The stored table has all columns of both versions. Returns each row's origin and a few columns for spot checks.
    """
    tables = StudyTables(spark, input_dir)
    target = StoredTable(
        resolve_output_folder(spark, output_dir) / "tables" / "adult_merged", EXPORT_KEY
    )
    if not target.exists():
        upsert_export(target, tables["adult_export"])
    upsert_export(target, tables["adult_migrated"])
    return target.read().select(*EXPORT_KEY, "origin", *_SPOT_CHECK_COLUMNS)
