"""Data quality checks and profiling for the database exports."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitbook.functions.basics import typed_literal
from visitbook.functions.dates import read_date
from visitbook.functions.numbers import read_number
from visitbook.functions.text import is_filled, normalize_height, trim_whitespace
from visitbook.operators.columns import cells, name_at
from visitbook.operators.profile import profile_columns, create_labels_table
from visitbook.plans.inventory.events import build_adult_event_rows, with_timing
from visitbook.protocol import ADULT, FREEZE_DATE
from visitbook.sources.dictionary import Field
from visitbook.sources.snapshots import Snapshots
from visitbook.sources.tables import DATASETS, EXPORT_KEY, StudyTables
from visitbook.workspace import materialize

_CHECKBOX_VALUES = ("0", "1")


def find_invalid_cells(
    df: DataFrame, keys: list[str], fields: dict[str, Field]
) -> DataFrame:
    """Return the non-blank cells that fail field validation, as keys, ``column_name``, ``field_type`` and ``value``."""
    value = F.col("value")
    rules: dict[str, Column] = {
        "date": F.isnotnull(read_date(value)),
        "number": F.isnotnull(read_number(value)),
        "checkbox": trim_whitespace(value).isin(*_CHECKBOX_VALUES),
        "radio": F.array_contains("codes", trim_whitespace(value)),
    }
    checked_fields = {
        name: field for name, field in fields.items() if field.kind in rules
    }
    codes = typed_literal(
        [list(field.labels) for field in checked_fields.values()],
        "array<array<string>>",
    )
    cells_df = cells(df, keys, list(checked_fields)).withColumns(
        {
            "field_type": name_at([field.kind for field in checked_fields.values()]),
            "codes": F.get(codes, F.col("position")),
        }
    )
    is_valid = F.coalesce(
        *[F.when(F.col("field_type") == kind, rule) for kind, rule in rules.items()]
    )
    return cells_df.filter(is_filled(value) & ~is_valid).select(
        *keys, "column_name", "field_type", "value"
    )


def export_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
    dataset: str = ADULT,
) -> DataFrame:
    """List a dataset's cells that violate their field's type or allowed values in the data dictionary.

    Writes them to ``<dataset>_quarantine``, and the columns missing from the dictionary to ``<dataset>_undescribed``.
    """
    tables = StudyTables(spark, input_dir)
    export_df = tables.dataset(dataset)
    fields = tables.dictionary.describe(dataset, export_df.columns)
    invalid_df = materialize(
        find_invalid_cells(export_df, DATASETS[dataset].keys, fields)
    )
    undescribed_df = create_labels_table(
        spark, "column_name", [name for name in export_df.columns if name not in fields]
    )
    reports = {
        f"{dataset}_quarantine": invalid_df,
        f"{dataset}_undescribed": undescribed_df,
    }
    Snapshots(spark, output_dir, snapshot_date).write_all(**reports)
    return invalid_df


def field_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the null, blank and filled cells and the distinct values of each adult export column per event."""
    export_df = StudyTables(spark, input_dir)["adult_export"]
    return profile_columns(
        export_df,
        ["event_name"],
        [name for name in export_df.columns if name not in EXPORT_KEY],
    )


def normalize_heights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each raw youth height alongside the normalized value that the inventory uses."""
    heights_df = StudyTables(spark, input_dir)["youth_export"].filter(
        is_filled("height")
    )
    return heights_df.select(
        "source_db",
        *EXPORT_KEY,
        "height",
        normalize_height("height").alias("clean_height"),
    )


def oldest_events(spark: SparkSession, input_dir: str, count: int = 100) -> DataFrame:
    """List the adult events with the highest ages, which are the most likely to exceed an archive's age limit."""
    sort_order = [F.desc_nulls_last("event_age"), "subject", "sub_event"]
    oldest_df = (
        with_timing(build_adult_event_rows(StudyTables(spark, input_dir), carry=()))
        .orderBy(*sort_order)
        .limit(count)
    )
    position = F.row_number().over(Window.orderBy(*sort_order)).cast("long")
    return oldest_df.select(
        position.alias("position"),
        "subject",
        "sub_event",
        "event_date",
        "event_age",
        "age_months",
    )
