"""Validate a database migration by diffing columns, rows, cells and data dictionaries."""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.basics import any_of, quoted
from visitbook.functions.text import empty_as_null, remove_spaces
from visitbook.operators import compare
from visitbook.operators.checks import CheckFailed, require_columns
from visitbook.operators.columns import (
    conform_to_schema,
    union_by_name,
    build_string_schema,
)
from visitbook.operators.compare import BOTH, NEW_ONLY, OLD_ONLY
from visitbook.operators.profile import (
    count_where,
    create_labels_table,
    fill_missing_counts,
)
from visitbook.protocol import CHILD, FREEZE_DATE, PARENT, TEEN
from visitbook.sources.files import scan_export
from visitbook.sources.snapshots import Snapshots
from visitbook.sources.tables import DATASETS, EXPORT_KEY, StudyTables
from visitbook.workspace import run_concurrently

# Form statuses are recomputed by the new version, so they are not compared.
_FORM_STATUS_PATTERN = "*complete*"
# Name substrings that identify free-text columns, whose changes are reported separately.
_NOTE_COLUMN_MARKERS = ("note", "other", "des", "satisf")
# Computed values that the two versions of a database store with different precision.
ADULT_COARSE_COLUMNS = (
    "age",
    "age_v2",
    "age_v3",
    "age_v6",
    "insulin",
    "creatinine",
    "potassium",
    "cholesterol",
)
COARSE_COLUMNS = (*ADULT_COARSE_COLUMNS, "covidy_age", "covid18_age")
OTHER_DATABASES = (CHILD, PARENT, TEEN, "adult_interview")

_FIELD_ATTRIBUTES = (
    "form_name",
    "section_header",
    "field_type",
    "choices",
    "branching_logic",
    "field_annotation",
    "withheld",
)
_RESPACED_ATTRIBUTES = ("choices", "branching_logic", "field_annotation")

MEASURES = (
    "old_rows",
    "new_rows",
    "columns_old_only",
    "columns_new_only",
    "keys_old_only",
    "keys_new_only",
    "value_cells",
    "note_cells",
    "fields_old_only",
    "fields_new_only",
    "attributes_changed",
)


@dataclass(frozen=True)
class Migration:
    """An export before and after a migration.

    ``ignore`` lists column names or glob patterns such as ``housekeeping_*``. Numbers in the ``coarse`` columns are
    compared by their integer part only. ``dictionaries`` optionally holds the old and new data dictionaries to compare.
    """

    old: DataFrame
    new: DataFrame
    keys: Sequence[str]
    ignore: Sequence[str] = ()
    coarse: Sequence[str] = ()
    dictionaries: Sequence[DataFrame] = ()

    @property
    def skipped(self) -> set[str]:
        columns = {*self.old.columns, *self.new.columns}
        patterns = (_FORM_STATUS_PATTERN, *self.ignore)
        return {
            name
            for name in columns
            if name in patterns
            or any(fnmatchcase(name, pattern) for pattern in patterns)
        }

    @property
    def compared(self) -> list[str]:
        return sorted(
            (set(self.old.columns) & set(self.new.columns))
            - self.skipped
            - set(self.keys)
        )

    def one_sided_columns(self) -> DataFrame:
        return compare.schema_diff(self.old, self.new)

    def one_sided_keys(self) -> DataFrame:
        return compare.key_diff(self.old, self.new, self.keys, self.skipped)

    def changed_cells(self) -> DataFrame:
        return self.with_kind(
            compare.cell_diff(self.old, self.new, self.keys, self.compared, self.coarse)
        )

    def with_kind(self, changes: DataFrame) -> DataFrame:
        """Add a ``kind`` column classifying each changed cell as a note or a value."""
        kind = F.when(
            any_of(
                F.col("column_name").contains(marker) for marker in _NOTE_COLUMN_MARKERS
            ),
            "note",
        ).otherwise("value")
        return changes.select(
            *map(quoted, self.keys),
            "column_name",
            kind.alias("kind"),
            "old_value",
            "new_value",
        )


def diff_dictionary_fields(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added fields, removed fields and changed attributes between two data dictionaries, ignoring labels."""

    def normalize_attribute(value: Column) -> Column:
        ignore_spaces = F.col("column_name").isin(*_RESPACED_ATTRIBUTES)
        return empty_as_null(
            F.when(ignore_spaces, remove_spaces(value)).otherwise(value)
        )

    unmatched_fields = compare.key_diff(
        old.select("field_name"), new.select("field_name"), ["field_name"]
    )
    changes = compare.find_unequal_cells(
        old, new, ["field_name"], _FIELD_ATTRIBUTES, normalize_attribute
    )
    changed_attributes = changes.withColumnRenamed(
        "column_name", "attribute"
    ).withColumn("change", F.lit("changed"))
    return union_by_name(
        [
            unmatched_fields.selectExpr(
                "field_name", "'field_name' AS attribute", "side AS change"
            ),
            changed_attributes,
        ]
    )


def report_migration(
    migration: Migration, snapshots: Snapshots, prefix: str = "migration"
) -> DataFrame:
    """Write a ``<prefix>_...`` report for each type of difference, and return the count ``n`` per ``measure``.

    Each export is fully scanned once. Its keys and any columns missing from the other export are read a second time.
    """
    spark = snapshots.spark
    old = migration.old
    new = migration.new
    keys = migration.keys
    row_counts = compare.count_key_overlap(old, new, keys)

    def to_measure_rows(differences: DataFrame, measure_expr: str) -> DataFrame:
        return differences.selectExpr(f"{measure_expr} AS measure", "1L AS n")

    def report_rows_and_cells() -> DataFrame:
        diff = compare.table_diff(old, new, keys, migration.compared, migration.coarse)
        cells = migration.with_kind(diff[BOTH])
        sides = (OLD_ONLY, NEW_ONLY)
        unmatched_keys = union_by_name(
            compare.filled_cells(diff[side], keys, side, migration.skipped)
            for side in sides
        )
        reports = {
            "rows_dropped": diff[OLD_ONLY],
            "rows_added": diff[NEW_ONLY],
            "keys": unmatched_keys,
        }
        write_tasks = [
            partial(snapshots.write, df, f"{prefix}_{name}")
            for name, df in reports.items()
        ]
        run_concurrently(
            spark,
            [
                *write_tasks,
                partial(snapshots.write, cells, f"{prefix}_cells", split_by="kind"),
            ],
        )
        return to_measure_rows(unmatched_keys, "'keys_' || side").union(
            to_measure_rows(cells, "kind || '_cells'")
        )

    def report_columns() -> DataFrame:
        return to_measure_rows(
            snapshots.report(migration.one_sided_columns(), f"{prefix}_columns"),
            "'columns_' || side",
        )

    def report_fields() -> DataFrame:
        fields = snapshots.report(
            diff_dictionary_fields(*migration.dictionaries),
            f"{prefix}_fields",
            "change",
        )
        return to_measure_rows(
            fields, "IF(change = 'changed', 'attributes_changed', 'fields_' || change)"
        )

    report_tasks = [
        report_rows_and_cells,
        report_columns,
        *([report_fields] if migration.dictionaries else []),
    ]
    row_count = F.when(F.col("measure") == "old_rows", row_counts.old_rows).otherwise(
        row_counts.new_rows
    )
    row_count_measures = create_labels_table(
        spark, "measure", ["old_rows", "new_rows"]
    ).withColumn("n", row_count)
    totals = (
        union_by_name([*run_concurrently(spark, report_tasks), row_count_measures])
        .groupBy("measure")
        .agg(F.sum("n").alias("n"))
    )
    return snapshots.report(
        fill_missing_counts(totals, "measure", MEASURES), f"{prefix}_summary"
    )


def report_migrations(
    migrations: Mapping[str, Migration], snapshots: Snapshots
) -> DataFrame:
    """Write each database's migration reports concurrently, and return the summaries labeled by ``source_db``."""

    def report_database(database: str) -> DataFrame:
        summary = report_migration(
            migrations[database], snapshots, f"{database}_migration"
        )
        return summary.select(F.lit(database).alias("source_db"), "*")

    return union_by_name(
        run_concurrently(
            snapshots.spark,
            [partial(report_database, database) for database in migrations],
        )
    )


def report_column_changes(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    snapshots: Snapshots,
) -> DataFrame:
    """Write the cell diff of two ``packed`` versions, and count compared, changed and emptied cells per column.

    For tables with thousands of columns, these counts help identify which ones the migration corrupted.
    """
    compared_count = (
        F.lit(compare.count_key_overlap(old, new, keys).shared_rows)
        .cast("long")
        .alias("compared")
    )
    changes = snapshots.report(
        compare.packed_cell_diff(old, new, keys, columns), "migration_cells"
    )
    counts = count_where(
        changes, ["column_name"], changed=True, emptied=F.isnull("new_value")
    )
    return fill_missing_counts(counts, "column_name", columns).select(
        "column_name", compared_count, "changed", "emptied"
    )


def _build_adult_migration(
    tables: StudyTables, dictionaries: Sequence[DataFrame] = ()
) -> Migration:
    old = tables["adult_export"]
    new = tables["adult_migrated"]
    return Migration(
        old, new, EXPORT_KEY, coarse=ADULT_COARSE_COLUMNS, dictionaries=dictionaries
    )


def _load_adult_dictionaries(tables: StudyTables) -> list[DataFrame]:
    return [tables.fields("adult"), tables.fields("adult_migrated")]


def migration_schema_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """List columns added to or removed from the adult database, with the number of populated cells in each."""
    return _build_adult_migration(StudyTables(spark, input_dir)).one_sided_columns()


def migration_key_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """List rows added to or removed from the adult database. Removing a row with no populated cells is harmless."""
    return _build_adult_migration(StudyTables(spark, input_dir)).one_sided_keys()


def migration_cell_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """List changed cells in the adult database, ignoring whitespace and number formatting."""
    return _build_adult_migration(StudyTables(spark, input_dir)).changed_cells()


def dictionary_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """List added fields, removed fields and changed attributes in the adult data dictionary."""
    return diff_dictionary_fields(
        *_load_adult_dictionaries(StudyTables(spark, input_dir))
    )


def migration_check(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
) -> DataFrame:
    """Run all migration checks on the adult database, write a report per type of difference and return the counts."""
    tables = StudyTables(spark, input_dir)
    snapshots = Snapshots(spark, output_dir, snapshot_date)
    return report_migration(
        _build_adult_migration(tables, _load_adult_dictionaries(tables)), snapshots
    )


def compare_databases(
    spark: SparkSession,
    old_dir: str,
    new_dir: str,
    databases: Sequence[str] = OTHER_DATABASES,
    ignore: Sequence[str] = (),
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
) -> DataFrame:
    """Validate multiple database migrations in one run, given the old and new study tables and data dictionaries."""
    old_tables = StudyTables(spark, old_dir)
    new_tables = StudyTables(spark, new_dir)

    def build_migration(database: str) -> Migration:
        exports = (old_tables.dataset(database), new_tables.dataset(database))
        dictionaries = (old_tables.fields(database), new_tables.fields(database))
        return Migration(
            *exports, DATASETS[database].keys, ignore, COARSE_COLUMNS, dictionaries
        )

    return report_migrations(
        {database: build_migration(database) for database in databases},
        Snapshots(spark, output_dir, snapshot_date),
    )


def compare_exports(
    spark: SparkSession,
    old: str,
    new: str,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
    coarse: Sequence[str] = (),
    old_dictionary: str | None = None,
    new_dictionary: str | None = None,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
) -> DataFrame:
    """Run all migration checks on two Parquet, CSV or JSON exports and, optionally, their data dictionaries."""
    dictionary_paths = [path for path in (old_dictionary, new_dictionary) if path]
    if len(dictionary_paths) == 1:
        raise CheckFailed("Give the dictionaries of both versions or of neither")
    schema = build_string_schema(["field_name", *_FIELD_ATTRIBUTES])
    dictionaries = [
        conform_to_schema(scan_export(spark, path), schema, path)
        for path in dictionary_paths
    ]
    migration = Migration(
        scan_export(spark, old),
        scan_export(spark, new),
        keys,
        ignore,
        coarse,
        dictionaries,
    )
    return report_migration(migration, Snapshots(spark, output_dir, snapshot_date))


def compare_columns(
    spark: SparkSession,
    old: str,
    new: str,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
) -> DataFrame:
    """Count the changed cells per column between two versions of a very wide export, and write those cells."""
    exports = [scan_export(spark, old), scan_export(spark, new)]
    for df, path in zip(exports, (old, new)):
        require_columns(df.columns, keys, path)
    columns = Migration(*exports, keys, ignore).compared
    packed_exports = [compare.packed(df, keys, columns) for df in exports]
    return report_column_changes(
        *packed_exports, keys, columns, Snapshots(spark, output_dir, snapshot_date)
    )
