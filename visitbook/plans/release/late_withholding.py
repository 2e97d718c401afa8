"""Retroactively withhold fields from published releases when they are found to identify participants."""

import datetime
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.basics import any_of, null_as_false
from visitbook.functions.codes import field_of
from visitbook.plans.release.dictionaries import DICTIONARIES
from visitbook.plans.release.publish import ALL_PARTS, check_publishable
from visitbook.protocol import FREEZE_DATE
from visitbook.sources.dictionary import find_unmatched_fields
from visitbook.sources.snapshots import OPEN, PUBLISHED_TIERS, RESTRICTED, Snapshots
from visitbook.sources.withheld import WithheldColumns, read_withheld_list
from visitbook.workspace import run_concurrently

_REPORT_SCHEMA = (
    "snapshot_date date, dataset string, column_name string, replaced_files string"
)


def withhold_published_fields(
    spark: SparkSession,
    output_dir: str,
    withheld_list: str,
    report_date: datetime.date = FREEZE_DATE,
) -> DataFrame:
    """Remove fields from the open tier of every release in the output directory, using only the stored files.

    ``withheld_list`` is a Parquet, CSV or JSON table of ``dataset`` and ``field_name``. A checkbox field covers all its
    option columns. A field not found in any release is probably a typo, and fails the job before anything changes.

    No data is lost: an open-only dataset gets a restricted tier with all its columns in the same step. The columns
    are added to the stored withheld list so later jobs cannot reintroduce them, and the published dictionaries are
    updated. A rerun, for example after an interruption, only does the remaining work. Writes and returns the
    ``withheld_since`` report: each column withheld by this run, with the directory of the superseded open files that
    still contain it.
    """
    snapshots = Snapshots(spark, output_dir, report_date)
    fields_by_dataset = read_withheld_list(spark, withheld_list)
    snapshots.journal.recover(*[snapshots.root / tier for tier in PUBLISHED_TIERS])
    releases = snapshots.of_all_dates([OPEN])
    columns = {
        name: {
            release: _columns(release, name, fields_by_dataset[name])
            for release in releases
        }
        for name in fields_by_dataset
    }
    matched_fields = {
        name: map(field_of, set().union(*columns[name].values()))
        for name in fields_by_dataset
    }
    check_publishable(
        [
            error
            for name in fields_by_dataset
            for error in find_unmatched_fields(
                fields_by_dataset[name], name, matched_fields[name]
            )
        ],
        snapshots,
    )

    tasks = [
        partial(_withhold_snapshot_columns, release, name, release_columns)
        for name in fields_by_dataset
        for release, release_columns in columns[name].items()
    ]
    report_rows = sum(run_concurrently(spark, tasks), [])
    run_concurrently(
        spark,
        [
            partial(_update_dictionaries, release, fields_by_dataset)
            for release in releases
        ],
    )
    return snapshots.report(
        spark.createDataFrame(report_rows, _REPORT_SCHEMA).coalesce(1), "withheld_since"
    )


def _columns(release: Snapshots, name: str, fields: Collection[str]) -> set[str]:
    """Return the columns for ``fields`` in either tier, excluding the partition column, which cannot be withheld."""
    headers = (
        release.files(name, tier).headers()
        for tier in PUBLISHED_TIERS
        if release.has(name, tier)
    )
    file_headers = (
        header[:-1] if part else header
        for parts in headers
        for part, header in parts.items()
    )
    return {
        column
        for header in file_headers
        for column in header
        if field_of(column) in fields
    }


def _withhold_snapshot_columns(
    release: Snapshots, name: str, columns: set[str]
) -> list[tuple]:
    """Rewrite an open snapshot without ``columns``, unless all parts already withhold them. Return the report rows."""
    already_withheld = release.withheld(name)
    columns_to_drop = sorted(
        {
            column
            for part in [ALL_PARTS, *already_withheld.by_part]
            for column in columns - already_withheld.of(part)
        }
    )
    if not columns_to_drop or not release.has(name, OPEN):
        return []
    tiers = [OPEN] if release.has(name, RESTRICTED) else PUBLISHED_TIERS
    with release.replacing(
        name, *tiers, withheld=WithheldColumns({ALL_PARTS: columns_to_drop})
    ) as staging_dirs:
        files = release.files(name, OPEN)
        for tier, staging_dir in staging_dirs.items():
            files.copy_to(
                staging_dir,
                withheld=WithheldColumns(
                    {ALL_PARTS: columns_to_drop if tier == OPEN else []}
                ),
            )
            files.note_retracted(staging_dir)
    superseded_dir = release.journal.superseded(release.folder(name, OPEN))
    return [
        (release.date, name, column, superseded_dir.path) for column in columns_to_drop
    ]


def _update_dictionaries(
    release: Snapshots, listed: Mapping[str, Sequence[str]]
) -> None:
    is_listed = null_as_false(
        any_of(
            (F.col("dataset") == name) & F.col("field_name").isin(*listed[name])
            for name in listed
        )
    )

    def flag_withheld_fields(tier: str, fields_df: DataFrame) -> DataFrame:
        flagged_df = fields_df.withColumn(
            "withheld", is_listed | (F.col("withheld") == "true")
        )
        return (
            flagged_df.withColumn(
                "column_names", F.when(~is_listed, F.col("column_names"))
            )
            if tier == OPEN
            else flagged_df
        )

    tiers = [tier for tier in PUBLISHED_TIERS if release.has(DICTIONARIES, tier)]
    if (
        tiers
        and not release.read(DICTIONARIES, tiers[0])
        .filter(is_listed & (F.col("withheld") != "true"))
        .isEmpty()
    ):
        with release.replacing(DICTIONARIES, *tiers) as staging_dirs:
            for tier, staging_dir in staging_dirs.items():
                release.files(DICTIONARIES, tier).copy_to(
                    staging_dir, partial(flag_withheld_fields, tier)
                )
