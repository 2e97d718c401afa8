"""Change history and rollback for the editions (versions) of a published dataset."""

import datetime
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.basics import to_string_array
from visitbook.operators.checks import CheckFailed
from visitbook.operators.columns import union_by_name
from visitbook.plans.inventory.events import VISIT_KEY
from visitbook.plans.release.dictionaries import DICTIONARIES
from visitbook.plans.release.objections import RetractionList
from visitbook.protocol import FREEZE_DATE
from visitbook.sources.snapshots import (
    OPEN,
    PUBLISHED_TIERS,
    RESTRICTED,
    SnapshotFiles,
    Snapshots,
)
from visitbook.sources.withheld import WithheldColumns
from visitbook.workspace import run_concurrently

_RESTORE_RESULT_SCHEMA = "dataset string, tier string, restored_edition int, new_edition int, rows_left_out long"


def release_history(
    spark: SparkSession, output_dir: str, snapshot_date: datetime.date = FREEZE_DATE
) -> DataFrame:
    """Summarize the changes in each edition of a release's datasets, to help identify a faulty build.

    Writes and returns the ``release_history`` report, with one row per dataset, tier and edition whose files are
    intact. Each edition is compared with the previous one listed, on their shared columns. Duplicate rows are counted
    individually, and an updated row counts as both removed and added. Everything in the first edition counts as added.
    """
    snapshots = Snapshots(spark, output_dir, snapshot_date)

    def build_history(name: str, tier: str) -> list[DataFrame]:
        intact_editions = [
            files for files in snapshots.editions(name, tier) if not files.damage()
        ]
        current_edition = snapshots.files(name, tier).edition()
        return [
            _summarize_changes(before, after).select(
                F.lit(name).alias("dataset"),
                F.lit(tier).alias("tier"),
                F.lit(after.edition()).alias("edition"),
                F.lit(after.edition() == current_edition).alias("is_current"),
                "*",
            )
            for before, after in pairwise([None, *intact_editions])
        ]

    tasks = [
        partial(build_history, name, tier)
        for name, tier in snapshots.stored()
        if tier in PUBLISHED_TIERS
    ]
    history_dfs = sum(run_concurrently(spark, tasks), [])
    if not history_dfs:
        raise FileNotFoundError(
            f"Nothing whole is published under {snapshot_date} in {output_dir}"
        )
    return snapshots.report(union_by_name(history_dfs), "release_history")


def _summarize_changes(before: SnapshotFiles | None, after: SnapshotFiles) -> DataFrame:
    """Return a one-row diff summary of two editions. Only row hashes are shuffled, after map-side aggregation."""
    new_df = after.read()
    old_df = before.read() if before else new_df.limit(0).select()
    shared_columns = sorted(set(old_df.columns) & set(new_df.columns))
    row_hash = F.unhex(
        F.md5(
            F.to_json(to_string_array(shared_columns)) if shared_columns else F.lit("")
        )
    ).alias("digest")

    def hash_rows(df: DataFrame, is_new: int) -> DataFrame:
        return df.select(
            row_hash, F.lit(is_new).alias("new"), F.lit(1 - is_new).alias("old")
        )

    by_hash = hash_rows(old_df, 0).union(hash_rows(new_df, 1)).groupBy("digest")
    by_hash = by_hash.agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    count_exprs = {
        "row_count": "new",
        "rows_added": "greatest(new - old, 0)",
        "rows_removed": "greatest(old - new, 0)",
    }
    return by_hash.agg(
        *[
            F.expr(f"coalesce(sum({expr}), 0)").alias(name)
            for name, expr in count_exprs.items()
        ],
        F.lit(_format_name_difference(new_df.columns, old_df.columns))
        .cast("string")
        .alias("columns_added"),
        F.lit(_format_name_difference(old_df.columns, new_df.columns))
        .cast("string")
        .alias("columns_dropped"),
    )


def _format_name_difference(
    names: Sequence[str], other_names: Sequence[str]
) -> str | None:
    return ",".join(sorted(set(names) - set(other_names))) or None


def restore_edition(
    spark: SparkSession,
    output_dir: str,
    dataset: str,
    edition: int,
    snapshot_date: datetime.date = FREEZE_DATE,
) -> DataFrame:
    """Roll back a faulty build by republishing an earlier edition of a dataset, using only its superseded files.

    Creates a new edition of every tier, so the rollback is itself reversible. Later amendments still apply: columns
    withheld since are excluded from the open tier, and retracted visits and subjects from both tiers. A restricted
    tier added later is populated from the edition's open rows with all their columns. Nothing changes if any of the
    edition's files is missing, or if rows would have to be removed from files that have no visit key.

    Returns one row per tier, with the new edition number and the number of retracted rows that were removed.
    """
    if dataset == DICTIONARIES:
        raise CheckFailed(
            "Cut the dictionaries again instead, since earlier ones may list columns withheld since"
        )
    snapshots = Snapshots(spark, output_dir, snapshot_date)
    basis = snapshots.basis(dataset)
    sources = snapshots.edition(dataset, edition)
    retractions = RetractionList.standing(snapshots)
    if snapshots.has(dataset, RESTRICTED) and RESTRICTED not in sources:
        sources[RESTRICTED] = sources[OPEN]
    removed_counts = dict.fromkeys(sources, 0)
    withheld = snapshots.withheld(dataset)
    keyed_tiers = [
        tier for tier, files in sources.items() if files.has_columns(VISIT_KEY)
    ]

    def apply_retractions(tier: str, df: DataFrame) -> DataFrame:
        if retractions and tier in keyed_tiers:
            df, removed_count = retractions.remove_from(df)
            removed_counts[tier] += removed_count
        return df

    with snapshots.replacing(dataset, *sources, basis=basis) as staging_dirs:
        for tier, files in sources.items():
            files.copy_to(
                staging_dirs[tier],
                partial(apply_retractions, tier),
                withheld if tier == OPEN else WithheldColumns(),
            )
            files.note_retracted(staging_dirs[tier], removed_counts[tier])
        # If no tier has the visit key, a subject-level dataset cannot be checked for retracted rows.
        may_be_affected = (
            any(removed_counts.values())
            if keyed_tiers
            else retractions and withheld.of("") & set(VISIT_KEY)
        )
        if may_be_affected and len(keyed_tiers) < len(sources):
            raise CheckFailed(
                f"Cut {dataset} again instead, since the rows of edition {edition} name no visit"
            )
    report_rows = [
        (
            dataset,
            tier,
            edition,
            snapshots.files(dataset, tier).edition(),
            removed_counts[tier],
        )
        for tier in sources
    ]
    return spark.createDataFrame(report_rows, _RESTORE_RESULT_SCHEMA)
