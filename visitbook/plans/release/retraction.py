"""Remove subjects' data from releases that are already published.

Consent can be withdrawn, or a subject excluded, long after a release. Rebuilding the release from the current tables
would introduce unrelated changes, so the stored files are rewritten instead, with only the retracted rows removed.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.operators.checks import CheckFailed
from visitbook.operators.columns import union_by_name
from visitbook.operators.joins import join_lookup
from visitbook.plans.inventory.events import VISIT_KEY
from visitbook.plans.release.objections import RetractionList, visit_key
from visitbook.protocol import FREEZE_DATE
from visitbook.sources.folders import Folder
from visitbook.sources.snapshots import PUBLISHED_TIERS, SnapshotFiles, Snapshots
from visitbook.sources.tables import StudyTables
from visitbook.workspace import materialize, run_concurrently

_REPORT_SCHEMA = (
    "snapshot_date date, dataset string, tier string, rows_removed long, rows_removed_in_all long, rows_left long, "
    "replaced_files string"
)


@dataclass(frozen=True)
class _PublishedSnapshot:
    """One dataset snapshot in the open or restricted tier."""

    snapshots: Snapshots
    dataset: str
    tier: str

    def __str__(self) -> str:
        return f"{self.tier}/{self.dataset}/{self.snapshots.date}"

    def files(self) -> SnapshotFiles:
        return self.snapshots.files(self.dataset, self.tier)

    def replaced_files(self) -> Folder:
        return self.snapshots.journal.superseded(
            self.snapshots.folder(self.dataset, self.tier)
        )


class _RetractionScan:
    """Row counts and visits to retract, computed in a single scan of the snapshots' key columns."""

    def __init__(
        self, published: Sequence[_PublishedSnapshot], retractions: RetractionList
    ):
        def read_visit_keys(snapshot: _PublishedSnapshot) -> DataFrame:
            df = snapshot.files().read()
            keys = [
                (F.col(name) if name in df.columns else F.lit(None)).cast("string")
                for name in VISIT_KEY
            ]
            return df.select(F.lit(str(snapshot)), *keys).toDF("snapshot", *VISIT_KEY)

        dfs = run_concurrently(
            published[0].snapshots.spark,
            [partial(read_visit_keys, snapshot) for snapshot in published],
        )
        self._visits = materialize(
            retractions.mark(
                materialize(union_by_name(dfs).groupBy("snapshot", *VISIT_KEY).count())
            )
        )
        totals_df = self._visits.groupBy("snapshot", "must_go").agg(F.sum("count"))
        self._totals = {
            (snapshot, must_go): count
            for snapshot, must_go, count in totals_df.collect()
        }

    def rows(self, snapshot: _PublishedSnapshot, must_go: bool) -> int:
        return self._totals.get((str(snapshot), must_go), 0)

    def retracted_visits(self) -> DataFrame:
        """Return the distinct ``_visit`` keys to retract, exactly as they appear in the files."""
        return materialize(
            self._visits.filter("must_go").select(visit_key()).distinct()
        )

    def counts(self, snapshot: _PublishedSnapshot) -> DataFrame:
        """Return the row ``count`` for each ``_visit`` in a snapshot."""
        return self._visits.filter(F.col("snapshot") == str(snapshot)).select(
            visit_key(), "count"
        )


def retract_published_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    report_date: datetime.date = FREEZE_DATE,
) -> DataFrame:
    """Remove withdrawn visits and excluded subjects from every release in the output folder, regardless of date.

    Subject matching ignores case and padding. Snapshots keep their dates, partitions and columns, and those without
    matching rows are not modified. A dataset's tiers are replaced together, so an interruption leaves every snapshot
    either fully old or fully new, and a rerun completes the rest. The rewritten files are read back to verify that
    exactly the retracted rows were removed. A dataset whose open tier withholds the subject or event cannot be
    rewritten this way: the job processes all others and then raises an error naming it.

    The retracted visits and subjects are first saved in the output folder, so later runs for any date exclude them.

    Writes and returns the ``retraction`` report: per snapshot, the rows removed in this run and in all runs, the rows
    remaining, and the folder of its replaced files. Those files still contain the removed rows, so expire them
    according to the study's retention rules.
    """
    store = Snapshots(spark, output_dir, report_date)
    store.journal.recover(*[store.root / tier for tier in PUBLISHED_TIERS])
    published = [
        _PublishedSnapshot(snapshots, dataset, tier)
        for snapshots in store.of_all_dates(PUBLISHED_TIERS)
        for dataset, tiers in snapshots.tiers_by_name(PUBLISHED_TIERS).items()
        for tier in tiers
    ]
    if not published:
        raise FileNotFoundError(f"Nothing has been published in {output_dir}")

    retractions = RetractionList.lodge(StudyTables(spark, input_dir), store)
    before = _RetractionScan(published, retractions)
    releases = [
        list(tiers)
        for _, tiers in groupby(
            published, lambda snapshot: (snapshot.snapshots, snapshot.dataset)
        )
    ]
    affected = [
        tiers
        for tiers in releases
        if any(before.rows(snapshot, must_go=True) for snapshot in tiers)
    ]
    unkeyed = [
        snapshot
        for tiers in affected
        for snapshot in tiers
        if not snapshot.files().has_columns(VISIT_KEY)
    ]
    to_rewrite = [
        [snapshot for snapshot in tiers if before.rows(snapshot, must_go=True)]
        for tiers in affected
        if set(tiers).isdisjoint(unkeyed)
    ]
    if to_rewrite:
        retracted = before.retracted_visits()
        run_concurrently(
            spark,
            [partial(_rewrite_tiers, tiers, retracted, before) for tiers in to_rewrite],
        )
        _verify_retraction(sum(to_rewrite, []), retractions, before)
    if unkeyed:
        raise CheckFailed(
            f"Cut these again, since their rows name no visit: {', '.join(map(str, unkeyed))}"
        )

    report_rows = run_concurrently(
        spark, [partial(_build_report_row, snapshot, before) for snapshot in published]
    )
    return store.report(
        spark.createDataFrame(report_rows, _REPORT_SCHEMA).coalesce(1), "retraction"
    )


def _rewrite_tiers(
    tiers: Sequence[_PublishedSnapshot], retracted: DataFrame, findings: _RetractionScan
) -> None:
    """Rewrite the tiers of one dataset and date without the retracted visits."""

    def drop_retracted(snapshot: _PublishedSnapshot, df: DataFrame) -> DataFrame:
        retained_df = join_lookup(
            df.select("*", visit_key()),
            retracted,
            ["_visit"],
            "left_anti",
            findings.counts(snapshot),
        )
        return retained_df.drop("_visit")

    with tiers[0].snapshots.replacing(
        tiers[0].dataset, *[snapshot.tier for snapshot in tiers]
    ) as staged:
        for snapshot in tiers:
            snapshot.files().copy_to(
                staged[snapshot.tier], partial(drop_retracted, snapshot)
            )
            snapshot.files().note_retracted(
                staged[snapshot.tier], findings.rows(snapshot, must_go=True)
            )


def _verify_retraction(
    rewritten: Sequence[_PublishedSnapshot],
    retractions: RetractionList,
    before: _RetractionScan,
) -> None:
    after = _RetractionScan(rewritten, retractions)
    for snapshot in rewritten:
        if after.rows(snapshot, must_go=True):
            raise CheckFailed(f"{snapshot} still holds retracted rows")
        if after.rows(snapshot, must_go=False) != before.rows(snapshot, must_go=False):
            raise CheckFailed(
                f"{snapshot} has lost other rows too; see {snapshot.replaced_files().path}"
            )


def _build_report_row(snapshot: _PublishedSnapshot, before: _RetractionScan) -> tuple:
    replaced_folder = snapshot.replaced_files()
    return (
        snapshot.snapshots.date,
        snapshot.dataset,
        snapshot.tier,
        before.rows(snapshot, must_go=True),
        snapshot.files().rows_retracted(),
        before.rows(snapshot, must_go=False),
        replaced_folder.path if replaced_folder.exists() else None,
    )
