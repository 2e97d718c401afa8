"""Publish a dataset to the open and restricted tiers.

Rows are selected once and each tier is a projection of them, so row filters always apply to both tiers. The list of
withheld columns is stored with the open files, and every later run for that snapshot date withholds them too.
Likewise, visits and subjects that were retracted from an output folder are never published there again.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from visitbook.functions.basics import column, typed_literal
from visitbook.operators.checks import CheckFailed
from visitbook.operators.columns import drop_columns, expand_array_columns
from visitbook.plans.inventory.events import VISIT_KEY
from visitbook.plans.release.objections import RetractionList
from visitbook.sources.files import write_csv
from visitbook.sources.folders import Folder
from visitbook.sources.snapshots import (
    OPEN,
    RESTRICTED,
    BaseVersions,
    SnapshotFiles,
    Snapshots,
)
from visitbook.sources.tables import StudyTables
from visitbook.sources.withheld import WithheldColumns
from visitbook.workspace import materialize, run_concurrently

# Wildcard for all partitions of a dataset, used when they share one layout.
ALL_PARTS = "*"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartLayout:
    """The column policy for one partition of a dataset.

    ``omitted`` columns are dropped from both tiers. ``withheld`` columns appear only in the restricted tier, and
    ``coarsened`` columns appear in the open tier with reduced precision.
    """

    withheld: Sequence[str]
    omitted: Sequence[str] = ()
    coarsened: Mapping[str, Column] = field(default_factory=dict)


@dataclass(frozen=True)
class Dataset:
    """Rows that are ready for release, partitioned into one folder per value of ``split_by``.

    ``layouts`` has one entry per partition value, or a single entry for ``ALL_PARTS``.
    """

    name: str
    rows: DataFrame
    layouts: Mapping[str, PartLayout]
    split_by: str = "study"
    # The output columns that each array column of answers expands to.
    arrays: Mapping[str, Sequence[str]] = field(default_factory=dict)
    # Validation errors that block publishing.
    faults: Sequence[str] = ()
    # Reports for the curators, written along with the dataset.
    reports: Mapping[str, DataFrame] = field(default_factory=dict)
    # Optional table whose ``count`` sums to each visit's row count and that is cheaper to read than ``rows``.
    tally: DataFrame | None = None
    tiers: tuple[str, ...] = (RESTRICTED, OPEN)
    # Whether to read both tiers back after writing, to verify that they contain the same visits.
    compare_tiers: bool = True

    def bound_by(self, snapshots: Snapshots) -> Dataset:
        """Return a copy that applies the constraints from earlier runs for the same snapshot date.

        Previously withheld columns stay withheld. An existing restricted tier is kept in sync with the open tier.
        Visits and subjects that were retracted from the output folder are excluded.
        """
        stored = snapshots.withheld(self.name)
        layouts = dict(self.layouts)
        columns = {
            element
            for name in self.rows.columns
            for element in self.arrays.get(name, [name])
        }
        for part, layout in self.layouts.items():
            if extra := sorted(
                stored.of(self.folder_of(part))
                & columns - {*layout.withheld, *layout.omitted}
            ):
                log.warning(
                    "An earlier cut of %s withheld %s from %s",
                    snapshots.date,
                    ", ".join(extra),
                    self.name,
                )
                layouts[part] = replace(layout, withheld=[*layout.withheld, *extra])
        has_restricted_tier = RESTRICTED in self.tiers or snapshots.has(
            self.name, RESTRICTED
        )
        tiers = (RESTRICTED, OPEN) if has_restricted_tier else (OPEN,)
        return replace(
            self._without(RetractionList.standing(snapshots)),
            layouts=layouts,
            tiers=tiers,
        )

    def folder_of(self, part: str) -> str:
        """Return a partition's subfolder name, or ``ALL_PARTS`` unchanged."""
        return part if part == ALL_PARTS else f"{self.split_by}={part}"

    def visits(self) -> DataFrame:
        """Return the ``row_count`` per ``subject`` and ``event``, labelled with the ``dataset`` name."""
        df = (
            self.rows.select(*VISIT_KEY, F.lit(1).alias("count"))
            if self.tally is None
            else self.tally
        )
        return df.groupBy(F.lit(self.name).alias("dataset"), *VISIT_KEY).agg(
            F.sum("count").alias("row_count")
        )

    def files(self, part: str, tier: str) -> DataFrame:
        """Return the rows and columns to write for one partition in one tier."""
        layout = self.layouts[part]
        df = self.rows.filter(self._is_in(part))
        if tier == OPEN and layout.coarsened:
            df = df.withColumns(dict(layout.coarsened))
        to_drop = [*layout.omitted, *(layout.withheld if tier == OPEN else ())]
        return drop_columns(
            expand_array_columns(df, self.arrays),
            to_drop if part == ALL_PARTS else [self.split_by, *to_drop],
        )

    def side_by_side(self) -> DataFrame:
        """Return every row once per ``tier``, for reviewing a release. Withheld values are null in open-tier rows."""
        df = self.rows.select(F.explode(F.lit(list(self.tiers))).alias("tier"), "*")
        is_open = {
            part: (F.col("tier") == OPEN) & self._is_in(part) for part in self.layouts
        }
        masked_cols = {}
        for name in filter(self._is_restricted, self.rows.columns):
            masked_cols[name] = column(name)
            for part, layout in self.layouts.items():
                masked_cols[name] = F.when(
                    is_open[part], self._open_value(name, layout)
                ).otherwise(masked_cols[name])
        return df.withColumns(masked_cols) if masked_cols else df

    def _without(self, retractions: RetractionList | None) -> Dataset:
        if retractions is None or not set(VISIT_KEY) <= set(self.rows.columns):
            return self
        df, n_removed = retractions.remove_from(
            materialize(self.rows) if self.tally is None else self.rows, self.tally
        )
        if n_removed:
            log.warning("Left %d retracted rows out of %s", n_removed, self.name)
        counts_df = (
            retractions.remove_from(self.tally)[0]
            if n_removed and self.tally is not None
            else self.tally
        )
        return replace(self, rows=df, tally=counts_df)

    def _is_in(self, part: str) -> Column:
        return F.lit(True) if part == ALL_PARTS else F.col(self.split_by) == part

    def _is_restricted(self, name: str) -> bool:
        return name in self.arrays or any(
            name in (*layout.withheld, *layout.coarsened)
            for layout in self.layouts.values()
        )

    def _open_value(self, name: str, layout: PartLayout) -> Column:
        value = column(name)
        if name in self.arrays:
            mask = typed_literal(
                [element not in layout.withheld for element in self.arrays[name]],
                "array<boolean>",
            )
            return F.zip_with(
                value, mask, lambda answer, is_visible: F.when(is_visible, answer)
            )
        return (
            F.lit(None)
            if name in layout.withheld
            else layout.coarsened.get(name, value)
        )


def policy_faults(tables: StudyTables, *datasets: str) -> list[str]:
    """Return the validation errors in the data dictionary's withheld fields for these datasets."""
    return [
        error
        for name in datasets
        for error in tables.dictionary.policy_faults(name, tables.dataset(name).columns)
    ]


def check_publishable(errors: Sequence[str], snapshots: Snapshots) -> bool:
    """Raise on policy errors. A dry run logs them and returns False instead, so that its rows can be inspected."""
    if errors:
        message = f"Nothing was published: {'; '.join(errors)}"
        if not snapshots.is_trial:
            raise CheckFailed(message)
        log.error(message)
    return not errors


def publish(dataset: Dataset, snapshots: Snapshots) -> Dataset:
    """Write a dataset's tiers and reports under the snapshot date, and return the dataset as written.

    No tier is modified if a concurrent job replaces the dataset or retracts rows.
    """
    basis = snapshots.basis(dataset.name)
    dataset = dataset.bound_by(snapshots)
    if not check_publishable(dataset.faults, snapshots):
        return dataset
    if len(dataset.tiers) * len(dataset.layouts) > 1:
        dataset = replace(dataset, rows=materialize(dataset.rows))
    write_tasks = [
        partial(_write_tiers, dataset, snapshots, basis),
        partial(snapshots.write_all, **dataset.reports),
    ]
    run_concurrently(snapshots.spark, write_tasks)
    return dataset


def _write_tiers(dataset: Dataset, snapshots: Snapshots, basis: BaseVersions) -> None:
    """Stage all tiers, and commit them only if every file is fully written and passes validation."""
    withheld = WithheldColumns(
        {
            dataset.folder_of(part): layout.withheld
            for part, layout in dataset.layouts.items()
        }
    )
    with snapshots.replacing(
        dataset.name, *dataset.tiers, withheld=withheld, basis=basis
    ) as staged:
        write_tasks = {
            (part, tier): partial(_write_part, dataset, part, tier, folder)
            for part in dataset.layouts
            for tier, folder in staged.items()
        }
        fingerprints = dict(
            zip(write_tasks, run_concurrently(snapshots.spark, write_tasks.values()))
        )
        for part in dataset.layouts:
            if len({fingerprints[part, tier] for tier in staged}) > 1:
                raise CheckFailed(
                    f"The tiers of {dataset.name} ({part}) hold different rows"
                )


def _write_part(dataset: Dataset, part: str, tier: str, staged: Folder) -> Row | None:
    """Write one partition. If tiers are compared, return its row count and a checksum of its visit keys."""
    folder = staged if part == ALL_PARTS else staged / dataset.folder_of(part)
    write_csv(
        dataset.files(part, tier),
        folder.path,
        [dataset.split_by] if part == ALL_PARTS else [],
    )
    if not dataset.compare_tiers or len(dataset.tiers) == 1:
        return None
    written_df = SnapshotFiles(folder).read()
    withheld = dataset.layouts[part].withheld
    visit_key = F.struct(
        *[
            name
            for name in VISIT_KEY
            if name in written_df.columns and name not in withheld
        ]
    )
    return written_df.agg(
        F.count("*"), F.sum(F.xxhash64(visit_key).cast("decimal(38,0)"))
    ).first()
