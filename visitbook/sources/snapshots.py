"""Dated CSV snapshots, stored under ``<root>/<tier>/<name>/<date>/``.

The tier is the top-level directory so that read access can be granted per tier. A snapshot may be partitioned into
``column=value`` subdirectories. It is staged under ``<root>/work`` and committed to its tier through the ``Journal``,
so a tier only ever contains complete, current snapshots. The ``_COMPLETE`` marker doubles as the file manifest.

All writes to the open tier go through ``Snapshots.replacing``, which validates the new files against every column
ever withheld from the snapshot, so a withheld column cannot be republished under the same date.

Each full overwrite of a dataset's open or restricted snapshot increments its *edition* number. Writes use optimistic
concurrency control, so a long-running release job cannot undo an amendment that was committed while it ran.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitbook.operators.checks import CheckFailed
from visitbook.operators.columns import conform_to_schema, union_by_name
from visitbook.sources.files import (
    csv_header,
    group_paths_by_header,
    build_csv_reader,
    scan_csv,
    write_csv,
)
from visitbook.sources.folders import COMPLETE_MARKER, Folder, VersionedOutput
from visitbook.sources.journal import Journal
from visitbook.sources.withheld import WithheldColumns
from visitbook.workspace import materialize, resolve_output_folder, run_concurrently

OPEN = "open"
RESTRICTED = "restricted"
INTERNAL = "internal"
PUBLISHED_TIERS = (OPEN, RESTRICTED)
TIERS = (*PUBLISHED_TIERS, INTERNAL)
# Metadata file in a published snapshot that records the edition of each of the dataset's tiers as of that write.
EDITION_FILE = "_EDITION"
# Metadata file in an amended snapshot that records the number of retracted rows.
RETRACTED_FILE = "_RETRACTED"
# Table of retracted visits and subjects, which must be excluded from every snapshot under the root.
RETRACTION_TABLE_PATH = "tables/objections"


@dataclass(frozen=True)
class BaseVersions:
    """Versions used to detect write conflicts: each published tier's edition and the retraction table's version."""

    editions: dict[str, int]
    objections: str | None


def get_snapshot_folder(tier_dir: Folder, name: str, date: datetime.date) -> Folder:
    """Return a snapshot's directory within a tier directory."""
    return tier_dir / quote(name, safe="") / date.isoformat()


class SnapshotFiles:
    """The CSV files of one snapshot. ``staged_partitions`` are stored elsewhere and override same-named partitions."""

    def __init__(self, folder: Folder, staged_partitions: Sequence[Folder] = ()):
        self.folder = folder
        self._newer_parts = staged_partitions

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the snapshot with ``schema``, or with all columns as strings if no schema is given."""
        dfs = [df for df, _ in self._layouts()]
        if not dfs:
            return scan_csv(self.folder.spark, [], schema)
        return (
            conform_to_schema(union_by_name(dfs), schema, self.folder.path)
            if schema
            else union_by_name(dfs)
        )

    def headers(self) -> dict[str, tuple[str, ...]]:
        """Map each partition name to its columns without reading any rows. Unpartitioned files use an empty name."""
        spark = self.folder.spark
        root_headers = (
            {"": csv_header(spark, self.folder.path)}
            if self.folder.glob("*.csv")
            else {}
        )
        return root_headers | {
            part.name: (*csv_header(spark, part.path), _parse_partition_column(part))
            for part in self._parts()
        }

    def has_columns(self, columns: Iterable[str]) -> bool:
        """Return whether every partition contains the given columns."""
        return all(set(columns) <= set(header) for header in self.headers().values())

    def edition(self) -> int:
        """Return the 1-based edition number of these files, or 0 if none is recorded."""
        return max(self.tier_editions().values(), default=0)

    def tier_editions(self) -> dict[str, int]:
        """Return the edition of each published tier at the time these files were written."""
        return (self.folder / EDITION_FILE).read_json(default={})

    def rows_retracted(self) -> int:
        return (self.folder / RETRACTED_FILE).read_json(default={"rows_removed": 0})[
            "rows_removed"
        ]

    def note_retracted(self, target: Folder, additional_count: int = 0) -> None:
        """Record this snapshot's retracted row count, plus ``additional_count``, in the copy at ``target``."""
        if total := self.rows_retracted() + additional_count:
            (target / RETRACTED_FILE).write_json({"rows_removed": total})

    def damage(self) -> list[str]:
        """Return the files that are missing, unexpected or of the wrong size according to the manifests."""
        expected, actual = (self.folder / COMPLETE_MARKER).read_json(
            default={}
        ), self.folder.sizes("*.csv")
        for part in self._parts():
            actual |= {
                f"{part.name}/{name}": size
                for name, size in part.sizes("*.csv").items()
            }
            if (part / COMPLETE_MARKER).exists():
                expected = {
                    path: size
                    for path, size in expected.items()
                    if not path.startswith(f"{part.name}/")
                }
                expected |= {
                    f"{part.name}/{name}": size
                    for name, size in (part / COMPLETE_MARKER).read_json({}).items()
                }
        return (
            sorted({path for path, _ in expected.items() ^ actual.items()})
            if expected
            else []
        )

    def copy_to(
        self,
        target: Folder,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        withheld: WithheldColumns = WithheldColumns(),
    ) -> None:
        """Apply ``transform`` and write to ``target``. Each partition keeps its own columns, even if it ends up empty.

        Drops the ``withheld`` columns. Raises on a manifest mismatch, which the copy's new manifest would mask.
        """
        if invalid_files := self.damage():
            raise CheckFailed(
                f"{self.folder.path} is not as it was written; see {invalid_files[0]}"
            )
        for df, partitions in self._layouts():
            withheld_cols = {
                column for part in partitions or [""] for column in withheld.of(part)
            }
            output_df = transform(df).drop(*withheld_cols)
            partition_cols = df.columns[-1:] if partitions else []
            write_csv(output_df, target.path, partition_cols, mode="append")
            for empty_partition in (
                target / part for part in partitions if not (target / part).exists()
            ):
                write_csv(
                    output_df.limit(0).drop(*partition_cols), empty_partition.path
                )

    def _parts(self) -> list[Folder]:
        by_name = {
            part.name: part for part in [*self.folder.glob("*=*"), *self._newer_parts]
        }
        return sorted(by_name.values(), key=lambda part: part.path)

    def _layouts(self) -> Iterator[tuple[DataFrame, list[str]]]:
        """Yield a DataFrame and its partition names for each CSV header. The partition column comes last."""
        spark = self.folder.spark
        if self.folder.glob("*.csv"):
            yield scan_csv(spark, self.folder.path), []
        for base_path, siblings in groupby(
            self._parts(), lambda part: part.parent.path
        ):
            for header, paths in group_paths_by_header(
                spark, [part.path for part in siblings]
            ).items():
                partitions = [Folder(spark, path) for path in paths]
                reader = build_csv_reader(
                    spark, [*header, _parse_partition_column(partitions[0])]
                ).option("basePath", base_path)
                yield reader.csv(paths), [part.name for part in partitions]


def _parse_partition_column(part: Folder) -> str:
    return unquote(part.name.partition("=")[0])


class Snapshots:
    """The snapshots for one date. Rewriting a snapshot overwrites it without affecting the others."""

    def __init__(self, spark: SparkSession, root: str | None, date: datetime.date):
        self.spark = spark
        self.is_trial = root is None
        self.root = resolve_output_folder(spark, root)
        self.journal = Journal(self.root)
        self.date = date

    def on(self, date: datetime.date) -> Snapshots:
        """Return the snapshots for another date under the same root."""
        return Snapshots(self.spark, self.root.path, date)

    def of_all_dates(self, tiers: Sequence[str] = TIERS) -> list[Snapshots]:
        """Return the snapshots for every date in the given tiers, oldest first."""
        paths = [
            folder.path
            for tier in tiers
            for folder in (self.root / tier).glob("*/????-??-??")
        ]
        split_paths = (
            path.removeprefix(f"{self.root.path}/").split("/")
            for path in [*paths, *self.journal.waiting()]
        )
        dates = {date for tier, _, date, *_ in split_paths if tier in tiers}
        return [self.on(datetime.date.fromisoformat(date)) for date in sorted(dates)]

    def folder(self, name: str, tier: str = INTERNAL) -> Folder:
        """Return a snapshot's directory in the given tier."""
        if tier not in TIERS or not name.strip("."):
            raise ValueError(f"Cannot keep a snapshot named {name!r} in tier {tier!r}")
        return get_snapshot_folder(self.root / tier, name, self.date)

    def work(self, name: str) -> VersionedOutput:
        """Return a dated location outside the snapshot tiers for a job's own artifacts, such as a model."""
        return VersionedOutput(self.root / "work" / name / self.date.isoformat())

    def has(self, name: str, tier: str = INTERNAL) -> bool:
        return (self._locate(name, tier).folder / COMPLETE_MARKER).exists()

    def stored(self) -> list[tuple[str, str]]:
        """Return the name and tier of every snapshot for this date."""
        paths = [
            marker.parent.path
            for marker in self.root.glob(f"*/*/{self.date}/{COMPLETE_MARKER}")
        ]
        split_paths = (
            path.removeprefix(f"{self.root.path}/").split("/")
            for path in [*paths, *self.journal.waiting()]
        )
        snapshots = {
            (unquote(name), tier)
            for tier, name, date, *_ in split_paths
            if tier in TIERS and date == str(self.date)
        }
        return sorted(
            snapshots, key=lambda snapshot: (TIERS.index(snapshot[1]), snapshot[0])
        )

    def tiers_by_name(self, tiers: Sequence[str] = TIERS) -> dict[str, list[str]]:
        """Map each snapshot name for this date to the subset of ``tiers`` that contain it."""
        snapshot_tiers: dict[str, list[str]] = {}
        for name, tier in self.stored():
            if tier in tiers:
                snapshot_tiers.setdefault(name, []).append(tier)
        return snapshot_tiers

    def files(self, name: str, tier: str = INTERNAL) -> SnapshotFiles:
        """Return a stored snapshot's files, even if an interrupted job has not yet moved them into their tier."""
        files = self._locate(name, tier)
        if not (files.folder / COMPLETE_MARKER).exists():
            raise FileNotFoundError(
                f"There is no snapshot {name} of {self.date} in {self.root.path}/{tier}"
            )
        return files

    def read(
        self, name: str, tier: str = INTERNAL, schema: StructType | None = None
    ) -> DataFrame:
        """Read a stored snapshot with ``schema``, or with all columns as strings if no schema is given."""
        return self.files(name, tier).read(schema)

    def editions(self, name: str, tier: str) -> list[SnapshotFiles]:
        """Return the files of each retained edition of a published snapshot, from oldest to current."""
        snapshot_dir = self.folder(name, tier)
        # After an interrupted job, the most recently superseded edition may still be in the tier.
        markers = self.journal.superseded(snapshot_dir).glob(
            f"*/{COMPLETE_MARKER}"
        ) + snapshot_dir.glob(COMPLETE_MARKER)
        current = [self.files(name, tier)] if self.has(name, tier) else []
        by_edition = {
            files.edition(): files
            for files in [
                *(SnapshotFiles(marker.parent) for marker in markers),
                *current,
            ]
        }
        return [by_edition[edition] for edition in sorted(by_edition)]

    def edition(self, name: str, number: int) -> dict[str, SnapshotFiles]:
        """Return the files of each published tier as of an edition, including tiers that edition did not change."""
        retained = {
            (tier, files.edition()): files
            for tier in PUBLISHED_TIERS
            for files in self.editions(name, tier)
        }
        tier_editions = next(
            (
                files.tier_editions()
                for (_, edition), files in retained.items()
                if edition == number
            ),
            {},
        )
        if not tier_editions or not tier_editions.items() <= retained.keys():
            raise FileNotFoundError(
                f"Edition {number} of {name} of {self.date} is not kept in {self.root.path}"
            )
        return {
            tier: retained[tier, edition] for tier, edition in tier_editions.items()
        }

    def withheld(self, name: str) -> WithheldColumns:
        """Return the columns that earlier writes for this date withheld from an open snapshot."""
        return WithheldColumns.stored_in(self._locate(name, OPEN).folder)

    def basis(self, name: str) -> BaseVersions:
        """Return a dataset's current versions. Writers call this before reading withheld columns or retractions."""
        editions = {
            tier: self.files(name, tier).edition()
            for tier in PUBLISHED_TIERS
            if self.has(name, tier)
        }
        return BaseVersions(
            editions,
            next(
                (
                    version.name
                    for version in VersionedOutput(
                        self.root / RETRACTION_TABLE_PATH
                    ).newest_first()
                ),
                None,
            ),
        )

    @contextmanager
    def replacing(
        self,
        name: str,
        *tiers: str,
        part: str | None = None,
        withheld: WithheldColumns = WithheldColumns(),
        basis: BaseVersions | None = None,
    ) -> Iterator[dict[str, Folder]]:
        """Yield a staging directory per tier for the snapshot or its partition ``part``, then commit all atomically.

        ``withheld`` is merged into the stored list. The commit is aborted if open-tier files contain a listed column,
        or if it targets a published tier and ``basis`` (by default captured on entering the block) is stale.
        """
        basis = (
            None
            if set(tiers).isdisjoint(PUBLISHED_TIERS)
            else basis or self.basis(name)
        )

        def check_write_conflict() -> None:
            if basis and self.basis(name) != basis:
                raise CheckFailed(
                    f"Write {name} of {self.date} again: another job has replaced it or retracted rows"
                )

        targets = [
            self.folder(name, tier) / part if part else self.folder(name, tier)
            for tier in tiers
        ]
        with self.journal.replacing(
            *targets, last_check=check_write_conflict
        ) as folders:
            staged = dict(zip(tiers, folders))
            yield staged
            if OPEN in staged and (withheld := self.withheld(name) | withheld):
                for staged_part, columns in (
                    SnapshotFiles(staged[OPEN]).headers().items()
                ):
                    if leaked := withheld.of(part or staged_part).intersection(columns):
                        raise CheckFailed(
                            f"The open files of {name} hold the withheld columns {sorted(leaked)}"
                        )
                withheld.store_in(staged[OPEN])
            if basis and part is None:
                _write_next_edition(
                    basis,
                    {
                        tier: folder
                        for tier, folder in staged.items()
                        if tier in PUBLISHED_TIERS
                    },
                )
            for folder in folders:
                (folder / COMPLETE_MARKER).write_json(
                    folder.sizes("*.csv") | folder.sizes("*/*.csv")
                )

    def write(
        self,
        df: DataFrame,
        name: str,
        tier: str = INTERNAL,
        split_by: str | None = None,
    ) -> None:
        """Write a snapshot in one pass, optionally partitioned by ``split_by``."""
        with self.replacing(name, tier) as staged:
            write_csv(df, staged[tier].path, [split_by] if split_by else [])

    def rewrite_part(
        self, df: DataFrame, name: str, split_by: str, value: str, tier: str = INTERNAL
    ) -> None:
        """Overwrite one partition of a stored snapshot with the matching rows of ``df``, leaving the rest unchanged."""
        self.files(name, tier)
        catalog = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        with self.replacing(
            name, tier, part=catalog.getPartitionPathString(split_by, value)
        ) as staged:
            write_csv(
                df.filter(df[split_by] == value).drop(split_by), staged[tier].path
            )

    def write_all(self, **reports: DataFrame) -> None:
        """Write several reports to the internal tier concurrently, each named after its keyword."""
        run_concurrently(
            self.spark, [partial(self.write, df, name) for name, df in reports.items()]
        )

    def report(
        self, df: DataFrame, name: str, split_by: str | None = None
    ) -> DataFrame:
        """Write a job's result to the internal tier and return it, materialized to avoid recomputation."""
        df = materialize(df)
        self.write(df, name, split_by=split_by)
        return df

    def republish(self, date: datetime.date) -> Snapshots:
        """Republish all of this date's snapshots under another date, using the stored files and withheld lists."""
        target = self.on(date)
        snapshot_tiers = self.tiers_by_name()
        if not snapshot_tiers:
            raise FileNotFoundError(
                f"There are no snapshots of {self.date} in {self.root.path}"
            )

        def copy_snapshot(name: str) -> None:
            with target.replacing(
                name, *snapshot_tiers[name], withheld=self.withheld(name)
            ) as staged:
                for tier, folder in staged.items():
                    files = self.files(name, tier)
                    files.copy_to(folder)
                    files.note_retracted(folder)

        run_concurrently(
            self.spark, [partial(copy_snapshot, name) for name in snapshot_tiers]
        )
        return target

    def _locate(self, name: str, tier: str) -> SnapshotFiles:
        snapshot_dir = self.folder(name, tier)
        pending = self.journal.waiting()
        staged_partitions = [
            staged
            for target, staged in pending.items()
            if target.startswith(f"{snapshot_dir.path}/")
        ]
        return SnapshotFiles(
            pending.get(snapshot_dir.path, snapshot_dir), staged_partitions
        )


def _write_next_edition(basis: BaseVersions, staged: dict[str, Folder]) -> None:
    """Record the dataset's next edition number in the staging directories of the given published tiers."""
    editions = basis.editions | dict.fromkeys(
        staged, max(basis.editions.values(), default=0) + 1
    )
    for folder in staged.values():
        (folder / EDITION_FILE).write_json(editions)
