"""Checksums of published files, which let anyone with a copy of a tier verify that it is unchanged since sign-off.

A snapshot's manifest detects missing or truncated files, but only a checksum detects changed content. Each partition
gets a checksum file (its *seal*) in ``sha256sum`` format, so that tool can also verify a download.
Computing checksums rereads every byte, so it runs as a separate job rather than on every publish.
"""

import datetime
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.operators.checks import CheckFailed
from visitbook.protocol import FREEZE_DATE
from visitbook.sources.downloads import get_published_file_sizes
from visitbook.sources.folders import COMPLETE_MARKER, Folder
from visitbook.sources.snapshots import PUBLISHED_TIERS, Snapshots
from visitbook.workspace import materialize

CHECKSUM_FILE = "_SHA256SUMS"
_FILE_SCHEMA = (
    "dataset string, snapshot_date date, part string, file string, path string"
)
_FILE_STATUS_SQL = """
    CASE WHEN NOT is_present THEN 'missing' WHEN NOT is_listed THEN 'stray' WHEN sealed IS NULL THEN 'unsealed'
        WHEN sealed = sha256 THEN 'intact' ELSE 'altered' END AS status
"""


@dataclass(frozen=True)
class _Part:
    """A partition subfolder of a snapshot, or the snapshot's top-level files if ``name`` is empty."""

    snapshot: Folder
    name: str

    @classmethod
    def all_of(cls, snapshot: Folder) -> list["_Part"]:
        """List the partitions that contain files now or did when they were published."""
        paths = [
            *(snapshot / COMPLETE_MARKER).read_json(default={}),
            *snapshot.sizes("*.csv"),
            *snapshot.sizes("*/*.csv"),
        ]
        return [
            cls(snapshot, name)
            for name in sorted({path.rpartition("/")[0] for path in paths})
        ]

    @property
    def folder(self) -> Folder:
        return self.snapshot / self.name

    def seal(self) -> dict[str, str]:
        """Return the stored checksums by file name, or an empty dict if the partition has no checksum file."""
        entries = (
            line.partition("  ")
            for line in (self.folder / CHECKSUM_FILE).read_text().splitlines()
        )
        return {name: digest for digest, _, name in entries}

    def listing(self) -> Iterable[tuple]:
        """Yield each present or listed file's ``_FILE_SCHEMA`` columns, present/listed flags and stored checksum."""
        checksums = self.seal()
        present = self.folder.sizes("*.csv")
        folder = self.folder.qualified
        listed = (
            checksums.keys() | get_published_file_sizes(self.snapshot, self.name).keys()
        )
        part_key = (
            unquote(self.snapshot.parent.name),
            datetime.date.fromisoformat(self.snapshot.name),
            self.name,
        )
        for name in listed | present.keys():
            yield *part_key, name, f"{folder}/{name}", name in present, name in listed, checksums.get(
                name
            )


def seal_release(
    spark: SparkSession, output_dir: str, snapshot_date: datetime.date = FREEZE_DATE
) -> DataFrame:
    """Write SHA-256 checksums alongside the open and restricted files of a release.

    Existing checksums are never recomputed, since that would hide any changes to the files. A replaced snapshot or
    partition has no checksum file, so a rerun after an amendment or interruption reads only those without one. A
    missing, truncated or unexpected file fails the job before any checksum is written. Returns the partitions
    checksummed in this run, with their file counts in ``files``.
    """
    snapshots = Snapshots(spark, output_dir, snapshot_date)
    published = [
        (name, tier) for name, tier in snapshots.stored() if tier in PUBLISHED_TIERS
    ]
    if not published:
        raise FileNotFoundError(
            f"Nothing was published under {snapshot_date} in {output_dir}"
        )
    snapshots.journal.recover(
        *[snapshots.folder(name, tier) for name, tier in published]
    )

    pending_parts = {}
    for name, tier in published:
        files = snapshots.files(name, tier)
        if invalid_files := files.damage():
            raise CheckFailed(
                f"{files.folder.path} is not as it was written; see {invalid_files[0]}"
            )
        pending_parts |= {
            (name, tier, part.name): part.folder
            for part in _Part.all_of(files.folder)
            if not part.seal()
        }

    lines = defaultdict(list)
    folders = list(pending_parts.values())
    for path, digest in sorted(_compute_checksums(spark, folders).collect()):
        folder, _, name = path.rpartition("/")
        lines[folder].append(f"{digest}  {name}\n")
    snapshots.journal.add_files(
        {folder / CHECKSUM_FILE: "".join(lines[folder.qualified]) for folder in folders}
    )
    report_rows = [
        (*part_key, len(lines[folder.qualified]))
        for part_key, folder in pending_parts.items()
    ]
    return spark.createDataFrame(
        report_rows, "dataset string, tier string, part string, files long"
    )


def verify_release_files(spark: SparkSession, tier_dir: str) -> DataFrame:
    """Verify every file in a tier's folder, or a downloaded copy, against its stored checksum. Read-only.

    Returns each file of each dataset and date with its ``status``: intact, altered, missing, stray (never published)
    or unsealed (published, but has no checksum). Files in a partition that was not downloaded are reported as missing.
    """
    snapshots = [
        marker.parent
        for marker in Folder(spark, tier_dir).glob(f"*/????-??-??/{COMPLETE_MARKER}")
    ]
    if not snapshots:
        raise FileNotFoundError(f"{tier_dir} has no complete dataset")
    parts = [part for snapshot in snapshots for part in _Part.all_of(snapshot)]
    listing = [row for part in parts for row in part.listing()]
    files_df = spark.createDataFrame(
        listing, f"{_FILE_SCHEMA}, is_present boolean, is_listed boolean, sealed string"
    )
    joined_df = files_df.join(
        _compute_checksums(spark, [part.folder for part in parts if part.seal()]),
        "path",
        "left",
    )
    return materialize(
        joined_df.selectExpr(
            "dataset", "snapshot_date", "part", "file", _FILE_STATUS_SQL
        )
    )


def _compute_checksums(spark: SparkSession, folders: Sequence[Folder]) -> DataFrame:
    """Return the ``path`` and ``sha256`` of each CSV file in the folders.

    A task holds one file in memory at a time, and ``write_csv`` limits the size of each file.
    """
    if not folders:
        return spark.createDataFrame([], "path string, sha256 string")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return reader.load([folder.path for folder in folders]).select(
        "path", F.sha2("content", 256).alias("sha256")
    )
