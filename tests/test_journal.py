"""Crash recovery tests for each step of snapshot replacement."""

import shutil
from contextlib import contextmanager, suppress
from datetime import date
from itertools import count
from pathlib import Path

import pytest

from tests.support import dying_at, read_csv_rows, collect_sorted_rows
from visitbook.sources.folders import Folder
from visitbook.sources.snapshots import OPEN, PUBLISHED_TIERS, RESTRICTED, Snapshots

DATE = date(2022, 2, 4)


def write_row(folder, value):
    Path(folder.path).mkdir(parents=True, exist_ok=True)
    Path(folder.path, "part-00000.csv").write_text(f"value\n{value}\n")


def publish(snapshots, value, tiers=PUBLISHED_TIERS, part=None):
    """Overwrite snapshot ``a`` with a single row."""
    with snapshots.replacing("a", *tiers, part=part) as staging_folders:
        for folder in staging_folders.values():
            write_row(folder, value)


def values(folder):
    return sorted(row["value"] for row in read_csv_rows(folder))


def test_snapshot_is_fully_readable_after_interrupted_partition_swap(spark, output):
    snapshots = Snapshots(spark, str(output), DATE)
    with snapshots.replacing("a", OPEN) as staging_folders:
        for study in ("adult", "youth"):
            write_row(staging_folders[OPEN] / f"study={study}", "old")
    with dying_at(2):
        publish(snapshots, "new", [OPEN], part="study=adult")
    assert values(output / OPEN) == ["old"]
    assert collect_sorted_rows(snapshots.read("a", OPEN)) == [
        ("new", "adult"),
        ("old", "youth"),
    ]
    assert values(snapshots.republish(date(2023, 1, 1)).folder("a", OPEN).path) == [
        "new",
        "old",
    ]


class SimulatedCrash(BaseException):
    pass


@contextmanager
def object_store(steps, copies_first):
    """Simulate non-atomic folder moves with per-file copies and deletes, crashing after ``steps`` operations."""
    step_counter = count()

    def list_file_and_checksum(path):
        return [
            file_path
            for file_path in (path, path.with_name(f".{path.name}.crc"))
            if file_path.exists()
        ]

    def move_to(folder, target):
        source = Path(folder.path)
        destination = Path(target.path)
        assert not destination.exists()
        files = [
            path for path in [source, *sorted(source.rglob("[!.]*"))] if path.is_file()
        ]
        operations = [
            (is_deletion, path) for path in files for is_deletion in (False, True)
        ]
        for is_deletion, path in sorted(operations) if copies_first else operations:
            if next(step_counter) >= steps:
                raise SimulatedCrash
            target_dir = (destination / path.relative_to(source)).parent
            target_dir.mkdir(parents=True, exist_ok=True)
            for file_path in list_file_and_checksum(path):
                (
                    file_path.unlink()
                    if is_deletion
                    else shutil.copy(file_path, target_dir)
                )
        shutil.rmtree(source, ignore_errors=True)

    with pytest.MonkeyPatch.context() as patch, suppress(SimulatedCrash):
        patch.setattr(Folder, "move_to", move_to)
        yield


def publish_parts(snapshots, value):
    """Overwrite snapshot ``a`` with two partitions, one of which uses the same file name in every version."""
    with snapshots.replacing("a", *PUBLISHED_TIERS) as staging_folders:
        for folder in staging_folders.values():
            (folder / "study=adult" / "part-0.csv").write_text(f"value\n{value}\n")
            (folder / "study=youth" / f"part-{value}.csv").write_text(
                f"value\n{value}\n"
            )


@pytest.mark.parametrize("copies_first", [False, True])
@pytest.mark.parametrize("steps", [*range(17), 21, 29])
def test_interrupted_move_does_not_lose_files_or_mix_versions(
    spark, output, steps, copies_first
):
    snapshots = Snapshots(spark, str(output), DATE)
    publish_parts(snapshots, "old")
    with object_store(steps, copies_first):
        publish_parts(snapshots, "new")
    with object_store(steps % 4, copies_first):
        snapshots.journal.recover(snapshots.root)

    for tier in PUBLISHED_TIERS:
        files = snapshots.files("a", tier)
        assert (values(files.folder.path), files.damage(), files.edition()) == (
            ["new", "new"],
            [],
            2,
        )
    snapshots.journal.recover(snapshots.root)
    assert values(output / OPEN) == values(output / RESTRICTED) == ["new", "new"]
    for files in snapshots.edition("a", 1).values():
        assert (values(files.folder.path), files.damage()) == (["old", "old"], [])
