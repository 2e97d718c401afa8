"""Tests for the checksums of published files, using ``hashlib`` as the reference."""

import hashlib
import shutil

import pytest

from tests.support import dying_at, collect_sorted_rows
from visitbook.operators.checks import CheckFailed
from visitbook.plans.release.seals import (
    CHECKSUM_FILE,
    seal_release,
    verify_release_files,
)
from visitbook.protocol import FREEZE_DATE
from visitbook.sources.snapshots import INTERNAL, OPEN, RESTRICTED, Snapshots


def write_snapshot(snapshots, name, tier, *paths, part=None):
    with snapshots.replacing(name, tier, part=part) as staged:
        for path in paths:
            (staged[tier] / path).write_text(f"score,note\n7,é {path}\n")


def get_file_statuses(spark, release_dir):
    return {
        (partition, file): status
        for _, _, partition, file, status in collect_sorted_rows(
            verify_release_files(spark, str(release_dir))
        )
    }


@pytest.fixture
def snapshots(spark, output):
    snapshots = Snapshots(spark, str(output), FREEZE_DATE)
    write_snapshot(
        snapshots,
        "odd name",
        OPEN,
        *[f"study=adult/{letter}.csv" for letter in "abcd"],
        "study=a%3Ab/e.csv",
    )
    write_snapshot(snapshots, "odd name", RESTRICTED, "f.csv")
    write_snapshot(snapshots, "report", INTERNAL, "g.csv")
    return snapshots


def test_writes_sha256sum_compatible_checksums_for_all_published_files(
    spark, output, snapshots
):
    file_counts = [
        row[1:] for row in collect_sorted_rows(seal_release(spark, str(output)))
    ]
    assert file_counts == [
        (OPEN, "study=a%3Ab", 1),
        (OPEN, "study=adult", 4),
        (RESTRICTED, "", 1),
    ]
    checksum_files = list(output.rglob(CHECKSUM_FILE))
    assert len(checksum_files) == 3
    for checksum_file in checksum_files:
        files = sorted(checksum_file.parent.glob("*.csv"))
        assert checksum_file.read_text() == "".join(
            f"{hashlib.sha256(f.read_bytes()).hexdigest()}  {f.name}\n" for f in files
        )
    assert snapshots.read("odd name", OPEN).count() == 5
    assert get_file_statuses(spark, output / RESTRICTED) == {("", "f.csv"): "intact"}


def test_verification_reports_altered_missing_and_unexpected_files(
    spark, output, tmp_path, snapshots
):
    seal_release(spark, str(output))
    download_dir = shutil.copytree(
        output / OPEN,
        tmp_path / "download",
        ignore=shutil.ignore_patterns(".*", "*%3Ab"),
    )
    # Simulate a corrupted download.
    partition_dir = next(download_dir.rglob("study=adult"))
    (partition_dir / "a.csv").write_bytes(
        (partition_dir / "a.csv").read_bytes().replace(b"7", b"8")
    )
    (partition_dir / "b.csv").write_bytes(b"")
    (partition_dir / "c.csv").rename(partition_dir / "z.csv")
    assert {
        file: status
        for (_, file), status in get_file_statuses(spark, download_dir).items()
    } == {
        "a.csv": "altered",
        "b.csv": "altered",
        "c.csv": "missing",
        "d.csv": "intact",
        "e.csv": "missing",
        "z.csv": "stray",
    }


def test_rerun_checksums_only_unfinished_or_replaced_partitions(
    spark, output, snapshots
):
    with dying_at(1, within=output):
        seal_release(spark, str(output))
    assert [seal_release(spark, str(output)).count() for _ in range(2)] == [2, 0]

    write_snapshot(snapshots, "odd name", OPEN, "h.csv", part="study=adult")
    assert get_file_statuses(spark, output / OPEN) == {
        ("study=a%3Ab", "e.csv"): "intact",
        ("study=adult", "h.csv"): "unsealed",
    }
    assert collect_sorted_rows(seal_release(spark, str(output))) == [
        ("odd name", OPEN, "study=adult", 1)
    ]
    assert set(get_file_statuses(spark, output / OPEN).values()) == {"intact"}


def test_rejects_corrupt_or_missing_release(spark, output, tmp_path, snapshots):
    (snapshots.folder("odd name", RESTRICTED) / "stray.csv").write_text("score,note\n")
    with pytest.raises(CheckFailed, match="stray.csv"):
        seal_release(spark, str(output))
    assert list(output.rglob(CHECKSUM_FILE)) == []
    for job in (seal_release, verify_release_files):
        with pytest.raises(FileNotFoundError):
            job(spark, str(tmp_path / "nothing"))
