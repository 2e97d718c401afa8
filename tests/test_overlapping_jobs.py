"""Tests for publishing a dataset while a concurrent job modifies or replaces it."""

from dataclasses import replace

import pytest

from tests.support import read_csv_rows
from visitbook.operators.checks import CheckFailed
from visitbook.plans.release.publish import ALL_PARTS, Dataset, PartLayout, publish
from visitbook.plans.release.retraction import retract_published_rows
from visitbook.protocol import FREEZE_DATE, LAST_RELEASE_DATE
from visitbook.sources.snapshots import OPEN, PUBLISHED_TIERS, RESTRICTED, Snapshots


@pytest.fixture
def dataset(spark):
    # Synthetic test data.
    rows = [("adult", "SYA1", "V1", "first"), ("adult", "SYA2", "V1", "first")]
    df = spark.createDataFrame(
        rows, "study string, subject string, event string, cut string"
    ).coalesce(1)
    return Dataset("tests", df, {ALL_PARTS: PartLayout(withheld=[])}, tiers=(OPEN,))


def publish_with_concurrent_job(dataset, snapshots, concurrent_job):
    """Publish the dataset, running ``concurrent_job`` right after the withholding rules and retractions are read."""
    original_bound_by = Dataset.bound_by
    with pytest.MonkeyPatch.context() as patch:

        def bind_then_run_concurrent_job(*args):
            result = original_bound_by(*args)
            patch.undo()
            concurrent_job()
            return result

        patch.setattr(Dataset, "bound_by", bind_then_run_concurrent_job)
        publish(dataset, snapshots)


@pytest.mark.parametrize(
    "date", [LAST_RELEASE_DATE, FREEZE_DATE], ids=["same date", "new date"]
)
def test_publish_does_not_restore_concurrently_retracted_rows(
    spark, study, output, dataset, date
):
    study.add("corrections", kind="withdraw", subject="SYA2", event="V1")
    publish(dataset, Snapshots(spark, str(output), LAST_RELEASE_DATE))
    snapshots = Snapshots(spark, str(output), date)
    with pytest.raises(CheckFailed, match="another job"):
        publish_with_concurrent_job(
            dataset,
            snapshots,
            lambda: retract_published_rows(spark, study.write(), str(output)),
        )
    assert [row["subject"] for row in read_csv_rows(output / OPEN)] == ["SYA1"]
    assert read_csv_rows(output / "work" / "staging") == []

    publish(dataset, snapshots)
    assert [
        row["subject"] for row in read_csv_rows(snapshots.folder("tests", OPEN).path)
    ] == ["SYA1"]


def test_open_tier_publish_fails_when_restricted_tier_is_added_concurrently(
    spark, output, dataset
):
    snapshots = Snapshots(spark, str(output), FREEZE_DATE)
    two_tier_dataset = replace(
        dataset, rows=dataset.rows.replace("first", "second"), tiers=PUBLISHED_TIERS
    )
    with pytest.raises(CheckFailed, match="another job"):
        publish_with_concurrent_job(
            dataset, snapshots, lambda: publish(two_tier_dataset, snapshots)
        )
    assert {
        row["cut"]
        for tier in (OPEN, RESTRICTED)
        for row in read_csv_rows(output / tier)
    } == {"second"}


def test_concurrent_writes_to_other_datasets_dates_and_reports_do_not_conflict(
    spark, output, dataset
):
    snapshots = Snapshots(spark, str(output), FREEZE_DATE)

    def run_unrelated_jobs():
        publish(replace(dataset, name="others"), snapshots)
        publish(dataset, snapshots.on(LAST_RELEASE_DATE))
        snapshots.write(dataset.rows, "tests")

    publish_with_concurrent_job(dataset, snapshots, run_unrelated_jobs)
    assert snapshots.basis("tests").editions == {OPEN: 1}
