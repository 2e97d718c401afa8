"""Check that columns withheld for a snapshot date cannot be written to that date's open tier."""

from datetime import date

import pytest

from tests.people import adult, describe, score
from tests.support import read_csv_rows
from visitbook.operators.checks import CheckFailed
from visitbook.protocol import FREEZE_DATE
from visitbook.sources.snapshots import OPEN, Snapshots
from visitbook.sources.tables import RELEASED_DATASETS
from visitbook.sources.withheld import WithheldColumns

LATER_DATE = date(2023, 1, 1)


@pytest.fixture
def tested(study):
    """Return a study with two adults, each with a cognitive test, a score and an answer."""
    for record in (1, 2):
        adult(study, record, f"SYA{record}")
        study.add(
            "test_records",
            source="cognitive",
            subject_id=f"SYA{record}",
            visit="V1",
            examiner="E",
        )
        study.add(
            "battery_items", pin=f"SYA{record}_V1", study="adult", response="typed"
        )
        score(study, f"SYA{record}_V1", "2018-05-06 10:00")
    for dataset in RELEASED_DATASETS:
        describe(study, dataset, "site")
    return study


def cells(output, tier, dataset, column, snapshot_date=FREEZE_DATE):
    return [
        row.get(column)
        for row in read_csv_rows(output / tier / dataset / str(snapshot_date))
    ]


def test_all_snapshot_write_methods_reject_withheld_columns(spark, output):
    snapshots = Snapshots(spark, str(output), FREEZE_DATE)
    df = spark.createDataFrame(
        [("adult", "SYA1", "E")], ["study", "subject", "examiner"]
    ).coalesce(1)
    with snapshots.replacing(
        "tests", OPEN, withheld=WithheldColumns({"study=adult": ["examiner"]})
    ):
        pass
    snapshots.write(df.drop("examiner"), "tests", OPEN, "study")
    republished = snapshots.republish(LATER_DATE)
    without_withheld_list = snapshots.on(date(2020, 1, 1))
    without_withheld_list.write(df, "tests", OPEN)

    for write in (
        lambda: snapshots.write(df, "tests", OPEN, "study"),
        lambda: snapshots.write(df, "tests", OPEN),
        lambda: snapshots.write(df, "tests", OPEN, "examiner"),
        lambda: snapshots.rewrite_part(df, "tests", "study", "adult", OPEN),
        lambda: republished.write(df, "tests", OPEN, "study"),
        lambda: without_withheld_list.republish(FREEZE_DATE),
    ):
        with pytest.raises(CheckFailed, match="withheld columns .'examiner'"):
            write()
    assert (
        cells(output, OPEN, "tests", "examiner")
        == cells(output, OPEN, "tests", "examiner", LATER_DATE)
        == [None]
    )
