"""Tests for the edition history and rollback of a published dataset. All participants and responses are synthetic."""

import random
import shutil
from collections import Counter
from datetime import date
from itertools import pairwise

import pytest

from tests.people import adult
from tests.support import (
    assert_rows_equal,
    dying_at,
    read_csv_rows,
    collect_sorted_rows,
)
from visitbook.operators.checks import CheckFailed
from visitbook.plans.release.editions import release_history, restore_edition
from visitbook.plans.release.late_withholding import withhold_published_fields
from visitbook.plans.release.retraction import retract_published_rows
from visitbook.protocol import FREEZE_DATE
from visitbook.sources.files import write_csv
from visitbook.sources.snapshots import OPEN, PUBLISHED_TIERS, RESTRICTED, Snapshots
from visitbook.sources.withheld import WithheldColumns

ROW_SCHEMA = "subject string, event string, note string, study string"
VALID_ROWS = [
    ("SYA1", "V1", ' a "b",\r\nc ', "adult"),
    *[(" sya1", "V2", "d", "adult")] * 2,
    ("SYD1", None, None, "youth"),
]
FAULTY_ROWS = VALID_ROWS[:2]


@pytest.fixture
def snapshots(spark, output):
    return Snapshots(spark, str(output), FREEZE_DATE)


@pytest.fixture
def withdrawal(study):
    adult(study, 1, "SYA1")
    study.add("corrections", kind="withdraw", subject="SYA1", event="V2")
    return study.write()


def publish(snapshots, rows, tiers=PUBLISHED_TIERS, withheld=()):
    df = snapshots.spark.createDataFrame(rows, ROW_SCHEMA)
    with snapshots.replacing(
        "tests", *tiers, withheld=WithheldColumns({"*": withheld})
    ) as staged:
        for tier, folder in staged.items():
            write_csv(
                df.drop(*withheld) if tier == OPEN else df, folder.path, ["study"]
            )


def test_history_reports_total_added_and_removed_rows_per_edition(
    spark, snapshots, output
):
    rng = random.Random(0)
    values = [None, "x", "null", '","']
    editions = [
        [(*rng.choices(values, k=3), rng.choice("ab")) for _ in range(size)]
        for size in (90, 300, 40)
    ]
    for rows in editions:
        publish(snapshots, rows, [OPEN])
    expected = [
        (edition, edition == 3, new.total(), (new - old).total(), (old - new).total())
        for edition, (old, new) in enumerate(pairwise(map(Counter, [[], *editions])), 1)
    ]
    history_df = release_history(spark, str(output))
    assert_rows_equal(
        history_df.select(
            "edition", "is_current", "row_count", "rows_added", "rows_removed"
        ),
        expected,
    )
    assert len(read_csv_rows(output / "internal" / "release_history")) == 3


def test_dropped_column_is_not_a_row_change_and_empty_edition_is_allowed(
    spark, snapshots, output
):
    with pytest.raises(FileNotFoundError, match="Nothing whole"):
        release_history(spark, str(output))
    publish(snapshots, VALID_ROWS)
    publish(snapshots, VALID_ROWS, [OPEN], withheld=["note"])
    publish(snapshots, [], [RESTRICTED])
    assert_rows_equal(
        release_history(spark, str(output)).drop("dataset"),
        [
            (OPEN, 1, False, 4, 4, 0, "event,note,study,subject", None),
            (OPEN, 2, True, 4, 0, 0, None, "note"),
            (RESTRICTED, 1, False, 4, 4, 0, "event,note,study,subject", None),
            (RESTRICTED, 3, True, 0, 0, 4, None, "event,note,study,subject"),
        ],
    )
    assert_rows_equal(
        restore_edition(spark, str(output), "tests", 2),
        [("tests", tier, 2, 4, 0) for tier in PUBLISHED_TIERS],
    )
    assert_rows_equal(snapshots.read("tests", RESTRICTED), VALID_ROWS)


def test_restore_rolls_back_faulty_release_but_keeps_amendments(
    spark, snapshots, output, withdrawal, tmp_path, no_broadcast
):
    publish(snapshots, VALID_ROWS, [OPEN])
    publish(snapshots, FAULTY_ROWS, [OPEN])
    retract_published_rows(spark, withdrawal, str(output))
    (tmp_path / "fields.csv").write_text("dataset,field_name\ntests,note\n")
    withhold_published_fields(spark, str(output), str(tmp_path / "fields.csv"))
    assert [
        snapshots.files("tests", tier).rows_retracted() for tier in PUBLISHED_TIERS
    ] == [1, 1]

    assert_rows_equal(
        restore_edition(spark, str(output), "tests", 1),
        [("tests", tier, 1, 5, 2) for tier in PUBLISHED_TIERS],
    )
    assert_rows_equal(
        snapshots.read("tests", RESTRICTED), [VALID_ROWS[0], VALID_ROWS[3]]
    )
    assert_rows_equal(
        snapshots.read("tests", OPEN),
        [("SYA1", "V1", "adult"), ("SYD1", None, "youth")],
    )
    assert (
        snapshots.withheld("tests").of("") == {"note"}
        and snapshots.files("tests", OPEN).rows_retracted() == 2
    )


@pytest.mark.parametrize("tiers", [PUBLISHED_TIERS, [OPEN]])
def test_restore_rejects_edition_with_withheld_subject_column(
    spark, snapshots, output, withdrawal, tiers
):
    publish(snapshots, VALID_ROWS, tiers, withheld=["subject"])
    publish(snapshots, VALID_ROWS[:1], tiers, withheld=["subject"])
    retract_published_rows(spark, withdrawal, str(output))
    with pytest.raises(CheckFailed, match="name no visit"):
        restore_edition(spark, str(output), "tests", 1)
    assert [len(read_csv_rows(output / tier)) for tier in tiers] == [1] * len(tiers)


@pytest.mark.parametrize("step", [0, 2, 3])
def test_interrupted_restore_is_atomic_across_tiers(spark, snapshots, output, step):
    publish(snapshots, VALID_ROWS)
    publish(snapshots, FAULTY_ROWS)
    with dying_at(step, within=output):
        restore_edition(spark, str(output), "tests", 1)
    for tier in PUBLISHED_TIERS:
        assert_rows_equal(
            snapshots.read("tests", tier), VALID_ROWS if step else FAULTY_ROWS
        )
    restore_edition(spark, str(output), "tests", 2)
    assert [len(read_csv_rows(output / tier)) for tier in PUBLISHED_TIERS] == [
        len(FAULTY_ROWS)
    ] * 2


def test_edition_with_expired_files_is_not_listed_or_restored(spark, snapshots, output):
    for rows in (VALID_ROWS, VALID_ROWS, FAULTY_ROWS):
        publish(snapshots, rows)
    shutil.rmtree(snapshots.edition("tests", 1)[RESTRICTED].folder.path)
    shutil.rmtree((snapshots.edition("tests", 2)[OPEN].folder / "study=youth").path)
    published_paths = sorted(output.glob("[or]*/**/*"))
    for edition, expected_error in {
        1: FileNotFoundError,
        2: CheckFailed,
        4: FileNotFoundError,
    }.items():
        with pytest.raises(expected_error):
            restore_edition(spark, str(output), "tests", edition)
    with pytest.raises(CheckFailed, match="dictionaries again"):
        restore_edition(spark, str(output), "data_dictionaries", 1)
    assert sorted(output.glob("[or]*/**/*")) == published_paths
    listed_editions = collect_sorted_rows(
        release_history(spark, str(output)).select("tier", "edition")
    )
    assert listed_editions == [(OPEN, 1), (OPEN, 3), (RESTRICTED, 2), (RESTRICTED, 3)]


def test_republish_rejects_corrupt_snapshot(spark, snapshots, output):
    publish(snapshots, VALID_ROWS, [OPEN])
    snapshots.rewrite_part(
        spark.createDataFrame(FAULTY_ROWS, ROW_SCHEMA), "tests", "study", "adult", OPEN
    )
    assert snapshots.files("tests", OPEN).damage() == []
    truncated_file, missing_file = (
        next(output.glob(f"open/tests/*/study={study}/*.csv"))
        for study in ("adult", "youth")
    )
    truncated_file.write_bytes(truncated_file.read_bytes()[:-3])
    missing_file.rename(missing_file.with_name("stray.csv"))
    corrupt_paths = [
        f"study=adult/{truncated_file.name}",
        f"study=youth/{missing_file.name}",
        "study=youth/stray.csv",
    ]
    assert snapshots.files("tests", OPEN).damage() == corrupt_paths
    with pytest.raises(CheckFailed, match="not as it was written"):
        snapshots.republish(date(2023, 1, 1))
    assert snapshots.on(date(2023, 1, 1)).stored() == []
