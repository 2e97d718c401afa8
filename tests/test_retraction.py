"""Tests for retracting rows from published releases. All participants and answers are synthetic."""

from datetime import date

import pytest

from tests.people import adult
from tests.support import (
    assert_rows_equal,
    dying_at,
    read_csv_rows,
    collect_sorted_rows,
)
from visitbook.operators import joins
from visitbook.operators.checks import CheckFailed
from visitbook.plans.release import retraction
from visitbook.plans.release.retraction import retract_published_rows
from visitbook.sources.files import write_csv
from visitbook.sources.snapshots import OPEN, PUBLISHED_TIERS, RESTRICTED, Snapshots
from visitbook.sources.withheld import WithheldColumns

EARLY = date(2019, 6, 28)
LATE = date(2021, 11, 19)
NOTE = ' says "no",\r\nthen yes '
RETAINED_VISITS = [
    ("SYA1", "V1"),
    ("SYA1", None),
    (" sya3", "V1"),
    ("SYA9", "V2"),
    (None, "V2"),
]
RETRACTED_VISITS = [
    ("SYA1", "V2"),
    ("SYA1", "V2"),
    ("\tsya1 ", "V2"),
    ("SYA2", "V1"),
    ("sya2", None),
]


@pytest.fixture
def tables(study):
    """Write tables with a withdrawn visit, an excluded subject, and a subject with both flagged and valid records."""
    for record, subject in enumerate(["SYA1", "SYA2_withdrawn", "SYA3_CC", "SYA3"]):
        adult(study, record, subject)
    study.add("corrections", kind="withdraw", subject="SYA1", event="V2")
    study.add("corrections", kind="withdraw", subject="SYA1", event=None)
    return study.write()


def publish(snapshots, name, visits, withheld=("note",)):
    schema = "note string, subject string, event string"
    df = snapshots.spark.createDataFrame(
        [(NOTE, *visit) for visit in visits], schema
    ).coalesce(1)
    with snapshots.replacing(
        name, *PUBLISHED_TIERS, withheld=WithheldColumns({"": withheld})
    ) as staged:
        write_csv(df, staged[RESTRICTED].path)
        write_csv(df.drop(*withheld), staged[OPEN].path)


def test_retraction_removes_only_retracted_rows_and_is_idempotent(
    spark, tables, output
):
    early = Snapshots(spark, str(output), EARLY)
    late = Snapshots(spark, str(output), LATE)
    publish(early, "tests", RETAINED_VISITS + RETRACTED_VISITS)
    publish(late, "tests", RETAINED_VISITS)
    publish(late, "emptied", RETRACTED_VISITS)
    late.write(spark.range(3).toDF("field_name"), "data_dictionaries", OPEN)
    late.write(early.read("tests", OPEN), "for curators")
    unaffected_paths = sorted(output.glob(f"*/[dft]*/{LATE}/*"))

    report_df = retract_published_rows(spark, tables, str(output))
    assert_rows_equal(
        early.read("tests", RESTRICTED), [(NOTE, *visit) for visit in RETAINED_VISITS]
    )
    assert_rows_equal(early.read("tests", OPEN), RETAINED_VISITS)
    assert late.read("emptied", RESTRICTED).columns == ["note", "subject", "event"]
    assert (
        early.withheld("tests").of("") == {"note"}
        and sorted(output.glob(f"*/[dft]*/{LATE}/*")) == unaffected_paths
    )
    counts = [(EARLY, "tests", 5, 5), (LATE, "tests", 0, 5), (LATE, "emptied", 5, 0)]
    expected = [
        (snapshot_date, name, tier, removed, removed, remaining)
        for snapshot_date, name, removed, remaining in counts
        for tier in PUBLISHED_TIERS
    ]
    assert_rows_equal(
        report_df.drop("replaced_files"),
        [*expected, (LATE, "data_dictionaries", OPEN, 0, 0, 3)],
    )
    for row in report_df.collect():
        replaced_row_count = row.replaced_files and len(
            read_csv_rows(row.replaced_files)
        )
        assert replaced_row_count == (
            row.rows_removed + row.rows_left if row.rows_removed else None
        )

    published_paths = sorted(output.glob("[or]*/**/*"))
    rerun_df = retract_published_rows(spark, tables, str(output))
    assert sorted(output.glob("[or]*/**/*")) == published_paths and {
        row.rows_removed for row in rerun_df.collect()
    } == {0}
    assert collect_sorted_rows(rerun_df.drop("rows_removed")) == collect_sorted_rows(
        report_df.drop("rows_removed")
    )


def test_retraction_preserves_partition_schemas_and_handles_skewed_keys(
    spark, tables, output, no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 50)
    snapshots = Snapshots(spark, str(output), EARLY)
    retained_visits = RETAINED_VISITS + RETAINED_VISITS[:1] * 400
    with snapshots.replacing("q_tests", OPEN) as staged:
        for study, visits in {
            "adult": retained_visits + RETRACTED_VISITS * 100,
            "youth": RETRACTED_VISITS,
        }.items():
            df = spark.createDataFrame(
                visits, "subject string, event string"
            ).selectExpr("*", f"'7' AS `{study}.q`")
            write_csv(df, (staged[OPEN] / f"study={study}").path)
    retract_published_rows(spark, tables, str(output))
    assert_rows_equal(
        snapshots.read("q_tests", OPEN),
        [(*visit, "7", "adult", None) for visit in retained_visits],
    )
    assert snapshots.files("q_tests", OPEN).headers()["study=youth"] == (
        "subject",
        "event",
        "youth.q",
        "study",
    )


@pytest.mark.parametrize("step", [2, 4, 7])
def test_retraction_is_atomic_per_snapshot_and_resumes_after_crash(
    spark, tables, output, step
):
    stores = [
        Snapshots(spark, str(output), snapshot_date) for snapshot_date in (EARLY, LATE)
    ]
    for snapshots in stores:
        publish(snapshots, "tests", RETAINED_VISITS + RETRACTED_VISITS)
    with dying_at(step, within=output):
        retract_published_rows(spark, tables, str(output))
    for snapshots in stores:
        assert [snapshots.read("tests", tier).count() for tier in PUBLISHED_TIERS] in (
            [5, 5],
            [10, 10],
        )

    report_df = retract_published_rows(spark, tables, str(output))
    assert_rows_equal(
        report_df.select("rows_removed_in_all", "rows_left"), [(5, 5)] * 4
    )
    for tier in PUBLISHED_TIERS:
        assert [
            (row["subject"] or None, row["event"] or None)
            for row in read_csv_rows(output / tier)
        ] == RETAINED_VISITS * 2


def test_validation_fails_if_retracted_row_remains(spark, tables, output, monkeypatch):
    publish(Snapshots(spark, str(output), EARLY), "tests", RETRACTED_VISITS)
    monkeypatch.setattr(retraction, "join_lookup", lambda df, *_: df.limit(1))
    with pytest.raises(CheckFailed, match="open/tests/2019-06-28 still holds"):
        retract_published_rows(spark, tables, str(output))


def test_tier_without_subject_column_raises_after_other_tiers_are_processed(
    spark, tables, output
):
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        retract_published_rows(spark, tables, str(output))
    snapshots = Snapshots(spark, str(output), EARLY)
    publish(snapshots, "nameless", RETRACTED_VISITS, withheld=["subject"])
    publish(snapshots, "tests", RETRACTED_VISITS)
    with pytest.raises(CheckFailed, match="name no visit: open/nameless/2019-06-28"):
        retract_published_rows(spark, tables, str(output))
    assert read_csv_rows(output / OPEN / "tests") == []
