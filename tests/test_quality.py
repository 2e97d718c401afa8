"""Data quality tests for raw tables with manually computed expected results. All subjects are synthetic."""

from datetime import datetime

from tests.people import answer
from tests.support import assert_rows_equal, get_formatted_plan, read_csv_rows
from visitbook.plans.instruments.battery import item_score_reconciliation
from visitbook.plans.instruments.records import duplicate_report
from visitbook.plans.inventory.links import family_clusters
from visitbook.plans.quality.exports import export_validation


def test_export_validation_supports_any_dataset(spark, study, output):
    fields = {
        "dob": ("date", None),
        "site": ("radio", "1, One, two | 2"),
        "gender": ("radio", None),
    }
    for name, (field_type, choices) in {
        **fields,
        "misscat": ("checkbox", None),
    }.items():
        study.add(
            "data_dictionary",
            dataset="teen",
            field_name=name,
            form_name="f",
            field_type=field_type,
            choices=choices,
        )
    base_row = {"source_db": "teen", "event_name": "V"}
    study.add(
        "youth_export", **base_row, record_id=1, dob=" ", site=" 2 ", misscat___3="1 "
    )
    study.add(
        "youth_export",
        **base_row,
        record_id=2,
        dob="2001-02-30",
        site="One",
        gender="1",
        misscat___3="2",
    )
    study.add(
        "youth_export", source_db="child", event_name="V", record_id=1, dob="never"
    )
    failures_df = export_validation(spark, study.write(), str(output), dataset="teen")
    expected = [
        (2, "dob", "2001-02-30"),
        (2, "site", "One"),
        (2, "gender", "1"),
        (2, "misscat___3", "2"),
    ]
    assert_rows_equal(failures_df.select("record_id", "column_name", "value"), expected)
    assert len(read_csv_rows(output / "internal" / "teen_quarantine")) == 4
    undocumented_columns = {
        row["column_name"]
        for row in read_csv_rows(output / "internal" / "teen_undescribed")
    }
    assert (
        "height" in undocumented_columns and "misscat___5" not in undocumented_columns
    )


def test_distinguishes_exact_duplicates_from_conflicts_without_subject_id(spark, study):
    for row_no, subject, age in (
        (7, " ", "1"),
        (3, " ", "1"),
        (5, None, "1"),
        (1, "SYA1", "2"),
    ):
        study.add(
            "test_records", row_no=row_no, source="q", subject_id=subject, age=age
        )
    study.add("test_records", row_no=2, source="q", subject_id="SYA1", unusable="1.0")
    report_df = duplicate_report(spark, study.write()).select(
        "row_no", "copies", "copy_no", "same_as_first"
    )
    assert_rows_equal(report_df, [(3, 3, 1, True), (5, 3, 2, False), (7, 3, 3, True)])


def test_duplicate_session_upload_still_reconciles_with_score(spark, study):
    for day in (1, 2):
        upload = {
            "study": "adult",
            "site": "1",
            "inst": "Recall",
            "uploaded_at": datetime(2021, 1, day),
        }
        for pin, raw_score in (("SYA1_V1", 2.0), ("SYA2_V1", 3.0)):
            study.add(
                "battery_scores", **upload, pin=pin, item_count=2, raw_score=raw_score
            )
            for item_id in "ab":
                study.add(
                    "battery_items",
                    **upload,
                    pin=pin.lower(),
                    item_id=item_id,
                    score=1.0,
                )
    expected = ("SYA2_V1", "Recall", "score_differs", 2, 2, 3.0, 2.0)
    assert_rows_equal(item_score_reconciliation(spark, study.write()), [expected])


def test_families_link_through_non_subjects_but_not_id_collisions_or_unused_guids(
    spark, study
):
    baseline = {"event_name": "visit_1_arm_1"}
    for record_id, guid in ((1, "G1"), (2, "G2"), (3, "shared"), (4, "shared")):
        study.add(
            "adult_export",
            **baseline,
            record_id=record_id,
            subject_id=f"SYA{record_id}",
            pseudo_guid=guid,
        )
    study.add(
        "youth_export", **baseline, source_db="child", record_id=1, subject_id="SYD1"
    )
    study.add(
        "youth_export",
        **baseline,
        source_db="parent",
        record_id=1,
        child_id="SYD1",
        parent_id="SYD9",
    )
    study.add("crosswalks", kind="alias", left_id="SYD9", right_id="SYA1")
    for guid, family_id in (
        ("G1", "F1"),
        ("G1", "F2"),
        ("G2", "SYA1"),
        ("unused", "F1"),
        ("unused", "SYA1"),
    ):
        study.add("crosswalks", kind="family", left_id=guid, right_id=family_id)
    singletons = [
        ("SYA2", "SYA2", 1, 1),
        ("SYA3", "SYA3", 1, 0),
        ("SYA4", "SYA4", 1, 0),
    ]
    assert_rows_equal(
        family_clusters(spark, study.write()),
        [("SYA1", "SYA1", 2, 2), ("SYD1", "SYA1", 2, 2), *singletons],
    )


def test_item_reconciliation_partitions_by_run_with_bounded_task_size(
    spark, study, monkeypatch
):
    monkeypatch.setattr("visitbook.plans.instruments.battery.ROWS_PER_TASK", 1)
    for pin, ended_at in [
        ("SYA0000001_V1", "morning"),
        (" sya0000001_v1", None),
        (" ", None),
    ]:
        for item_id in "aabc":
            answer(study, pin, item_id, inst_ended=ended_at, score=0.5)
    mismatches_df = item_score_reconciliation(spark, study.write())
    shuffles = [
        line
        for line in get_formatted_plan(mismatches_df).splitlines()
        if "hashpartitioning" in line
    ]
    assert not [line for line in shuffles if "item_id" in line]
    assert sum("inst_ended" in line and ", 13)" in line for line in shuffles) == 1
    assert_rows_equal(
        mismatches_df,
        [("SYA0000001_V1", "Shape Match v2", "no_score", None, 6, None, 3.0)],
    )
