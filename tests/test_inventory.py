"""Inventory tests with manually computed expected results. All subjects are synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.people import REMOTE, V1, V2, adult, child, parent, score
from tests.support import (
    SmallStudy,
    assert_matches_sql,
    assert_rows_equal,
    read_csv_rows,
    collect_sorted_rows,
    run_sql,
)
from visitbook.operators.checks import CheckFailed
from visitbook.plans.inventory.build import (
    adult_inventory_build,
    inventory_changes,
    youth_inventory_build,
)
from visitbook.plans.inventory.coverage import adult_coverage
from visitbook.plans.inventory.events import event_timing
from visitbook.plans.inventory.refresh import (
    BatteryStatusStore,
    refresh_battery_statuses,
)
from visitbook.plans.inventory.roster import subject_roster
from visitbook.plans.reports.exclusions import exclusion_review, release_breakdown
from visitbook.plans.reports.explanations import correction_effects, status_reasons
from visitbook.plans.reports.missingness import youth_missingness_report
from visitbook.sources.folders import Folder
from visitbook.sources.tables import SCHEMAS, StudyTables
from visitbook.sql_checks import PACKAGE_FOLDER, SqlChecks


def test_rules_and_corrections_apply_in_order(spark, study):
    for record_id in (1, 2, 3):
        adult(study, record_id, f"SYA{record_id}", misscat___7="1")
    summary = {
        "covid_remote_summary_complete": "2",
        "covid_summary_rt_test": "2",
        "covid_summary_rt_pt___3": "1",
    }
    study.add(
        "adult_export", record_id=1, event_name=REMOTE, visit9="12", misscat___7="1"
    )
    study.add("adult_export", record_id=2, event_name="follow_up_1_arm_1", visit3="3")
    study.add("adult_export", record_id=3, event_name=REMOTE, visit9="9", **summary)
    for subject, visit in (("SYA2", "V1"), ("SYA2", "F1"), ("SYA3", "CR")):
        study.add("test_records", source="cognitive", subject_id=subject, visit=visit)
    target = {"kind": "status", "subject": "SYA3", "instrument": "cognitive"}
    for event, old, new in (
        ("CR", None, "NO"),
        ("V1", "NE PM", "NE X"),
        ("V1", "NE PM", "YES"),
        ("V1", None, None),
    ):
        study.add("corrections", **target, event=event, expected=old, new_value=new)
    reasons_df = status_reasons(spark, study.write()).filter("instrument = 'cognitive'")
    assert_rows_equal(
        reasons_df.select("subject", "sub_event", "status", "reason"),
        [
            ("SYA1", "1.V1", "NE PM", "declared missing"),
            ("SYA1", "9.Covid Remote", "SEE V2", "combined with V2"),
            ("SYA2", "1.V1", "YES BUT", "declared missing"),
            ("SYA2", "2.F1", "NE", "not at this event"),
            ("SYA3", "1.V1", "NE X", "correction"),
            ("SYA3", "9.Covid Remote", "SEE V1", "given at V1"),
        ],
    )


def test_status_reasons_match_inventory_statuses(spark, messy):
    checks, expected = SqlChecks(PACKAGE_FOLDER), {}
    for name in ("adult_coverage", "youth_coverage", "youth_interview_coverage"):
        expected |= {
            (row[0], row[1], row[-2]): row[-1]
            for row in run_sql(checks.statement(name), messy)[1]
        }
    actual = collect_sorted_rows(status_reasons(spark, messy))
    assert (
        len(actual) == len(expected)
        and {row[1:4]: row[4] for row in actual} == expected
    )
    assert {status for *_, status, reason in actual if reason is None} == {"YES", "NO"}


def test_corrections_are_evaluated_against_rule_based_statuses(spark, study):
    adult(study, 1, "SYA1")
    child(study, 1, "SYD1")
    score(study, "SYA1_V1")
    cases = [
        ("SYA1", "battery", None, "NE PM", "YES", "hides_data"),
        ("SYA1", "cognitive", "NO", "YES", "NO", "claims_data"),
        ("SYA1", "q", None, "SEE_V2", "NO", "unknown_status"),
        ("SYD1", "q", "NO", "NE TICKET", "NO", "ok"),
        ("SYD1", "task", "NO", "NE TICKET", "NE AGE", "no_effect"),
    ]
    for subject, instrument, old, new, *_ in cases:
        target = {"subject": subject, "event": "V1", "instrument": instrument}
        study.add("corrections", kind="status", **target, expected=old, new_value=new)
    effects_df = correction_effects(spark, study.write()).select(
        "subject", "instrument", "by_rules", "verdict"
    )
    assert_rows_equal(effects_df, [case[:2] + case[4:] for case in cases])


def test_correction_effects_match_diff_against_uncorrected_statuses(spark, messy):
    def query_statuses(kind):
        statements = (
            SqlChecks(PACKAGE_FOLDER).statement(name)
            for name in ("adult_coverage", "youth_coverage")
        )
        results = (
            run_sql(sql.replace("kind = 'status'", f"kind = '{kind}'"), messy)[1]
            for sql in statements
        )
        return {(row[0], row[1], row[-2]): row[-1] for rows in results for row in rows}

    corrected = query_statuses("status")
    uncorrected = query_statuses("none of them")
    effects_df = (
        correction_effects(spark, messy)
        .filter("verdict != 'no_effect'")
        .drop("study", "verdict")
    )
    assert_rows_equal(
        effects_df,
        [
            (*key, old, corrected[key])
            for key, old in uncorrected.items()
            if old != corrected[key]
        ],
    )


@pytest.mark.parametrize("shift_whole_subject, at_v1", [(False, 1260), (True, 1197)])
def test_ages_above_archive_limit_are_reduced(spark, study, shift_whole_subject, at_v1):
    adult(study, 1, "SYA1", dob="1913-05-06")
    study.add(
        "adult_export", record_id=1, event_name=V2, visit2="2", v2_date="2018-06-06"
    )
    timing_df = event_timing(spark, study.write(), shift_whole_subject)
    assert_rows_equal(
        timing_df.select("sub_event", "age_months"), [("1.V1", at_v1), ("3.V2", 1198)]
    )


def test_roster_deduplicates_subjects_and_reports_duplicates(spark, study, output):
    for record_id, subject in enumerate(
        ["SYA1_withdrawn", " SYA1", "SYA1", "SYA2 test", "sya3"]
    ):
        adult(study, record_id, subject)
    child(study, 9, "SYD1")
    study.add(
        "youth_export",
        source_db="teen",
        record_id=1,
        event_name="visit_arm_1",
        subject_id="SYD1",
    )
    roster_df = subject_roster(spark, study.write(), str(output))
    assert_rows_equal(
        roster_df.select("subject", "source_db", "record_id"),
        [("SYA1", "adult", 1), ("SYD1", "child", 9)],
    )
    assert sorted(
        (row["subject"], row["records"]) for row in read_csv_rows(output)
    ) == [("SYA1", "2"), ("SYD1", "2")]


def test_adult_build_writes_snapshots_and_reports(spark, study, output):
    adult(study, 1, "SYA1", general_note="came with a cousin")
    adult(study, 2, "SYA2_withdrawn")
    study.add("adult_export", record_id=1, event_name=V2, visit2="2")
    study.add("corrections", kind="withdraw", subject="SYA1", event="V2")
    for pin in (" sya1 _v1", "SYA1_V1", "SYA2_V1", "SYD7_V1"):
        score(study, pin)
    inventory_df = adult_inventory_build(
        spark, study.write(), str(output), date(2023, 1, 2)
    )
    assert_rows_equal(
        inventory_df.select("subject", "event", "event_age", "status_battery"),
        [("SYA1", "V1", 93.3, "YES")],
    )

    def read_snapshot(name):
        return read_csv_rows(output / "internal" / name / "2023-01-02")

    (full_row,), (slim_row,) = read_snapshot("adult_inventory"), read_snapshot(
        "adult_inventory_slim"
    )
    assert (full_row["event_date"], full_row["dob"], full_row["event_age"]) == (
        "2018-05-06",
        "1925-01-01",
        "93.3",
    )
    assert (slim_row["event_age"], slim_row["quarter_date"]) == ("90.0", "2018-04-01")
    assert not {"event_date", "dob", "general_note"} & set(slim_row)
    assert [row["flag"] for row in read_snapshot("flagged_adults")] == ["withdrawn"]
    assert [row["subject"] for row in read_snapshot("unknown_adult_ids")] == ["SYA2"]


def test_inventory_is_invariant_to_row_order_file_layout_and_duplicate_scores(
    spark, data, tmp_path
):
    source_dir = data / "sf0.01"
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        table = pa.concat_tables([table] * (2 if name == "battery_scores" else 1))
        (tmp_path / f"{name}.parquet").mkdir()
        for part in range(3):
            row_indices = list(reversed(range(part, len(table), 3)))
            pq.write_table(
                table.take(row_indices),
                tmp_path / f"{name}.parquet" / f"{part}.parquet",
            )
    statement = SqlChecks(PACKAGE_FOLDER).statement("adult_inventory_build")
    assert_matches_sql(
        adult_inventory_build(spark, str(tmp_path)), statement, str(source_dir)
    )


def test_inventory_with_duplicate_keys_is_not_written(spark, study, output):
    adult(study, 1, "SYA1")
    adult(study, 1, "SYA1", v1_date="2018-05-07")
    with pytest.raises(CheckFailed, match="keys repeat in the adult inventory"):
        adult_inventory_build(spark, study.write(), str(output))
    assert not (output / "internal" / "adult_inventory").exists()


def test_siblings_share_a_parent_and_archived_interviews_carry_over(
    spark, study, output
):
    for record_id in (1, 2):
        child(study, record_id, f"SYD{record_id}", age="13")
        parent(study, record_id + 10, V1, child_id=f"SYD{record_id}", parent_id="SYD9")
        score(study, f"SYD{record_id}_V1", f"1/{record_id}/20 10:00")
    score(study, "SYD9_V1", "2020-01-02 9:00")
    study.add("youth_interviews", patientid="syd1-v1", patienttype="T")
    first_df = youth_inventory_build(
        spark, study.write(), str(output), date(2021, 1, 1)
    )
    columns = [
        "subject",
        "event",
        "db_source",
        "parent_pin",
        "gap_days",
        "status_interview_t",
    ]
    existing_rows = [
        ("SYD1", "V1", "parentandchild", "SYD9_V1", 0, "YES"),
        ("SYD2", "V1", "parentandchild", "SYD9_V1", -1, "NO"),
    ]
    assert_rows_equal(first_df.select(columns), existing_rows)

    study.add("youth_interviews", patientid="SYD2_V1", patienttype="T")
    parent(study, 11, V2, visit2="2", parent_id_dif="SYD8")
    child(study, 3, "SYD3")
    study.add("corrections", kind="admit", subject="SYD3")
    study.add("test_records", source="q", subject_id="SYD2", visit="1")
    second_df = youth_inventory_build(
        spark,
        study.write(),
        str(output),
        date(2022, 1, 1),
        earlier_date=date(2021, 1, 1),
    )
    new_rows = [
        ("SYD1", "V2", "parent_only", "SYD8_V2", None, None),
        ("SYD3", "V1", "child_only", None, None, "NE AGE"),
    ]
    assert_rows_equal(second_df.select(columns), existing_rows + new_rows)

    changes_df = inventory_changes(
        spark, str(output), "youth", date(2021, 1, 1), date(2022, 1, 1)
    )
    expected_inserts = [
        (subject, event, "new_only", None, None, None)
        for subject, event, *_ in new_rows
    ]
    assert_rows_equal(
        changes_df,
        [*expected_inserts, ("SYD2", "V1", "changed", "status_q", "NO", "YES")],
    )


def test_missingness_total_includes_excused_visits_and_excludes_recent_visits(
    spark, study, output
):
    child(study, 1, "SYD1")
    child(study, 2, "SYD2", age="8")
    child(study, 3, "SYD3", misscat___9="1", misscog___2="1")
    child(study, 4, "SYD4", age="7.9")
    child(study, 5, "SYD5", intake_date="2020-02-16")
    study.add("test_records", source="cognitive", subject_id="SYD1", visit="V1")
    report_df = youth_missingness_report(
        spark, study.write(), str(output), report_date=date(2020, 3, 1)
    )
    assert_rows_equal(
        report_df.filter("instrument = 'cognitive'"), [("1", "cognitive", 3, 1, 33.3)]
    )
    assert (
        len(read_csv_rows(output / "internal" / "youth_missingness" / "2020-03-01"))
        == report_df.count()
    )


def test_staged_visit_with_exclusion_votes_is_candidate_but_not_releasable(
    spark, study, output
):
    adult(study, 1, "SYA1")
    study.add("crosswalks", kind="scan", left_id="SYA1", right_id="SYA1_V1_MR")
    study.add("exclusion_lists", reviewer="scan", entry="SYA1_V1_MR", reason="motion")
    study.add(
        "exclusion_lists",
        reviewer="ethics",
        sheet="release",
        entry="SYA1 ",
        reason=" ",
        more_info="consent",
    )
    study.add("exclusion_lists", reviewer="roster", entry="SYA1_CC")
    data_dir = study.write()
    visits_df = exclusion_review(spark, data_dir)
    votes_df = visits_df.select(
        "subject", "votes", "ethics_reason", "release_candidate", "releasable"
    )
    assert_rows_equal(
        votes_df,
        [("SYA1", 2, "consent", True, False), ("SYA1_CC", 1, None, False, False)],
    )
    release_breakdown(spark, data_dir, str(output))
    (counts,) = read_csv_rows(output / "internal" / "candidates_by_visit")
    assert counts == {"study": "adult", "V1": "1", "V2": "0", "V3": "0"}


def test_incremental_refresh_with_late_uploads_matches_full_build(spark, messy, output):
    tables = StudyTables(spark, messy)
    store = BatteryStatusStore(Folder(spark, output))
    early_df, late_df = (
        tables["battery_scores"].filter(f"uploaded_at {op} '2020-01-01'")
        for op in ("<", ">=")
    )
    store.build(tables.replacing(battery_scores=early_df))
    for _ in range(2):
        store.take_in(tables, late_df)
    full_df = (
        adult_coverage(spark, messy)
        .filter("instrument = 'battery'")
        .select("subject", "sub_event", "status")
    )
    assert collect_sorted_rows(
        store.read().select(full_df.columns)
    ) == collect_sorted_rows(full_df)
    changed_rows = collect_sorted_rows(store.read().filter("changed").drop("changed"))
    assert (
        changed_rows
        and collect_sorted_rows(store.change_log().drop("version")) == changed_rows
    )


def test_first_refresh_initializes_store(spark, study, output, tmp_path):
    adult(study, 1, "SYA1")
    adult(study, 2, "SYA2")
    late_batch = SmallStudy(tmp_path / "late")
    score(late_batch, "SYA1_V1")
    refreshed_df = refresh_battery_statuses(
        spark,
        study.write(),
        f"{late_batch.write()}/battery_scores.parquet",
        str(output),
    )
    assert_rows_equal(
        refreshed_df,
        [("SYA1", "1.V1", "NO", "YES", True), ("SYA2", "1.V1", "NO", "NO", False)],
    )
