"""Tests for the date, PIN and linked score reports against hand-computed results. All participants are synthetic."""

from datetime import datetime

from tests.people import REMOTE, V1, V2, adult, child, parent, score
from tests.support import assert_rows_equal, read_csv_rows
from visitbook.plans.analysis.linked_scores import linked_visit_scores
from visitbook.plans.analysis.timing import visit_timing_counts
from visitbook.plans.instruments.battery import overused_pins
from visitbook.plans.quality.dates import battery_date_mismatches, event_date_conflicts
from visitbook.plans.reports.explanations import batteries_under_alias


def second_visit(study, record, day, **cells):
    study.add(
        "adult_export",
        record_id=record,
        event_name=V2,
        visit2="2",
        v2_date=day,
        **cells,
    )


def remote_visit(study, record, day, registration="9"):
    study.add(
        "adult_export",
        record_id=record,
        event_name=REMOTE,
        visit9=registration,
        rt_covid_dt=day,
    )


def test_finds_closest_battery_across_all_aliases(spark, study):
    for record in (1, 2):
        adult(study, record, f"SYA{record}")
    child(study, 1, "SYD1")
    parent(study, 1, V1, child_id="SYD1", parent_id="SYD9", visit="1")
    for left_id, right_id in (
        ("SYA1", "SYD7"),
        ("SYD8", "SYA1"),
        ("SYA2", "SYD9"),
        ("SYA3", "SYD9"),
        ("SYA2", "SYD7"),
    ):
        study.add("crosswalks", kind="alias", left_id=left_id, right_id=right_id)
    dates_by_pin = {
        "SYD7_V1": "2019-05-06",
        "SYD8_V2": "2018-05-06",
        "SYA2_V1": "2018-05-06",
        "SYA3_V1": "2020-01-04",
    }
    for pin, day in dates_by_pin.items():
        score(study, pin, f"{day} 10:00")
    expected = [
        ("SYA1", "V1", "battery", "SYD8_V2", 0),
        ("SYD1", "V1", "battery_parent", "SYA3_V1", 3),
    ]
    assert_rows_equal(batteries_under_alias(spark, study.write()), expected)


def test_detects_each_date_conflict_type(spark, study):
    for record, overrides in enumerate(
        [{}, {"dob": "2019-01-01"}, {"age": "92.8"}, {"age": "92.9"}, {}]
    ):
        adult(study, record, f"SYA{record}", **overrides)
    second_visit(study, 0, "2018-05-05")
    second_visit(study, 3, "2022-02-05")
    second_visit(study, 4, "2022-02-04", age_v2="97")
    conflicts = {
        0: ("3.V2", "before_v1"),
        1: ("1.V1", "before_birth"),
        2: ("1.V1", "age_differs"),
    }
    expected = [
        (f"SYA{record}", *conflict)
        for record, conflict in {**conflicts, 3: ("3.V2", "in_the_future")}.items()
    ]
    assert_rows_equal(
        event_date_conflicts(spark, study.write()).select(
            "subject", "sub_event", "problem"
        ),
        expected,
    )


def test_battery_date_mismatch_reports_nearest_visit(spark, study):
    for record in (1, 2):
        adult(study, record, f"SYA{record}")
    second_visit(study, 1, "2018-08-14")
    for pin, day in (
        ("SYA1_V1", "08-13"),
        ("SYA1_V2", "08-28"),
        ("SYA2_V1", "04-21"),
        ("SYA2_V1", "05-06"),
    ):
        score(study, pin, f"2018-{day} 23:00")
    expected = [("SYA1", "V1", "1", 99, "V2"), ("SYA2", "V1", "1", -15, "V1")]
    assert_rows_equal(battery_date_mismatches(spark, study.write()), expected)


def test_overused_pins_reports_only_valid_pins_used_at_multiple_sites(spark, study):
    pin_sites = [
        ("SYA0000001_V1", "1"),
        (" sya0000001_v1", "2"),
        *[("SYA0000002_V1", "1")] * 2,
        ("odd", "1"),
        ("odd", "2"),
    ]
    for day, (pin, site) in enumerate(pin_sites, 1):
        score(study, pin, f"2019-01-0{day} 9:00", site=site)
    expected = ("SYA0000001_V1", 2, 2, datetime(2019, 1, 1, 9), datetime(2019, 1, 2, 9))
    assert_rows_equal(overused_pins(spark, study.write()), [expected])


def test_counts_follow_up_visits_per_site(spark, study):
    follow_up_dates = [
        (None, None),
        ("2020-01-01", None),
        (None, "2021-01-01"),
        ("2020-01-01", "2021-01-01"),
    ]
    for record, visit_dates in enumerate(
        [*follow_up_dates, ("2021-06-01", "2021-01-01")]
    ):
        adult(study, record, f"SYA{record}", site="1" if record else "2")
        for add_visit, day in zip((second_visit, remote_visit), visit_dates):
            if day:
                add_visit(study, record, day)
    assert_rows_equal(
        visit_timing_counts(spark, study.write()),
        [("1", 4, 3, 3, 4, 2, 1), ("2", 1, 0, 0, 0, 0, 0)],
    )


def test_links_scores_by_status_and_parent_and_writes_wide_format(spark, study, output):
    adult(study, 1, "SYA1")
    second_visit(study, 1, "2021-01-01")
    remote_visit(study, 1, "2021-01-01", registration="12")
    child(study, 1, "SYD1")
    parent(study, 1, V1, child_id="SYD1", parent_id="SYD9", visit="1")
    recall_scores = [
        ("SYA1_V2", "Recall", value) for value in (40.0, 50.0, float("nan"))
    ]
    for pin, instrument, value in [
        *recall_scores,
        ("SYA1_V2", "recall", 1.0),
        ("SYD9_V1", "Mood v1.1", 60.0),
    ]:
        score(study, pin, inst=instrument, t_score=value)
    study.add(
        "test_records",
        source="cognitive",
        subject_id="SYD1",
        visit="V1",
        accuracy=" .5",
        median_rt="1e3",
    )

    linked_df = linked_visit_scores(spark, study.write(), str(output)).drop("study")
    adult_measures = [("Recall", "V2", 2, 45.0), ("recall", "V2", 1, 1.0)]
    youth_measures = [
        ("battery_parent", "Mood v1.1", "V1", 1, 60.0),
        ("cognitive", "accuracy", "V1", 1, 0.5),
    ]
    expected = [
        ("SYA1", event, "battery", *measure)
        for event in ("V2", "CR")
        for measure in adult_measures
    ]
    assert_rows_equal(
        linked_df,
        [*expected, *[("SYD1", "V1", *measure) for measure in youth_measures]],
    )
    wide_rows = read_csv_rows(output / "internal" / "adult_visit_scores")
    scores_by_event = {
        row["event"]: (row["battery:Recall"], row["battery:recall #2"])
        for row in wide_rows
    }
    assert scores_by_event == {
        "V1": ("", ""),
        "V2": ("45.0", "1.0"),
        "CR": ("45.0", "1.0"),
    }
