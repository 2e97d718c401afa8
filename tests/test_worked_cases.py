"""Job tests with expected rows computed by hand from the study's rules. All subjects are synthetic."""

from datetime import date

import pytest

from tests.people import REMOTE, V1, V2, adult, child, describe, parent, score
from tests.support import assert_rows_equal
from visitbook.plans.inventory.events import child_parent_events, teen_events
from visitbook.plans.inventory.imaging import imaging_availability
from visitbook.plans.inventory.links import alias_crosswalk
from visitbook.plans.inventory.roster import demographics_harmonize
from visitbook.plans.reports.exclusions import exclusion_lists_normalize
from visitbook.plans.reports.missingness import coverage_by_age, missing_worklist

V3 = "visit_3_arm_1"
COVID = "covid_arm_1"
SECOND_COVID = "covid_2_arm_1"
DAYS_PER_YEAR = 365.2425


def teen(study, record_id, event_name="visit_arm_1", **fields):
    study.add(
        "youth_export",
        source_db="teen",
        record_id=record_id,
        event_name=event_name,
        **fields,
    )


def scan(study, subject, label):
    study.add("crosswalks", kind="scan", left_id=subject, right_id=label)


@pytest.fixture
def family(study):
    """A child who attended V1 with one parent and V3 alone. Another parent attended V2, and F1 was withdrawn."""
    child(study, 1, "SYD1", dob="2010-01-01", intake_date="not known")
    for event_name, fields in {
        V2: {},
        V3: {"visit3": " 3 "},
        "follow_up_arm_1": {"visit4": "4"},
    }.items():
        study.add(
            "youth_export",
            source_db="child",
            record_id=1,
            event_name=event_name,
            **fields,
        )
    parent(study, 7, V1, child_id=" SYD1", parent_id=" SYD8 ", intake_date="2020-01-02")
    parent(study, 7, V2, visit2="2", intake_date="2021-01-01", parent_id_dif="SYD9")
    parent(study, 7, "follow_up_arm_1", visit4="4")
    parent(study, 7, COVID, covid_complete="0")
    study.add("corrections", kind="withdraw", subject="SYD1", event="F1")
    return study


def test_child_events_fall_back_to_parent_values_only_when_missing(spark, family):
    assert_rows_equal(
        child_parent_events(spark, family.write()),
        [
            ("SYD1", "V1", "parentandchild", 1, 7, date(2020, 1, 2), 10.0, "1", "SYD8"),
            (
                "SYD1",
                "V2",
                "parent_only",
                1,
                7,
                date(2021, 1, 1),
                4_018 / DAYS_PER_YEAR,
                "2",
                "SYD9",
            ),
            ("SYD1", "V3", "child_only", 1, 7, None, None, "3", None),
        ],
    )


def test_coverage_by_age_counts_parent_battery_and_rounds_before_flooring(
    spark, family
):
    for record_id, age in ((2, "11.996"), (3, "11.99"), (4, "10.5")):
        child(family, record_id, f"SYD{record_id}", age=age)
    for pin in ("SYD9_V2", "SYD2_V1", "SYD4_V1"):
        score(family, pin)
    family.add(
        "corrections",
        kind="status",
        subject="SYD4",
        event="V1",
        instrument="battery",
        new_value="YES BUT",
    )
    scan(family, "SYD3", "SYD3_V1_MR")
    expected = [
        ("all", 10, 0, 2),
        ("all", 11, 1, 1),
        ("all", 12, 1, 0),
        ("imaged", 11, 0, 1),
    ]
    assert_rows_equal(coverage_by_age(spark, family.write()), expected)


def test_teen_events_drop_only_sent_but_unanswered_surveys(spark, study):
    teen(
        study,
        1,
        subject_id="SYD1",
        dob="2000-01-01",
        intake_date="2019-03-04",
        age="19.2",
        visit_type="1",
    )
    teen(study, 1, "follow_up_arm_1", v3_date="2020-02-30", age_v3="20")
    teen(study, 1, COVID, covid_dt="2020-01-01", covid_complete="0", visit7="7")
    teen(study, 1, SECOND_COVID, visit8="8", covid_2_complete="0")
    teen(study, 2, subject_id="SYD2")
    teen(study, 2, COVID, covid_complete="0")
    teen(study, 2, SECOND_COVID, covid_2_complete="0")
    teen(study, 2, "extra_arm_1", intake_date="2021-01-01")
    study.add("corrections", kind="withdraw", subject="SYD2", event="V1")
    assert_rows_equal(
        teen_events(spark, study.write()),
        [
            ("SYD1", "V1", 1, date(2019, 3, 4), 19.2, "1"),
            ("SYD1", "F1", 1, None, 20.0, None),
            ("SYD1", "Covid", 1, date(2020, 1, 1), 7_305 / DAYS_PER_YEAR, "7"),
            ("SYD2", "Covid2", 2, None, None, None),
            ("SYD2", "extra_arm_1", 2, None, None, None),
        ],
    )


def test_harmonizes_three_race_and_ethnicity_encodings(spark, study):
    adult(study, 1, "SYA1", gender=" 2", racial="3", ethnic="2")
    adult(study, 2, "SYA2", gender="7", racial="", ethnic="8")
    child(study, 1, "SYD1", gender="1", sub_race___10="1")
    parent(
        study,
        1,
        V1,
        child_id="SYD1",
        p_c_race___18="1",
        p_c_race___99="1",
        p_c_latino="0",
    )
    child(study, 2, "SYD2")
    teen(
        study,
        1,
        subject_id="SYD3",
        site="2",
        sub_race___10="1",
        sub_race___11="1",
        sub_latino="1",
    )
    teen(
        study,
        2,
        subject_id="SYD4",
        sub_race___10="0",
        sub_race___99="1",
        sub_latino="8",
    )
    assert_rows_equal(
        demographics_harmonize(spark, study.write()),
        [
            ("SYA1", "1", "F", "Black or African American", "Not Hispanic or Latino"),
            ("SYA2", "1", "7", None, "8"),
            ("SYD1", "1", "M", "Asian", "Not Hispanic or Latino"),
            ("SYD2", "1", None, None, None),
            ("SYD3", "2", None, "More than one race", "Hispanic or Latino"),
            ("SYD4", None, None, "Unknown or not reported", None),
        ],
    )


def test_alias_crosswalk_normalizes_pair_order_and_counts_conflicts(spark, study):
    pairs = [
        ("SYA1", "SYD1"),
        (" SYD1", "SYA1 "),
        ("SYD2", "SYA1"),
        ("SYA2", "SYA3"),
        ("SYA3", None),
    ]
    for left_id, right_id in [
        *pairs,
        ("SYD4", "SYD5"),
        ("sya6", "SYD6"),
        ("SYA7", " SYD7"),
    ]:
        study.add("crosswalks", kind="alias", left_id=left_id, right_id=right_id)
    study.add("corrections", kind="not_alias", subject="SYD7")
    assert_rows_equal(
        alias_crosswalk(spark, study.write()),
        [("SYA1", "SYD1", 2), ("SYA1", "SYD2", 2), ("SYA3", None, 0)],
    )


def test_imaging_status_prefers_correction_then_session_then_visit_type(spark, study):
    for record_id in (1, 2):
        adult(study, record_id, f"SYA{record_id}")
        study.add("adult_export", record_id=record_id, event_name=V2, visit2="2")
    child(study, 1, "SYD1")
    for label in (
        "SYA1_V1_A",
        " SYA1_V1_A",
        "SYA1_V1_B",
        "SYA1_V2_A",
        "SYA1_V3_A",
        "SYA2_v1_A",
        "SYD1",
    ):
        scan(study, label.partition("_")[0], label)
    for project in ("Pilot", "Other project"):
        study.add(
            "corrections", kind="imaging", subject="SYA1", event="V2", new_value=project
        )
    assert_rows_equal(
        imaging_availability(spark, study.write()),
        [
            ("SYA1", "V1", "adult", 2, "STAGED"),
            ("SYA1", "V2", "adult", 1, "Other project"),
            ("SYA2", "V1", "adult", 0, None),
            ("SYA2", "V2", "adult", 0, "Behavioral Only"),
            ("SYD1", "V1", "youth", 0, "Behavioral Only"),
        ],
    )


def test_exclusion_lists_are_parsed_with_reviewer_specific_rules(spark, study):
    def add_exclusion(reviewer, text, **fields):
        study.add("exclusion_lists", reviewer=reviewer, entry=text, **fields)

    add_exclusion("scan", "SYA1_V2_MR", reason=" motion ")
    add_exclusion("scan", " SYA1", reason="repeat")
    add_exclusion("ethics", "SYA1 (V2)", sheet="release", reason="c", more_info=" ")
    add_exclusion("ethics", "SYA1 (V2)", sheet="board", reason="a", more_info="b")
    add_exclusion("ethics", "SYA1 (V2)", sheet="board", reason="repeat")
    add_exclusion("ethics", "SYA2", sheet="board")
    for text in (" SYA3_cc ", "SYA4_withdrawn", "SYA5_withdrawn", "_x"):
        add_exclusion("roster", text, age="07")
    study.add("corrections", kind="reinstate", subject="SYA5")
    study.add("corrections", kind="reinstate", subject="SYA2")
    assert_rows_equal(
        exclusion_lists_normalize(spark, study.write()),
        [
            ("scan", "SYA1", "V1", "motion", None, 2),
            ("ethics", "SYA1", "V2", "a...b...c", None, 3),
            ("ethics", "SYA2", "V1", None, None, 1),
            ("roster", "SYA3_cc", "V1", "SYA3_cc", 7.0, 1),
            ("roster", "SYA4", "V1", "SYA4_withdrawn", 7.0, 1),
        ],
    )


def test_missing_worklist_includes_tests_marked_administered_in_summary(spark, study):
    base_fields = {
        "visit9": "9",
        "rt_covid_dt": "2022-02-03",
        "covid_summary_rt_test": "1",
        "covid_summary_notes": " n ",
    }
    base_fields |= {"covid_remote_complete": "2", "covid_remote_summary_complete": "2"}
    base_fields |= {"covid_summary_rt_pt___4": "1", "covid_summary_rt_pt___7": "1"}
    for record_id, overrides in enumerate(
        [{}, {}, {"covid_remote_complete": "1"}, {"visit9": "11"}]
    ):
        adult(study, record_id, f"SYA{record_id}")
        study.add(
            "adult_export",
            record_id=record_id,
            event_name=REMOTE,
            **base_fields | overrides,
        )
    score(study, "SYA1_CR")
    expected = [("SYA0", "battery"), ("SYA0", "cognitive"), ("SYA1", "cognitive")]
    assert_rows_equal(
        missing_worklist(spark, study.write()),
        [(*row, "1", date(2022, 2, 3), "9", " n ") for row in expected],
    )
