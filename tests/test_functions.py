from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from visitbook.functions import codes, dates, ids, numbers, text


def assert_cases(spark, column_fn, cases, schema="a string"):
    """Check ``column_fn`` against ``cases``, which maps an input or tuple of inputs to the expected value."""
    df = spark.createDataFrame(
        [case if isinstance(case, tuple) else (case,) for case in cases], schema
    )
    assert (
        dict(
            zip(cases, (row[0] for row in df.select(column_fn(*df.columns)).collect()))
        )
        == cases
    )


def test_blank_text(spark):
    assert_cases(
        spark,
        text.tidy,
        {" a b\t\r\n": "a b", "\n": None, "": None, None: None, "\xa0": "\xa0"},
    )
    assert_cases(
        spark, text.is_filled, {" a": True, " \t": False, "": False, None: False}
    )
    assert_cases(spark, text.single_line, {" a\r\nb \n": "ab", "\r\n": None})


def test_contains_any_token_ignores_case_and_is_false_for_null(spark):
    assert_cases(
        spark,
        lambda a: text.contains_any_token(a, "TEST", "CC"),
        {"x_cc": True, "Test 2": True, "C C": False, None: False},
    )


def test_concat_non_blank_skips_blank_values(spark):
    cases = {("a ", "b"): "a...b", (" ", "b"): "b", (None, ""): None}
    assert_cases(
        spark,
        lambda a, b: text.concat_non_blank("...", a, b),
        cases,
        "a string, b string",
    )


def test_normalize_height(spark):
    cases = {
        "5' 7\"": '5"7',
        "5\"7''": '5"7',
        "'": "",
        "5’7": "5’7",
        "5' 7\" ": '5"7"',
        None: None,
    }
    assert_cases(spark, text.normalize_height, cases)


def test_read_number_parses_only_plain_decimals(spark):
    valid = {"07": 7.0, ".5": 0.5, "5.": 5.0, " -1.25\n": -1.25, "+3": 3.0}
    invalid = dict.fromkeys(
        ["NaN", "1d", "1e3", "1,5", ".", "", "٣", "1\x85", "1 2", None]
    )
    assert_cases(spark, numbers.read_number, valid | invalid)


def test_rounds_half_to_even(spark):
    assert_cases(
        spark,
        lambda a: numbers.round_half_even(a, 1),
        {6.25: 6.2, 6.75: 6.8, -0.25: -0.2, None: None},
        "a double",
    )
    percent_cases = {
        (1, 3): 33.3,
        (1, 16): 6.2,
        (3, 16): 18.8,
        (0, 5): 0.0,
        (0, 0): None,
    }
    assert_cases(spark, numbers.percent, percent_cases, "a long, b long")


def test_clip_upper_and_finite_preserve_nulls(spark):
    assert_cases(
        spark,
        lambda a: numbers.clip_upper(a, 90.0),
        {90.0: 90.0, 90.5: 90.0, None: None},
        "a double",
    )
    assert_cases(
        spark,
        numbers.finite,
        {1.5: 1.5, float("nan"): None, float("-inf"): None, None: None},
        "a double",
    )


def test_read_date_parses_only_valid_dates(spark):
    invalid = dict.fromkeys(
        [
            "2021-02-29",
            "2929-01-01",
            "2021-1-05",
            "2021-01-05 9:00",
            "3/4/2021",
            "####",
            None,
        ]
    )
    assert_cases(spark, dates.read_date, {" 2020-02-29\n": date(2020, 2, 29)} | invalid)


def test_timestamp_parsing_and_elapsed_days_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Chicago"})
    valid = [
        "3/4/21 9:05",
        "3/4/2021  09:05:00",
        "2021-03-04 09:05:00",
        "2021-03-04 9:05",
        "\t2021-03-04   9:05 ",
    ]
    invalid = [
        "####",
        "2929-01-01 1:00",
        "1/1/2929 1:00",
        "2/30/21 1:00",
        "3/4/21 24:00",
        "3/4/21 9:05:60",
        "3/4/21",
    ]
    dst_gap_case = {"2021-03-14 2:30": datetime(2021, 3, 14, 2, 30)}
    cases = (
        dict.fromkeys(valid, datetime(2021, 3, 4, 9, 5))
        | dict.fromkeys(invalid)
        | dst_gap_case
    )
    assert_cases(spark, dates.read_time, cases)

    intervals = {
        ("3/4/21 10:00", "3/4/21 9:00"): -1,
        ("3/13/21 9:00", "3/14/21 9:00"): 1,
        ("3/4/21 9:00", None): None,
    }
    assert_cases(
        spark,
        lambda a, b: dates.elapsed_days(dates.read_time(a), dates.read_time(b)),
        intervals,
        "a string, b string",
    )

    noon = datetime(2021, 3, 4, 12)
    boundary_cases = {
        (noon, noon + timedelta(seconds=offset)): days
        for offset, days in ((-0.5, -1), (0.5, 0), (86_399.9, 0))
    }
    assert_cases(
        spark, dates.elapsed_days, boundary_cases, "a timestamp_ntz, b timestamp_ntz"
    )


def test_age_quarter_and_grace_period_calculations(spark):
    dob = date(2000, 1, 31)
    month_cases = {
        (dob, date(2021, 2, 28)): 252,
        (dob, date(2021, 3, 31)): 254,
        (None, dob): None,
    }
    assert_cases(spark, dates.age_in_months, month_cases, "a date, b date")
    assert_cases(
        spark,
        dates.age_in_years,
        {(dob, date(2001, 1, 31)): 366 / 365.2425},
        "a date, b date",
    )
    quarter_cases = {
        date(2020, 4, 1): date(2020, 1, 1),
        date(2020, 4, 2): date(2020, 4, 1),
    }
    assert_cases(spark, dates.quarter_before, quarter_cases, "a date")
    grace_cases = {
        date(2022, 1, 20): True,
        date(2022, 1, 21): False,
        date(2022, 2, 19): True,
        None: None,
    }
    assert_cases(
        spark,
        lambda a: dates.is_outside_grace_period(a, date(2022, 2, 4), 14),
        grace_cases,
        "a date",
    )


def test_id_parsing(spark):
    assert_cases(
        spark,
        ids.tail,
        {"SYA0000001": None, "SYA0000001_V1_A": "V1_A", "SYA0000001_": ""},
    )
    assert_cases(
        spark, lambda a: ids.token(a, 1), {"SYA0000001": None, "SYA0000001_V1_MR": "V1"}
    )
    assert_cases(
        spark,
        ids.visit_code,
        {" 2": "V2", "02": "V02", "CR": "CR", "2a": "2a", " ": None},
    )
    assert_cases(
        spark,
        lambda a: ids.extract_interview_pin(a, "MOOD"),
        {"syd0000001-v1 mood": "SYD0000001_V1", "mood": ""},
    )
    assert_cases(
        spark,
        lambda a: ids.classify_by_substring(a, {"X3": "V3", "X1": "V1"}, "?"),
        {"X1X3": "V3", "X1": "V1", None: "?"},
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(" \t\r\n_aVé1", max_size=8), min_size=50, max_size=100))
def test_clean_pin_matches_python_reference(spark, raw_pins):
    def clean(pin):
        return (
            "_".join(part.strip(text.WHITESPACE) for part in pin.upper().split("_", 1))
            or None
        )

    assert_cases(
        spark, ids.clean_pin, {pin: clean(pin) for pin in raw_pins} | {None: None}
    )


def test_recode(spark):
    assert_cases(
        spark, lambda a: codes.recode(a, {"1": "M"}), {"1": "M", "7": "7", None: None}
    )
    assert_cases(
        spark,
        lambda a: codes.recode(a, {"1": "M"}, keep_unmapped=False),
        {"1": "M", "7": None},
    )


def test_checkbox_groups_collapse_to_one_code(spark):
    cases = {
        ("1", "0", "0"): "5",
        ("1", "1", "0"): "6",
        ("0", "0", "1"): "99",
        ("1", None, "1"): "5",
        ("0", " 1", ""): None,
    }
    collapsed = codes.collapse_checkboxes("race", {"10": "5", "11": "3"}, "6", "99")
    assert_cases(
        spark,
        lambda *_: collapsed,
        cases,
        "race___10 string, race___11 string, race___99 string",
    )
