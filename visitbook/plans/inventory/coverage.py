"""Derive the status of each instrument at each event: found, missing, or the reason no data is expected.

A status is initialized to found or missing, then the instrument's rules are applied in the order listed here.
The curators' status corrections are applied as one step in that sequence, from the ``patch_<instrument>`` column.
"""

import datetime
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.basics import all_of, any_of
from visitbook.functions.codes import checkbox_column, checkbox_columns, ticked
from visitbook.operators.columns import name_at
from visitbook.operators.rules import (
    apply_rules,
    change,
    overwrite,
    trace_rules,
    with_patches,
)
from visitbook.plans.inventory.events import VISIT_KEY, build_event_rows
from visitbook.plans.inventory.parents import with_batteries
from visitbook.plans.inventory.presence import with_presence
from visitbook.protocol import (
    ADULT,
    ADULT_INSTRUMENTS,
    FILED_UNDER,
    FOUND,
    FOUND_UNEXPECTEDLY,
    INSTRUMENTS,
    MISSING,
    NOT_AT_THIS_AGE,
    NOT_EXPECTED,
    PERMANENTLY_MISSING,
    REMOTE_VISIT,
    TEEN,
    VISITS,
    YOUTH,
    YOUTH_INTERVIEWS,
    YOUTH_TESTS,
)
from visitbook.sources.tables import StudyTables

# (rule name, expression) pairs, in evaluation order.
Rules = Iterator[tuple[str, Column]]

_CORRECTION = "correction"
_BATTERY_ROLES = {"child": "battery", "parent": "battery_parent"}

# Visit summary checkboxes that mark an instrument as missing. For youths, the category-level checkbox for tests or
# interviews must also be checked.
_ADULT_MISSING_CHECKBOXES = {
    "cognitive": checkbox_column("misscat", 7),
    "q": checkbox_column("misscat", 4),
    "interview": checkbox_column("misscat", 8),
}
_TESTS_DECLARED = checkbox_column("misscat", 9)
_INTERVIEWS_DECLARED = checkbox_column("misscat", 5)
_TEST_MISSING_CHECKBOXES = {
    "q": checkbox_column("misscog", 1),
    "cognitive": checkbox_column("misscog", 2),
    "task": checkbox_column("misscog", 3),
}
_INFORMANT_MISSING_CHECKBOXES = {
    "t": checkbox_column("missint", 1),
    "p": checkbox_column("missint", 2),
}

# Remote visit codes. The registration records whether the visit was standalone or combined with an in-person visit.
# The summary records which tests were administered and where.
_REGISTERED_ALONE = "9"
_REGISTERED_WITH = {"11": "V1", "12": "V2"}
_TESTED_REMOTELY = "1"
_TESTED_AT = {"2": "V1", "3": "V2"}
REMOTE_CHECKBOXES = {
    "battery": checkbox_columns("covid_summary_rt_pt", (6, 7, 8, 9)),
    "cognitive": checkbox_columns("covid_summary_rt_pt", (3, 4)),
    "q": checkbox_columns("covid_summary_rt_pt", (5,)),
}
_FORM_COMPLETE = "2"

# Children switch from the task to the cognitive test at age 8 and self-report in interviews from age 12.
_COGNITIVE_AGE, _SELF_REPORT_AGE = 8, 12
_MOOD_SUPPLEMENT_START = datetime.date(2020, 8, 1)


def status_column(instrument: str) -> str:
    """Return the name of an instrument's status column in the inventory."""
    return f"status_{instrument}"


def _exemption_rule(condition: Column, status: str) -> Column:
    """Build a rule for when no data is expected: missing data gets ``status``, found data is marked as unexpected."""
    return change(condition, {MISSING: status, FOUND: FOUND_UNEXPECTEDLY})


def _expected_only_at(events: Sequence[str]) -> Column:
    return overwrite(~F.col("event").isin(*events), NOT_EXPECTED)


def _is_summarised_remote_visit() -> Column:
    return (F.col("event") == REMOTE_VISIT) & (
        F.col("covid_remote_summary_complete") == _FORM_COMPLETE
    )


def was_given_remotely(instrument: str) -> Column:
    """Return whether a remote visit's completed forms record the instrument as administered remotely."""
    return (
        _is_summarised_remote_visit()
        & (F.col("covid_remote_complete") == _FORM_COMPLETE)
        & (F.col("covid_summary_rt_test") == _TESTED_REMOTELY)
        & any_of(map(ticked, REMOTE_CHECKBOXES[instrument]))
    )


def _remote_summary_rules(instrument: str) -> Rules:
    has_summary = _is_summarised_remote_visit()
    test_location = F.col("covid_summary_rt_test")
    is_standalone = F.col("registration") == _REGISTERED_ALONE
    was_administered = (
        has_summary & is_standalone & any_of(map(ticked, REMOTE_CHECKBOXES[instrument]))
    )
    for code, visit in _TESTED_AT.items():
        yield f"given at {visit}", change(
            was_administered & (test_location == code), {MISSING: FILED_UNDER[visit]}
        )

    is_form_complete = F.col("covid_remote_complete") == _FORM_COMPLETE
    is_final = {
        "battery": is_standalone,
        "q": is_form_complete,
        "cognitive": is_standalone | is_form_complete,
    }[instrument]
    was_skipped = (test_location == _TESTED_REMOTELY) & all_of(
        F.col(name) == "0" for name in REMOTE_CHECKBOXES[instrument]
    )
    yield "skipped remotely", change(
        has_summary & was_skipped & is_final, {MISSING: PERMANENTLY_MISSING}
    )


def _adult_rules(instrument: str) -> Rules:
    supports_remote = instrument in REMOTE_CHECKBOXES
    expected_visits = [
        event for event in VISITS[ADULT] if supports_remote or event != REMOTE_VISIT
    ]
    yield "not at this event", _expected_only_at(expected_visits)
    for code, visit in _REGISTERED_WITH.items():
        is_combined_visit = (F.col("event") == REMOTE_VISIT) & (
            F.col("registration") == code
        )
        yield f"combined with {visit}", _exemption_rule(
            is_combined_visit, FILED_UNDER[visit]
        )
    if instrument in _ADULT_MISSING_CHECKBOXES:
        yield "declared missing", _exemption_rule(
            ticked(_ADULT_MISSING_CHECKBOXES[instrument]), PERMANENTLY_MISSING
        )
    yield _CORRECTION, F.col(f"patch_{instrument}")
    if supports_remote:
        yield from _remote_summary_rules(instrument)


def _youth_test_rules(instrument: str) -> Rules:
    is_teen = F.col("db_source") == TEEN
    age = F.col("event_age")
    if instrument == "cognitive":
        yield "too young", change(
            ~is_teen & (age < _COGNITIVE_AGE), {MISSING: NOT_AT_THIS_AGE}
        )
    if instrument == "task":
        yield "too old", change(
            ~is_teen & (age > _COGNITIVE_AGE), {MISSING: NOT_AT_THIS_AGE}
        )
        yield "only at V1", overwrite(~is_teen & (F.col("event") != "V1"), NOT_EXPECTED)
    if instrument in _TEST_MISSING_CHECKBOXES:
        is_declared_missing = ticked(_TESTS_DECLARED) & ticked(
            _TEST_MISSING_CHECKBOXES[instrument]
        )
        yield "declared missing", _exemption_rule(
            is_declared_missing, PERMANENTLY_MISSING
        )
    yield _CORRECTION, F.col(f"patch_{instrument}")
    if instrument in ("task", "battery_parent"):
        yield "not for teens", overwrite(is_teen, NOT_AT_THIS_AGE)
    yield "not at this event", _expected_only_at(VISITS[YOUTH])


def _youth_interview_rules(instrument: str) -> Rules:
    interview_type, informant = instrument.split("_")
    is_teen = F.col("db_source") == TEEN
    if informant == "t":
        yield "too young", change(
            F.col("event_age") < _SELF_REPORT_AGE, {MISSING: NOT_AT_THIS_AGE}
        )
    if interview_type == "mood":
        yield "not yet in use", change(
            F.col("event_date") < _MOOD_SUPPLEMENT_START, {MISSING: NOT_EXPECTED}
        )
    is_declared_missing = ticked(_INTERVIEWS_DECLARED) & (
        is_teen | ticked(_INFORMANT_MISSING_CHECKBOXES[informant])
    )
    yield "declared missing", _exemption_rule(is_declared_missing, PERMANENTLY_MISSING)
    if informant == "p":
        yield "not for teens", overwrite(is_teen, NOT_AT_THIS_AGE)
    yield "not at this event", _expected_only_at(VISITS[YOUTH])


def _build_rules(study: str, instrument: str) -> dict[str, Column]:
    if study == ADULT:
        return dict(_adult_rules(instrument))
    return dict(
        _youth_interview_rules(instrument)
        if instrument in YOUTH_INTERVIEWS
        else _youth_test_rules(instrument)
    )


def _initial_status(instrument: str) -> Column:
    return F.when(F.col(f"found_{instrument}"), FOUND).otherwise(MISSING)


def _with_evidence(
    events_df: DataFrame,
    tables: StudyTables,
    study: str,
    instruments: Sequence[str],
    presence_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``found_<instrument>`` and ``patch_<instrument>`` columns without a separate join per instrument."""
    keyed_by_pin = [
        name
        for name in instruments
        if study == YOUTH and name in _BATTERY_ROLES.values()
    ]
    keyed_by_visit = [name for name in instruments if name not in keyed_by_pin]
    correctable = [name for name in instruments if name not in YOUTH_INTERVIEWS]
    if keyed_by_visit:
        events_df = with_presence(events_df, tables, keyed_by_visit, presence_df)
    if correctable:
        events_df = with_patches(
            events_df,
            tables.corrections("status"),
            VISIT_KEY,
            "instrument",
            correctable,
        )
    if keyed_by_pin:
        rename_map = {
            f"{role}_found": f"found_{name}" for role, name in _BATTERY_ROLES.items()
        }
        events_df = with_batteries(events_df, tables).withColumnsRenamed(rename_map)
    return events_df


def with_statuses(
    events_df: DataFrame,
    tables: StudyTables,
    study: str,
    instruments: Sequence[str],
    presence_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``status_<instrument>`` to a study's event rows. Youth batteries also add ``parent_pin`` and ``gap_days``."""
    status_exprs = {
        status_column(name): apply_rules(
            _initial_status(name), _build_rules(study, name).values()
        )
        for name in instruments
    }
    return _with_evidence(
        events_df, tables, study, instruments, presence_df
    ).withColumns(status_exprs)


def compute_statuses(
    tables: StudyTables, study: str, instruments: Sequence[str]
) -> DataFrame:
    """Return a study's event rows with one status column per instrument."""
    return with_statuses(build_event_rows(tables, study), tables, study, instruments)


def unpivot_statuses(events_df: DataFrame, instruments: Sequence[str]) -> DataFrame:
    """Unpivot the status columns into ``instrument`` and ``status``, retaining all input columns."""
    stack_args = ", ".join(f"'{name}', {status_column(name)}" for name in instruments)
    return events_df.selectExpr(
        "*", f"stack({len(instruments)}, {stack_args}) AS (instrument, status)"
    )


def compute_coverage(
    tables: StudyTables, study: str, instruments: Sequence[str]
) -> DataFrame:
    """Return a study's coverage in long format: one row per event and ``instrument``, with its ``status``."""
    return unpivot_statuses(compute_statuses(tables, study, instruments), instruments)


def compute_coverage_with_reasons(tables: StudyTables, study: str) -> DataFrame:
    """Return ``compute_coverage`` rows for all of a study's instruments, with the deciding rule's name as ``reason``."""
    events_df = _with_evidence(
        build_event_rows(tables, study), tables, study, INSTRUMENTS[study]
    )
    outcomes = [
        trace_rules(_initial_status(name), _build_rules(study, name))
        for name in INSTRUMENTS[study]
    ]
    exploded_df = events_df.select(
        "*", F.posexplode(F.array(*outcomes)).alias("position", "outcome")
    )
    return exploded_df.withColumns(
        {
            "instrument": name_at(INSTRUMENTS[study]),
            "status": F.col("outcome.value"),
            "reason": F.col("outcome.step"),
        }
    )


def compute_corrected_coverage(tables: StudyTables, study: str) -> DataFrame:
    """Return statuses that have a correction, with a ``found`` flag and the uncorrected status as ``by_rules``."""
    instruments = [name for name in INSTRUMENTS[study] if name not in YOUTH_INTERVIEWS]

    def build_comparison(instrument: str) -> Column:
        initial_status = _initial_status(instrument)
        rules = _build_rules(study, instrument)
        comparison = F.struct(
            F.lit(instrument).alias("instrument"),
            (initial_status == FOUND).alias("found"),
            apply_rules(
                initial_status,
                [rule for name, rule in rules.items() if name != _CORRECTION],
            ).alias("by_rules"),
            apply_rules(initial_status, rules.values()).alias("status"),
        )
        return F.when(F.isnotnull(rules[_CORRECTION]), comparison)

    events_df = _with_evidence(
        build_event_rows(tables, study), tables, study, instruments
    )
    return events_df.select(
        "*", F.inline(F.array_compact(F.array(*map(build_comparison, instruments))))
    )


def adult_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each adult event's status for the battery, the cognitive test, the q test and the interview."""
    coverage_df = compute_coverage(
        StudyTables(spark, input_dir), ADULT, ADULT_INSTRUMENTS
    )
    return coverage_df.select("subject", "sub_event", "event", "instrument", "status")


def youth_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each youth event's status for the youth battery, the parent battery and the three smaller tests."""
    return compute_coverage(StudyTables(spark, input_dir), YOUTH, YOUTH_TESTS).select(
        *VISIT_KEY, "instrument", "status"
    )


def youth_interview_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each youth event's status for the interview and its mood supplement, per informant (youth and parent)."""
    coverage_df = compute_coverage(
        StudyTables(spark, input_dir), YOUTH, YOUTH_INTERVIEWS
    )
    return coverage_df.select(*VISIT_KEY, "instrument", "status")
