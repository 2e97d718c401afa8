"""Index the availability of usable data by instrument, subject and event."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitbook.functions.basics import any_of
from visitbook.functions.codes import recode
from visitbook.functions.ids import strip_id_suffix, tail, visit_code
from visitbook.functions.text import is_filled, contains_any_token, trim_whitespace
from visitbook.operators.columns import union_by_name, with_column_no_pushdown
from visitbook.plans.instruments import records
from visitbook.plans.instruments.battery import summarize_battery_pins
from visitbook.plans.instruments.interviews import (
    ADULT_INTERVIEW_EVENTS,
    filter_usable_interviews,
)
from visitbook.plans.inventory.events import VISIT_KEY
from visitbook.protocol import ALL_VISITS, SUPERSEDED_MARKER, YOUTH_INTERVIEWS
from visitbook.sources.tables import StudyTables
from visitbook.workspace import guard_broadcast

# The date column and registration form status column for each visit in the adult interview database.
_INTERVIEW_FORMS = {
    "V1": ("v1_date", "register_visit_1_complete"),
    "V2": ("v2_date", "register_visit_2_complete"),
}
_INFORMANT_SUFFIXES = {"T": "_t", "P": "_p"}


def _read_battery_presence(tables: StudyTables) -> DataFrame:
    pins = summarize_battery_pins(tables["battery_scores"])
    keyed = pins.withColumns(
        {
            "instrument": F.lit("battery"),
            "subject": strip_id_suffix("pin"),
            "event": tail("pin"),
        }
    )
    return keyed.filter(F.col("event").isin(*ALL_VISITS)).drop("pin")


def _read_test_presence(tables: StudyTables) -> DataFrame:
    usable = tables["test_records"].filter(
        records.is_usable() & ~records.is_superseded()
    )
    keyed = with_column_no_pushdown(
        usable.filter(F.col("source").isin(*records.SOURCES)),
        "event",
        visit_code("visit"),
    )
    keyed = keyed.withColumn("subject", trim_whitespace("subject_id"))
    return keyed.selectExpr(
        "source AS instrument", "subject", "event", "1 AS row_count"
    )


def _read_adult_interview_presence(tables: StudyTables) -> DataFrame:
    interviews = tables["adult_interviews"].filter(
        F.col("event_name").isin(*ADULT_INTERVIEW_EVENTS)
    )
    event = recode("event_name", ADULT_INTERVIEW_EVENTS)
    # A record has one row per event, so each window partition has at most two rows.
    subject = F.max(F.when(event == "V1", trim_whitespace("subject_id"))).over(
        Window.partitionBy("study_id")
    )
    is_placeholder = F.col("interview_complete").eqNullSafe("0") & any_of(
        (F.col("event") == event_code)
        & ~is_filled(date_column)
        & F.col(registration_column).eqNullSafe("0")
        for event_code, (date_column, registration_column) in _INTERVIEW_FORMS.items()
    )
    keyed = interviews.withColumns({"event": event, "subject": subject})
    usable = keyed.filter(
        ~is_placeholder & ~contains_any_token("subject", SUPERSEDED_MARKER)
    )
    return usable.selectExpr(
        "'interview' AS instrument", "subject", "event", "1 AS row_count"
    )


def _read_youth_interview_presence(tables: StudyTables) -> DataFrame:
    interview_type = F.when(F.col("is_supplement"), "mood").otherwise("interview")
    return filter_usable_interviews(
        tables["youth_interviews"].select("patientid", "patienttype", "k_unusable")
    ).select(
        F.concat(
            interview_type,
            recode("patienttype", _INFORMANT_SUFFIXES, keep_unmapped=False),
        ).alias("instrument"),
        strip_id_suffix("pin").alias("subject"),
        tail("pin").alias("event"),
        F.lit(1).alias("row_count"),
    )


_READERS = {
    ("battery",): _read_battery_presence,
    records.SOURCES: _read_test_presence,
    ("interview",): _read_adult_interview_presence,
    YOUTH_INTERVIEWS: _read_youth_interview_presence,
}
INDEXED_INSTRUMENTS = ("battery", *records.SOURCES, "interview")


def _read_usable_data(tables: StudyTables, instruments: Collection[str]) -> DataFrame:
    """Return the instrument, subject, event and ``row_count`` of usable data, reading only the required tables."""
    presence = union_by_name(
        reader(tables)
        for supported, reader in _READERS.items()
        if set(supported) & set(instruments)
    )
    return presence.filter(F.col("instrument").isin(*instruments)).filter(
        "subject != '' AND event != ''"
    )


def compute_presence(tables: StudyTables) -> DataFrame:
    """Return one row per instrument, subject and event with usable data."""
    grouped = _read_usable_data(tables, INDEXED_INSTRUMENTS).groupBy(
        "instrument", *VISIT_KEY
    )
    return grouped.agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_finished").alias("first_finished"),
    )


def with_presence(
    events: DataFrame,
    tables: StudyTables,
    instruments: Collection[str],
    presence: DataFrame | None = None,
) -> DataFrame:
    """Add ``found_<instrument>`` flags, true where usable data exists, using a single join for all instruments.

    Pass an existing ``compute_presence`` result as ``presence`` to avoid recomputing it.
    """
    presence = _read_usable_data(tables, instruments) if presence is None else presence
    flags = [
        F.max(F.col("instrument") == name).alias(f"found_{name}")
        for name in instruments
    ]
    return events.join(
        guard_broadcast(presence.groupBy(VISIT_KEY).agg(*flags)), VISIT_KEY, "left"
    )


def presence_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the subjects and events that have usable rows for each instrument."""
    return compute_presence(StudyTables(spark, input_dir))
