"""Build the event spine: the events that occurred for each subject, to which every other table is conformed.

Event rows are denormalized with the subject's roster attributes and the export row's visit summary, so downstream
steps do not need to join back to either. Spark prunes any columns that a job does not use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook import protocol
from visitbook.functions.codes import checkbox_columns
from visitbook.functions.dates import age_in_months, age_in_years, quarter_before
from visitbook.functions.ids import make_pin
from visitbook.functions.numbers import clip_upper
from visitbook.functions.text import tidy
from visitbook.operators.columns import union_by_name
from visitbook.operators.events import (
    dated_events_window,
    days_since_first_event,
    harmonize_events,
    is_unanswered,
)
from visitbook.operators.joins import join_lookup, estimate_key_counts, join_indicator
from visitbook.plans.inventory.roster import build_adult_roster, build_youth_roster
from visitbook.protocol import ADULT, PARENT, TEEN, YOUTH
from visitbook.sources.tables import StudyTables
from visitbook.workspace import guard_broadcast

VISIT_KEY = ["subject", "event"]
SPINE_COLUMNS = [
    "subject",
    "sub_event",
    "event",
    "study",
    "db_source",
    "record_id",
    "site",
    "event_date",
    "event_age",
    "pin",
]

# Visit summary fields entered by staff, including the reasons an instrument was not administered.
ADULT_SUMMARY_COLUMNS = [
    "height",
    "weight",
    "general_note",
    *checkbox_columns("misscat", (3, 4, 7, 8)),
    "covid_remote_complete",
    "covid_remote_summary_complete",
    "covid_summary_rt_test",
    "covid_summary_notes",
    *checkbox_columns("covid_summary_rt_pt", range(1, 10)),
]
YOUTH_SUMMARY_COLUMNS = [
    "height",
    "weight",
    "general_note",
    *checkbox_columns("misscat", (3, 5, 9)),
    *checkbox_columns("misscog", (1, 2, 3)),
    *checkbox_columns("missint", (1, 2)),
]

_EVENT_COLUMNS = ["event_name", "registration", "event_date"]
_DATED_EVENT_COLUMNS = ("subject", "sub_event", "event_date")
_SECOND_COVID_REGISTRATION = "8"


def get_withdrawn_visits(tables: StudyTables) -> DataFrame:
    """Return the keys of visits for which consent was withdrawn."""
    return tables.corrections("withdraw").select(VISIT_KEY)


def _load_harmonized_events(tables: StudyTables, study: str) -> DataFrame:
    layouts = {
        database: protocol.EVENTS[database] for database in protocol.DATABASES[study]
    }
    return harmonize_events(tables.export(study), layouts)


def _visit_pin(study: str) -> Column:
    return F.when(
        F.col("event").isin(*protocol.VISITS[study]), make_pin("subject", "event")
    )


def build_adult_event_rows(
    tables: StudyTables,
    roster_df: DataFrame | None = None,
    carry: Sequence[str] = ADULT_SUMMARY_COLUMNS,
) -> DataFrame:
    """Build one row per adult and sub-event, with the roster columns and the export columns listed in ``carry``."""
    roster_df = build_adult_roster(tables) if roster_df is None else roster_df
    export_df = _load_harmonized_events(tables, ADULT).select(
        "record_id", "event", "sub_event", "recorded_age", *_EVENT_COLUMNS, *carry
    )
    enrolled_df = join_lookup(
        export_df,
        roster_df,
        ["record_id"],
        "inner",
        estimate_key_counts(tables.export(ADULT), ["record_id"]),
    )
    events_df = enrolled_df.join(
        get_withdrawn_visits(tables).distinct(), VISIT_KEY, "left_anti"
    )
    sub_events_without_age = [
        layout.label for layout in protocol.EVENTS[ADULT] if layout.age is None
    ]
    computed_age = F.when(
        F.col("sub_event").isin(sub_events_without_age),
        age_in_years("dob", "event_date"),
    )
    return events_df.withColumns(
        {
            "event_age": computed_age.otherwise(F.col("recorded_age")),
            "study": F.lit(ADULT),
            "db_source": F.lit(ADULT),
            "pin": _visit_pin(ADULT),
        }
    )


def build_youth_event_rows(
    tables: StudyTables, roster_df: DataFrame | None = None
) -> DataFrame:
    """Build one row per child or teen and event, with the roster columns and the youth's own visit summary.

    A child's event may be in the child database, the parent database or both. Rows from both are mapped to the
    child's ID and merged in a single aggregation; the child's values take precedence and the parent's fill in nulls.
    """
    roster_df = build_youth_roster(tables) if roster_df is None else roster_df
    roster_cols = [name for name in roster_df.columns if name != "subject"]
    record_lookup_df = roster_df.selectExpr(
        "*",
        f"stack(2, source_db, record_id, '{PARENT}', parent_record_id) AS (side, record)",
    )

    is_unanswered_teen_survey = (
        (F.col("source_db") == TEEN)
        & F.col("registration").eqNullSafe(_SECOND_COVID_REGISTRATION)
        & is_unanswered(F.col("covid_2_complete"))
    )
    export_df = _load_harmonized_events(tables, YOUTH).filter(
        ~is_unanswered_teen_survey
    )
    export_df = export_df.selectExpr(
        "source_db AS side",
        "record_id AS record",
        "event",
        "recorded_age",
        "parent_id_dif",
        *_EVENT_COLUMNS,
        *YOUTH_SUMMARY_COLUMNS,
    )

    is_parent = F.col("side") == PARENT
    is_youth = ~is_parent

    def max_if(condition: Column, name: str) -> Column:
        return F.max(F.when(condition, F.col(name)))

    attending_parent = F.coalesce(tidy("parent_id_dif"), "parent_at_v1")
    source_labels = (
        protocol.PARENT_AND_CHILD,
        protocol.CHILD_ONLY,
        protocol.PARENT_ONLY,
    )
    merged_df = (
        export_df.join(guard_broadcast(record_lookup_df), ["side", "record"])
        .groupBy(VISIT_KEY)
        .agg(
            join_indicator(F.max(is_youth), F.max(is_parent), source_labels).alias(
                "db_source"
            ),
            F.max(F.when(is_parent, attending_parent)).alias("parent_at_visit"),
            *[
                F.coalesce(max_if(is_youth, name), max_if(is_parent, name)).alias(name)
                for name in _EVENT_COLUMNS
            ],
            *[
                max_if(is_youth, name).alias(name)
                for name in ("recorded_age", *YOUTH_SUMMARY_COLUMNS)
            ],
            *[F.max(name).alias(name) for name in roster_cols],
        )
    )

    is_teen = F.col("source_db") == TEEN
    events_without_age = [
        layout.code for layout in protocol.EVENTS[TEEN] if layout.age is None
    ]
    computed_age = F.when(
        ~is_teen | F.col("event").isin(events_without_age),
        age_in_years("dob", "event_date"),
    )
    return merged_df.join(
        get_withdrawn_visits(tables).distinct(), VISIT_KEY, "left_anti"
    ).withColumns(
        {
            "event_age": F.coalesce("recorded_age", computed_age),
            "sub_event": F.col("event"),
            "study": F.lit(YOUTH),
            "db_source": F.when(is_teen, TEEN).otherwise(F.col("db_source")),
            "pin": _visit_pin(YOUTH),
        }
    )


def build_event_rows(tables: StudyTables, study: str) -> DataFrame:
    """Build the event rows for the given study."""
    return (
        build_adult_event_rows(tables)
        if study == ADULT
        else build_youth_event_rows(tables)
    )


def build_event_spine(tables: StudyTables) -> DataFrame:
    """Union the events of both studies, selecting the spine columns and the subject's ``dob``."""
    return union_by_name(
        build_event_rows(tables, study).select(*SPINE_COLUMNS, "dob")
        for study in protocol.STUDIES
    )


def open_tier_age() -> Column:
    """Return ``event_age`` with adult ages capped at the open-tier maximum."""
    is_adult = F.col("study") == ADULT
    return F.when(
        is_adult, clip_upper("event_age", protocol.MAX_OPEN_TIER_AGE)
    ).otherwise(F.col("event_age"))


def with_timing(events_df: DataFrame, shift_whole_subject: bool = False) -> DataFrame:
    """Add timing columns that mask exact dates: ``days_from_baseline``, ``age_months`` and ``quarter_date``."""
    age_months = F.col("age_months")
    reference_age = (
        F.max(age_months).over(dated_events_window(*_DATED_EVENT_COLUMNS))
        if shift_whole_subject
        else age_months
    )
    exceeds_age_limit = (F.col("study") == ADULT) & (
        reference_age > protocol.ARCHIVE_MAX_MONTHS
    )
    return events_df.withColumns(
        {
            "days_from_baseline": days_since_first_event(*_DATED_EVENT_COLUMNS),
            "age_months": age_in_months("dob", "event_date"),
            "quarter_date": quarter_before("event_date"),
        }
    ).withColumn(
        "age_months",
        F.when(exceeds_age_limit, age_months - protocol.ARCHIVE_MONTHS_SHIFT).otherwise(
            age_months
        ),
    )


def adult_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each adult's dated sub-events, excluding placeholder rows and withdrawn visits."""
    events_df = build_adult_event_rows(StudyTables(spark, input_dir), carry=())
    return events_df.select(
        "subject",
        "sub_event",
        "event",
        "record_id",
        "event_date",
        "event_age",
        "registration",
    )


def child_parent_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each child's events from the child and parent databases, with the parent who attended."""
    tables = StudyTables(spark, input_dir)
    events_df = build_youth_event_rows(
        tables, build_youth_roster(tables).filter(F.col("source_db") != TEEN)
    )
    return events_df.select(
        "subject",
        "event",
        "db_source",
        "record_id",
        "parent_record_id",
        "event_date",
        "event_age",
        "registration",
        "parent_at_visit",
    )


def teen_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each teen's dated events, excluding questionnaires that were sent but never answered."""
    tables = StudyTables(spark, input_dir)
    events_df = build_youth_event_rows(
        tables, build_youth_roster(tables).filter(F.col("source_db") == TEEN)
    )
    return events_df.select(
        "subject", "event", "record_id", "event_date", "event_age", "registration"
    )


def event_spine(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the events of all adults, children and teens, with ``pin`` populated for visits."""
    return build_event_spine(StudyTables(spark, input_dir)).select(SPINE_COLUMNS)


def event_timing(
    spark: SparkSession, input_dir: str, shift_whole_subject: bool = False
) -> DataFrame:
    """Compute de-identified timing for each event: days since the first event, age in months, quarter and capped age.

    Ages in months above the archives' limit are shifted down. With ``shift_whole_subject``, all of that subject's
    ages are shifted, which preserves the intervals between them.
    """
    timing_df = with_timing(
        build_event_spine(StudyTables(spark, input_dir)), shift_whole_subject
    ).withColumn("capped_age", open_tier_age())
    return timing_df.select(
        "subject",
        "sub_event",
        "days_from_baseline",
        "age_months",
        "quarter_date",
        "capped_age",
    )
