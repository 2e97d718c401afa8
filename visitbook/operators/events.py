"""Harmonize export rows, where each event type has its own columns, into a common schema."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from visitbook.functions.basics import typed_literal, null_as_false, quoted
from visitbook.functions.dates import read_date
from visitbook.functions.numbers import read_number
from visitbook.functions.text import tidy
from visitbook.operators.columns import with_column_no_pushdown


@dataclass(frozen=True)
class EventLayout:
    """Source columns for the registration, date and age of event ``code`` in export rows named ``name``.

    Source databases create a row for every planned event, so a row is a placeholder unless the event was registered.
    Online questionnaires are registered when they are sent, so they specify a ``form_status`` column instead and
    are placeholders while undated and not started. ``always_kept`` disables both rules.

    A row may contain a second event, which exists only if its registration contains ``registered_as``.
    ``label`` distinguishes the two events.
    """

    name: str
    code: str
    registration: str
    date: str
    age: str | None = None
    label: str | None = None
    form_status: str | None = None
    registered_as: str | None = None
    always_kept: bool = False


_FORM_NOT_STARTED = "0"
_EVENT_ATTRIBUTES = ("registration", "date", "age", "form_status")
_LAYOUT_TYPE = (
    "struct<code:string,label:string,registered_as:string,always_kept:boolean,"
    "registration:int,date:int,age:int,form_status:int>"
)


def harmonize_events(
    export_df: DataFrame, layouts_by_db: Mapping[str, Sequence[EventLayout]]
) -> DataFrame:
    """Return one row per event that took place, given export rows with ``source_db`` and ``event_name``.

    Adds ``event``, ``sub_event``, ``registration``, ``event_date`` and ``recorded_age``. A row with no matching
    layout is kept under its original event name, with nulls in the last three columns. Does not shuffle.
    """
    layouts = [layout for db_layouts in layouts_by_db.values() for layout in db_layouts]
    source_columns = {
        attr: sorted({getattr(layout, attr) for layout in layouts} - {None})
        for attr in _EVENT_ATTRIBUTES
    }

    def encode_layout(layout: EventLayout) -> dict:
        """Convert the layout to a dict, replacing each column name with its 1-based index in ``source_columns``."""
        column_names = {attr: getattr(layout, attr) for attr in _EVENT_ATTRIBUTES}
        return asdict(layout) | {
            attr: name and source_columns[attr].index(name) + 1
            for attr, name in column_names.items()
        }

    def get_source_value(attr: str) -> Column:
        return F.expr(
            f"elt(_layout.{attr}, {', '.join(map(quoted, source_columns[attr])) or 'NULL'})"
        )

    encoded_layouts = {
        database: {
            layout.name: [
                encode_layout(other)
                for other in db_layouts
                if other.name == layout.name
            ]
            for layout in db_layouts
        }
        for database, db_layouts in layouts_by_db.items()
    }
    layout_lookup = typed_literal(
        encoded_layouts, f"map<string,map<string,array<{_LAYOUT_TYPE}>>>"
    )
    events = export_df.withColumn(
        "_layout",
        F.explode_outer(layout_lookup[F.col("source_db")][F.col("event_name")]),
    )
    events = events.withColumns(
        {
            "event": F.coalesce("_layout.code", "event_name"),
            "sub_event": F.coalesce("_layout.label", "_layout.code", "event_name"),
            "recorded_age": read_number(get_source_value("age")),
        }
    )
    events = with_column_no_pushdown(
        events, "registration", tidy(get_source_value("registration"))
    )
    events = with_column_no_pushdown(
        events, "event_date", read_date(get_source_value("date"))
    )

    registration = F.col("registration")
    registered_as = F.col("_layout.registered_as")
    is_registration_mismatch = F.isnotnull(registered_as) & ~null_as_false(
        registration.contains(registered_as)
    )
    is_unregistered = F.isnull("_layout.form_status") & F.isnull(registration)
    is_placeholder = ~F.col("_layout.always_kept") & (
        is_unregistered | is_unanswered(get_source_value("form_status"))
    )
    return events.filter(
        ~null_as_false(is_registration_mismatch | is_placeholder)
    ).drop("_layout")


def is_unanswered(form_status: Column) -> Column:
    """Check whether a harmonized event has no date and its form was not started. Never returns null."""
    return F.isnull("event_date") & form_status.eqNullSafe(_FORM_NOT_STARTED)


def dated_events_window(subject_col: str, event_col: str, date_col: str) -> WindowSpec:
    """Return a window over a subject's dated events, which stays small because only events with a layout have dates.

    The number of undated rows is unbounded, so those are also partitioned by event.
    """
    return Window.partitionBy(subject_col, F.when(F.isnull(date_col), F.col(event_col)))


def days_since_first_event(subject_col: str, event_col: str, date_col: str) -> Column:
    """Return the number of days since the subject's earliest dated event."""
    return F.datediff(
        date_col,
        F.min(date_col).over(dated_events_window(subject_col, event_col, date_col)),
    ).cast("long")


def pivot_events(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    event_columns: Mapping[str, str],
    anchor: str,
) -> DataFrame:
    """Pivot to one row per key that has the ``anchor`` event. ``event_columns`` maps event codes to output columns."""
    event = F.col("event")
    pivot_exprs = [
        F.max(F.when(event == code, F.col(value_col))).alias(name)
        for code, name in event_columns.items()
    ]
    pivoted = df.groupBy(*keys).agg(
        F.max(event == anchor).alias("_anchored"), *pivot_exprs
    )
    return pivoted.filter("_anchored").drop("_anchored")
