"""Build the adult and youth inventories and write them as dated snapshots."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.numbers import round_half_even
from visitbook.functions.text import normalize_height
from visitbook.operators.checks import require_known, require_unique
from visitbook.operators.columns import union_by_name, build_string_schema
from visitbook.operators.compare import cell_diff, key_diff
from visitbook.operators.joins import carry_forward, flag_matching_keys
from visitbook.plans.inventory.coverage import status_column, with_statuses
from visitbook.plans.inventory.events import (
    ADULT_SUMMARY_COLUMNS,
    VISIT_KEY,
    YOUTH_SUMMARY_COLUMNS,
    build_adult_event_rows,
    open_tier_age,
    with_timing,
    build_youth_event_rows,
)
from visitbook.plans.inventory.imaging import with_imaging
from visitbook.plans.inventory.links import with_alias, with_family
from visitbook.plans.inventory.presence import compute_presence
from visitbook.plans.inventory.roster import (
    build_adult_roster,
    get_flagged_ids,
    build_youth_roster,
)
from visitbook.protocol import (
    ADULT,
    FREEZE_DATE,
    ID_PREFIXES,
    INSTRUMENTS,
    NOT_AT_THIS_AGE,
    NOT_EXPECTED,
    PERMANENTLY_MISSING,
    YOUTH,
    YOUTH_INTERVIEWS,
    YOUTH_TESTS,
)
from visitbook.sources.snapshots import Snapshots
from visitbook.sources.tables import StudyTables, parse_schema
from visitbook.workspace import (
    materialize,
    materialize_if_large,
    run_concurrently,
    guard_broadcast,
)

INVENTORY_COLUMNS = {
    ADULT: [
        "subject",
        "sub_event",
        "event",
        "record_id",
        "site",
        "sex",
        "race",
        "ethnic_group",
        "family_id",
        "alias_id",
        "event_date",
        "event_age",
        "days_from_baseline",
        "age_months",
        "quarter_date",
        "pin",
        "imaging",
        *map(status_column, INSTRUMENTS[ADULT]),
    ],
    YOUTH: [
        "subject",
        "event",
        "db_source",
        "record_id",
        "parent_record_id",
        "site",
        "sex",
        "race",
        "ethnic_group",
        "family_id",
        "parent_at_visit",
        "parent_alias_id",
        "event_date",
        "event_age",
        "days_from_baseline",
        "age_months",
        "quarter_date",
        "pin",
        "parent_pin",
        "gap_days",
        "imaging",
        *map(status_column, INSTRUMENTS[YOUTH]),
    ],
}
# Additional columns in the full snapshot that let a curator audit why a status was assigned.
EVIDENCE_COLUMNS = {
    ADULT: ["event_name", "registration", "dob", "pseudo_guid", *ADULT_SUMMARY_COLUMNS],
    YOUTH: [
        "event_name",
        "registration",
        "dob",
        "pseudo_guid",
        "parent_at_v1",
        "child_finished",
        "parent_finished",
        *YOUTH_SUMMARY_COLUMNS,
    ],
}
_KEYS = {ADULT: ["subject", "sub_event"], YOUTH: VISIT_KEY}
# Data types of the non-string columns.
_COLUMN_TYPES = {
    **dict.fromkeys(
        [
            "record_id",
            "parent_record_id",
            "days_from_baseline",
            "age_months",
            "gap_days",
        ],
        "long",
    ),
    **dict.fromkeys(["event_date", "quarter_date", "dob"], "date"),
    **dict.fromkeys(["child_finished", "parent_finished"], "time"),
    "event_age": "double",
}

# Events without interviews, and default statuses for subjects admitted after the interviews were archived.
_EVENTS_WITHOUT_INTERVIEWS = ("Covid", "Covid2", "F1")
_LATE_ADMISSION_STATUSES = {
    "interview_t": NOT_AT_THIS_AGE,
    "interview_p": PERMANENTLY_MISSING,
    "mood_t": NOT_EXPECTED,
    "mood_p": NOT_EXPECTED,
}


def snapshot_name(study: str) -> str:
    """Return the snapshot name for a study's full inventory."""
    return f"{study}_inventory"


def adult_inventory(
    tables: StudyTables, presence_df: DataFrame | None = None
) -> DataFrame:
    """Build the adult inventory with evidence columns. Pass ``presence_df`` to reuse a ``compute_presence`` result."""
    roster_df = with_family(build_adult_roster(tables, demographics=True), tables)
    events_df = build_adult_event_rows(
        tables, with_alias(roster_df, tables, "subject", ADULT, "alias_id")
    )
    inventory_df = with_timing(
        with_imaging(
            with_statuses(events_df, tables, ADULT, INSTRUMENTS[ADULT], presence_df),
            tables,
        )
    )
    return inventory_df.select(*INVENTORY_COLUMNS[ADULT], *EVIDENCE_COLUMNS[ADULT])


def build_youth_inventory(
    tables: StudyTables, previous_snapshots: Snapshots | None = None
) -> DataFrame:
    """Build the youth inventory with evidence columns, using interview statuses from ``previous_snapshots`` if given."""
    roster_df = with_family(build_youth_roster(tables, demographics=True), tables)
    events_df = with_imaging(build_youth_event_rows(tables, roster_df), tables)
    if previous_snapshots is None:
        events_df = with_statuses(events_df, tables, YOUTH, INSTRUMENTS[YOUTH])
    else:
        events_df = with_statuses(
            with_archived_interviews(events_df, tables, previous_snapshots),
            tables,
            YOUTH,
            YOUTH_TESTS,
        )
    inventory_df = with_timing(
        with_alias(events_df, tables, "parent_at_visit", YOUTH, "parent_alias_id")
    )
    normalized_df = inventory_df.withColumns(
        {
            "event_age": round_half_even("event_age", 2),
            "height": normalize_height("height"),
        }
    )
    return normalized_df.select(*INVENTORY_COLUMNS[YOUTH], *EVIDENCE_COLUMNS[YOUTH])


def with_archived_interviews(
    events_df: DataFrame, tables: StudyTables, previous_snapshots: Snapshots
) -> DataFrame:
    """Carry forward interview statuses from a previous youth inventory, for use once the interview database is closed.

    ``carried`` flags events present in that inventory. Subjects admitted since then get default statuses; for any
    other new visit the statuses are unknown and left null.
    """
    status_cols = [status_column(instrument) for instrument in YOUTH_INTERVIEWS]
    archived_df = previous_snapshots.read(
        snapshot_name(YOUTH), schema=build_string_schema([*VISIT_KEY, *status_cols])
    )
    joined_df = carry_forward(events_df, archived_df, VISIT_KEY, status_cols)
    joined_df = flag_matching_keys(
        joined_df, tables.corrections("admit"), ["subject"], "admitted_late"
    )
    not_expected = F.when(
        F.col("event").isin(*_EVENTS_WITHOUT_INTERVIEWS), NOT_EXPECTED
    )
    status_exprs = {
        status_column(instrument): F.coalesce(
            not_expected,
            status_column(instrument),
            F.when(F.col("admitted_late"), default),
        )
        for instrument, default in _LATE_ADMISSION_STATUSES.items()
    }
    return joined_df.withColumns(status_exprs).drop("admitted_late")


def checked_inventory(tables: StudyTables, study: str) -> DataFrame:
    """Build and materialize a study's inventory, and validate that its keys are unique."""
    return _validate_inventory(
        adult_inventory(tables) if study == ADULT else build_youth_inventory(tables),
        study,
    )


def stored_inventory(snapshots: Snapshots, study: str) -> DataFrame:
    """Read and materialize a study's full inventory snapshot, and validate that its keys are unique."""
    columns = [*INVENTORY_COLUMNS[study], *EVIDENCE_COLUMNS[study]]
    schema = parse_schema(
        *[f"{name}:{_COLUMN_TYPES.get(name, '')}" for name in columns]
    )
    return _validate_inventory(
        snapshots.read(snapshot_name(study), schema=schema), study
    )


def _validate_inventory(inventory_df: DataFrame, study: str) -> DataFrame:
    inventory_df = materialize(inventory_df)
    require_unique(inventory_df, _KEYS[study], f"the {study} inventory")
    return inventory_df


def _write_snapshots(full_df: DataFrame, study: str, snapshots: Snapshots) -> DataFrame:
    age_capped_df = full_df.withColumn("study", F.lit(study)).withColumn(
        "event_age", open_tier_age()
    )
    slim_df = age_capped_df.select(INVENTORY_COLUMNS[study]).drop("event_date")
    snapshots.write_all(
        **{snapshot_name(study): full_df, f"{snapshot_name(study)}_slim": slim_df}
    )
    return full_df.select(INVENTORY_COLUMNS[study])


def _find_unknown_adult_ids(tables: StudyTables, presence_df: DataFrame) -> DataFrame:
    """Return non-youth subject IDs that have instrument data but are not on the adult roster."""
    candidates_df = presence_df.filter(~F.col("subject").startswith(ID_PREFIXES[YOUTH]))
    row_counts_df = candidates_df.groupBy("instrument", "subject").agg(
        F.sum("row_count").alias("row_count")
    )
    return row_counts_df.join(
        guard_broadcast(build_adult_roster(tables)), "subject", "left_anti"
    )


def adult_inventory_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
) -> DataFrame:
    """Build the adult inventory: one row per subject and sub-event with demographics, timing and four statuses.

    Writes the full snapshot ``adult_inventory``, the snapshot ``adult_inventory_slim`` without exact dates or ages
    above 90, and the lists ``flagged_adults`` and ``unknown_adult_ids``.
    """
    tables = StudyTables(spark, input_dir)
    snapshots = Snapshots(spark, output_dir, snapshot_date)
    presence_df = materialize_if_large(compute_presence(tables))
    actions = [
        lambda: _write_snapshots(
            _validate_inventory(adult_inventory(tables, presence_df), ADULT),
            ADULT,
            snapshots,
        ),
        lambda: snapshots.write(get_flagged_ids(tables, ADULT), "flagged_adults"),
        lambda: snapshots.write(
            _find_unknown_adult_ids(tables, presence_df), "unknown_adult_ids"
        ),
    ]
    return run_concurrently(spark, actions)[0]


def youth_inventory_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
    earlier_date: datetime.date | None = None,
) -> DataFrame:
    """Build the youth inventory: one row per child or teen and event with the linked parent and nine statuses.

    Writes the full snapshot ``youth_inventory``, the snapshot ``youth_inventory_slim`` without exact dates, and
    the list ``flagged_youths``. If ``earlier_date`` is set, the four interview statuses are carried forward from
    that date's snapshot in the output folder, and the interview table is not read.
    """
    tables = StudyTables(spark, input_dir)
    snapshots = Snapshots(spark, output_dir, snapshot_date)
    previous_snapshots = snapshots.on(earlier_date) if earlier_date else None
    actions = [
        lambda: _write_snapshots(
            _validate_inventory(
                build_youth_inventory(tables, previous_snapshots), YOUTH
            ),
            YOUTH,
            snapshots,
        ),
        lambda: snapshots.write(
            get_flagged_ids(tables, YOUTH), "flagged_youths", split_by="source_db"
        ),
    ]
    return run_concurrently(spark, actions)[0]


def inventory_changes(
    spark: SparkSession,
    output_dir: str,
    study: str,
    earlier_date: datetime.date,
    snapshot_date: datetime.date = FREEZE_DATE,
) -> DataFrame:
    """Diff two snapshots of a study's inventory, reporting added or removed events and changed values."""
    require_known(study, _KEYS, "study")
    snapshots = Snapshots(spark, output_dir, snapshot_date)
    keys = _KEYS[study]
    schema = build_string_schema(INVENTORY_COLUMNS[study])
    old_df, new_df = (
        snapshots.on(date).read(snapshot_name(study), schema=schema)
        for date in (earlier_date, snapshot_date)
    )
    key_diff_df = key_diff(old_df.select(keys), new_df.select(keys), keys).selectExpr(
        *keys, "side AS change"
    )
    cell_diff_df = cell_diff(
        old_df, new_df, keys, [name for name in schema.names if name not in keys]
    )
    return snapshots.report(
        union_by_name(
            [key_diff_df, cell_diff_df.withColumn("change", F.lit("changed"))]
        ),
        f"{study}_inventory_changes",
    )
