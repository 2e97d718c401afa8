"""Link parents' battery data, recorded under their own pins, to their children's visits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.basics import nulls_last_key
from visitbook.functions.dates import elapsed_days
from visitbook.functions.ids import strip_id_suffix, extract_leading_id, make_pin, tail
from visitbook.functions.text import is_filled
from visitbook.operators.joins import join_lookup
from visitbook.plans.instruments.battery import summarize_battery_pins
from visitbook.plans.inventory.corrections import with_latest_correction
from visitbook.plans.inventory.events import (
    VISIT_KEY,
    build_adult_event_rows,
    build_youth_event_rows,
)
from visitbook.protocol import TEEN
from visitbook.sources.tables import StudyTables
from visitbook.workspace import materialize_if_large, guard_broadcast

_IS_CHILD_VISIT = f"pin IS NOT NULL AND db_source != '{TEEN}'"


def with_parent_pin(events: DataFrame, tables: StudyTables) -> DataFrame:
    """Add ``parent_pin`` to child visits from the curated correction, falling back to the attending parent's pin."""
    corrected = with_latest_correction(events, tables, "parent_pin")
    pin = F.coalesce("parent_pin", make_pin("parent_at_visit", "event"))
    return corrected.withColumn("parent_pin", F.when(F.expr(_IS_CHILD_VISIT), pin))


def with_batteries(events: DataFrame, tables: StudyTables) -> DataFrame:
    """Add child and parent battery flags, finish times and the ``gap_days`` between them to youth events."""
    batteries = materialize_if_large(
        summarize_battery_pins(tables["battery_scores"]).filter(F.isnotnull("pin"))
    )

    def build_battery_lookup(role: str, **join_keys: Column) -> DataFrame:
        return batteries.withColumns(join_keys).selectExpr(
            *join_keys, f"true AS {role}_found", f"first_finished AS {role}_finished"
        )

    # Events are already partitioned by the child join key. The parent key may be skewed: many children can share it.
    joined = events.join(
        guard_broadcast(
            build_battery_lookup(
                "child", subject=strip_id_suffix("pin"), event=tail("pin")
            )
        ),
        VISIT_KEY,
        "left",
    )
    joined = join_lookup(
        with_parent_pin(joined, tables),
        build_battery_lookup("parent", parent_pin=F.col("pin")),
        ["parent_pin"],
    )
    return joined.withColumns(
        {
            "child_found": F.isnotnull("child_found"),
            "parent_found": F.isnotnull("parent_found"),
            "gap_days": elapsed_days("child_finished", "parent_finished"),
        }
    )


def get_known_ids(tables: StudyTables) -> DataFrame:
    """Return each distinct ``id`` in the inventories with ``is_subject`` and ``is_parent`` flags."""
    youth_events = with_parent_pin(build_youth_event_rows(tables), tables)
    ids = F.array(
        "subject", "parent_at_v1", "parent_at_visit", extract_leading_id("parent_pin")
    )
    youth_study_ids = youth_events.select(F.posexplode(ids).alias("role", "id")).filter(
        is_filled("id")
    )
    adult_study_ids = build_adult_event_rows(tables, carry=()).selectExpr(
        "0 AS role", "subject AS id"
    )
    is_subject = F.col("role") == 0
    per_id = youth_study_ids.unionByName(adult_study_ids).groupBy("id")
    return per_id.agg(
        F.max(is_subject).alias("is_subject"), F.max(~is_subject).alias("is_parent")
    )


def parent_child_battery_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the parent's pin for each child visit, and count the days from the child's battery to the parent's."""
    tables = StudyTables(spark, input_dir)
    return with_batteries(
        build_youth_event_rows(tables).filter(_IS_CHILD_VISIT), tables
    ).select(
        "subject",
        "event",
        F.col("pin").alias("child_pin"),
        "parent_pin",
        "child_found",
        "parent_found",
        "child_finished",
        "parent_finished",
        "gap_days",
    )


def shared_parent_pins(spark: SparkSession, input_dir: str) -> DataFrame:
    """List parent batteries shared by multiple siblings, with the child who was tested closest in time."""
    abs_gap = F.abs("gap_days")
    per_parent_pin = (
        parent_child_battery_gap(spark, input_dir)
        .filter("parent_found")
        .groupBy("parent_pin")
    )
    return per_parent_pin.agg(
        F.count_distinct("subject").alias("children"),
        F.count("*").alias("visits"),
        F.min_by("subject", F.struct(nulls_last_key(abs_gap), "subject")).alias(
            "closest_subject"
        ),
        F.min(abs_gap).alias("smallest_gap"),
        F.max(abs_gap).alias("largest_gap"),
    ).filter("children > 1")


def id_universe(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every id that appears in the inventories as a subject, a parent or both."""
    return get_known_ids(StudyTables(spark, input_dir))
