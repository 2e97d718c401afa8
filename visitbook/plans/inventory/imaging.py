"""Determine imaging data availability for each visit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.ids import token
from visitbook.functions.text import trim_whitespace
from visitbook.plans.inventory.corrections import with_latest_correction
from visitbook.plans.inventory.events import VISIT_KEY, build_event_spine
from visitbook.protocol import BEHAVIORAL_ONLY, IN_PERSON_VISITS, STAGED, YOUTH
from visitbook.sources.tables import StudyTables
from visitbook.workspace import guard_broadcast


def count_staged_sessions(tables: StudyTables) -> DataFrame:
    """Count distinct imaging ``sessions`` per subject and event. Labels have the format ``subject_event_...``."""
    labels_df = tables.crosswalk("scan").select(
        trim_whitespace("left_id").alias("subject"),
        trim_whitespace("right_id").alias("label"),
    )
    parsed_df = labels_df.withColumn("event", token("label", 1)).filter(
        F.isnotnull("event")
    )
    return parsed_df.groupBy(VISIT_KEY).agg(F.count_distinct("label").alias("sessions"))


def with_imaging(events_df: DataFrame, tables: StudyTables) -> DataFrame:
    """Add the ``sessions`` count and, for in-person visits, the ``imaging`` label.

    The label is null for an adult's V1 without a session, because every adult is expected to be scanned at V1.
    """
    sessions_df = guard_broadcast(count_staged_sessions(tables))
    joined_df = with_latest_correction(events_df, tables, "imaging").join(
        sessions_df, VISIT_KEY, "left"
    )
    is_scan_optional = (F.col("study") == YOUTH) | (F.col("event") == "V2")
    label = F.coalesce(
        "imaging",
        F.when(F.col("sessions") > 0, STAGED).when(is_scan_optional, BEHAVIORAL_ONLY),
    )
    return joined_df.withColumns(
        {
            "imaging": F.when(F.col("event").isin(*IN_PERSON_VISITS), label),
            "sessions": F.coalesce("sessions", F.lit(0)),
        }
    )


def get_visits_with_imaging(tables: StudyTables) -> DataFrame:
    """Return the in-person visits of both studies with their imaging label."""
    return with_imaging(
        build_event_spine(tables).filter(F.col("event").isin(*IN_PERSON_VISITS)), tables
    )


def imaging_availability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each in-person visit as staged for imaging, part of another imaging project, or behavioral only."""
    return get_visits_with_imaging(StudyTables(spark, input_dir)).select(
        "subject", "event", "study", "sessions", "imaging"
    )
