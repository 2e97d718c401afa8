"""Date consistency checks."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitbook.functions.dates import age_in_years
from visitbook.plans.instruments.battery import summarize_battery_pins
from visitbook.plans.inventory.events import build_event_spine
from visitbook.protocol import FREEZE_DATE, GRACE_DAYS
from visitbook.sources.tables import StudyTables

# Allows for rounded ages and ages recorded on a different day of the same visit.
_AGE_TOLERANCE_YEARS = 0.5


def event_date_conflicts(
    spark: SparkSession, input_dir: str, report_date: datetime.date = FREEZE_DATE
) -> DataFrame:
    """List events dated before birth, in the future or before V1, or whose recorded age conflicts with their date.

    The open tier derives days from baseline and ages in months from these dates, which masks errors after release.
    """
    dated_events = build_event_spine(StudyTables(spark, input_dir)).filter(
        F.isnotnull("event_date")
    )
    event_date = F.col("event_date")
    # Only protocol events have dates, so each window partition has just a few rows.
    baseline_date = F.max(F.when(F.col("event") == "V1", event_date)).over(
        Window.partitionBy("subject")
    )
    conflict_type = (
        F.when(event_date < F.col("dob"), "before_birth")
        .when(event_date > report_date, "in_the_future")
        .when(event_date < baseline_date, "before_v1")
        .when(
            F.abs(F.col("event_age") - F.col("age_by_date")) > _AGE_TOLERANCE_YEARS,
            "age_differs",
        )
    )
    checked_events = dated_events.withColumn(
        "age_by_date", age_in_years("dob", event_date)
    ).withColumn("problem", conflict_type)
    conflicts = checked_events.filter(F.isnotnull("problem"))
    return conflicts.select(
        "subject",
        "sub_event",
        "site",
        "problem",
        "event_date",
        "event_age",
        "age_by_date",
    )


def battery_date_mismatches(
    spark: SparkSession, input_dir: str, tolerance_days: int = GRACE_DAYS
) -> DataFrame:
    """List batteries finished more than ``tolerance_days`` before or after the visit their pin refers to.

    ``closest_event`` is the subject's visit nearest to the battery. If it is not ``event``, the pin is likely wrong.
    """
    tables = StudyTables(spark, input_dir)
    visits = build_event_spine(tables).filter(
        F.isnotnull("pin") & F.isnotnull("event_date")
    )
    # A subject has at most three visits with a pin, so the collected list stays small.
    subject_visits = F.collect_list(F.struct("event", "event_date")).over(
        Window.partitionBy("subject")
    )
    battery_visits = visits.withColumn("calendar", subject_visits).join(
        summarize_battery_pins(tables["battery_scores"]), "pin"
    )
    visit_gaps = F.transform(
        "calendar",
        lambda visit: F.struct(
            F.abs(F.datediff("first_finished", visit["event_date"])),
            visit["event"].alias("event"),
        ),
    )
    days_after_visit = F.datediff("first_finished", "event_date").cast("long")
    closest_event = F.array_min(visit_gaps)["event"]
    mismatches = battery_visits.filter(F.abs(days_after_visit) > tolerance_days)
    return mismatches.select(
        "subject",
        "event",
        "site",
        days_after_visit.alias("days_after_visit"),
        closest_event.alias("closest_event"),
    )
