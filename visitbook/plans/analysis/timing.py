"""Timing of adult V2 and remote visits, for planning pre- and post-pandemic analyses."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.basics import null_as_false
from visitbook.functions.numbers import round_half_even
from visitbook.operators.events import pivot_events
from visitbook.operators.profile import count_where, describe
from visitbook.plans.inventory.events import build_adult_event_rows, with_timing
from visitbook.protocol import FREEZE_DATE, REMOTE_VISIT
from visitbook.sources.snapshots import Snapshots
from visitbook.sources.tables import StudyTables
from visitbook.workspace import materialize

LATER_VISITS = {"V2": "days_v2", REMOTE_VISIT: "days_cr"}
_MEASURES = [*LATER_VISITS.values(), "gap_days"]
_PERCENTILES = (5, 10, 25, 50, 75, 90, 95)


def compute_follow_up_timing(events_df: DataFrame) -> DataFrame:
    """Pivot events to one row of follow-up timing per adult with a V1.

    The event rows must include ``subject``, ``site`` and ``days_from_baseline``.
    """
    v2_days, remote_days = map(F.col, LATER_VISITS.values())
    has_both = (v2_days > 0) & (remote_days > 0)
    return pivot_events(
        events_df, ["subject", "site"], "days_from_baseline", LATER_VISITS, anchor="V1"
    ).withColumns(
        {
            "has_either": null_as_false((v2_days > 0) | (remote_days > 0)),
            "has_both": null_as_false(has_both),
            "reversed": null_as_false(v2_days > remote_days),
            "gap_days": F.when(has_both, remote_days - v2_days),
        }
    )


def summarize_visit_gaps(timing_df: DataFrame) -> DataFrame:
    """Compute summary statistics of the visit intervals, in days, for adults with both follow-up visits.

    Expects the materialized output of ``compute_follow_up_timing``.
    """
    return describe(timing_df.filter("has_both"), _MEASURES, _PERCENTILES)


def round_gap_summary(summary_df: DataFrame) -> DataFrame:
    """Round the output of ``summarize_visit_gaps`` to integers for reporting, using half-even rounding."""
    return summary_df.withColumns(
        {
            name: round_half_even(name).cast("long")
            for name, dtype in summary_df.dtypes
            if dtype == "double"
        }
    )


def _load_follow_up_timing(tables: StudyTables) -> DataFrame:
    return compute_follow_up_timing(
        with_timing(build_adult_event_rows(tables, carry=()))
    )


def visit_timing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the days to V2 and to the remote visit for each adult with a V1, with attendance and visit order flags."""
    return _load_follow_up_timing(StudyTables(spark, input_dir)).drop("site")


def visit_timing_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count adults per site with V2, the remote visit, either, both, and both in reverse order."""
    return count_where(
        _load_follow_up_timing(StudyTables(spark, input_dir)),
        ["site"],
        adults=True,
        with_v2=F.col("days_v2") > 0,
        with_cr=F.col("days_cr") > 0,
        with_either=F.col("has_either"),
        with_both=F.col("has_both"),
        reversed=F.col("reversed"),
    )


def visit_gap_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    report_date: datetime.date = FREEZE_DATE,
) -> DataFrame:
    """Summarize the days to V2, to the remote visit and between the two, for adults with both visits.

    The written report is rounded to whole days.
    """
    summary_df = materialize(
        summarize_visit_gaps(
            materialize(visit_timing(spark, input_dir).filter("has_both"))
        )
    )
    Snapshots(spark, output_dir, report_date).write(
        round_gap_summary(summary_df), "visit_gap_summary"
    )
    return summary_df
