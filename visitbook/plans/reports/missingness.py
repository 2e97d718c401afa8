"""Missing data reports by site and instrument."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook import protocol
from visitbook.functions.basics import any_of
from visitbook.functions.dates import is_outside_grace_period
from visitbook.functions.numbers import percent, round_half_even
from visitbook.operators.columns import union_by_name
from visitbook.operators.profile import count_where
from visitbook.plans.inventory.coverage import (
    REMOTE_CHECKBOXES,
    compute_coverage,
    compute_statuses,
    was_given_remotely,
)
from visitbook.plans.inventory.imaging import with_imaging
from visitbook.plans.inventory.inventories import Inventories
from visitbook.protocol import (
    ADULT,
    FOUND,
    FREEZE_DATE,
    GRACE_DAYS,
    INSTRUMENTS,
    MISSING,
    YOUTH,
)
from visitbook.sources.snapshots import Snapshots
from visitbook.sources.tables import StudyTables

_NOT_EXPECTED_STATUSES = (protocol.NOT_EXPECTED, protocol.NOT_AT_THIS_AGE)


def _compute_missing_rates(
    coverage_df: DataFrame, study: str, report_date: datetime.date, grace_days: int
) -> DataFrame:
    is_visit = F.col("event").isin(*protocol.VISITS[study])
    due_df = coverage_df.filter(
        is_visit
        & F.isnotnull("site")
        & is_outside_grace_period("event_date", report_date, grace_days)
    )
    counts_df = count_where(
        due_df, ["site", "instrument"], total=True, missing=F.col("status") == MISSING
    )
    return counts_df.withColumn("pct_missing", percent("missing", "total"))


def adult_missingness_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    report_date: datetime.date = FREEZE_DATE,
    grace_days: int = GRACE_DAYS,
    inventory_date: datetime.date | None = None,
) -> DataFrame:
    """Report the missing data rate for adult visits by site and instrument, excluding visits in the grace period."""
    coverage_df = Inventories.of(spark, input_dir, output_dir, inventory_date).coverage(
        ADULT, INSTRUMENTS[ADULT]
    )
    rates_df = _compute_missing_rates(coverage_df, ADULT, report_date, grace_days)
    return Snapshots(spark, output_dir, report_date).report(
        rates_df, "adult_missingness"
    )


def youth_missingness_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    report_date: datetime.date = FREEZE_DATE,
    grace_days: int = GRACE_DAYS,
    inventory_date: datetime.date | None = None,
) -> DataFrame:
    """Report the missing rate of youth and parent data by site and instrument, excluding visits in the grace period.

    Youth instruments depend on age, so, unlike for adults, only expected data counts towards the total.
    """
    coverage_df = Inventories.of(spark, input_dir, output_dir, inventory_date).coverage(
        YOUTH, INSTRUMENTS[YOUTH]
    )
    rates_df = _compute_missing_rates(
        coverage_df.filter(~F.col("status").isin(*_NOT_EXPECTED_STATUSES)),
        YOUTH,
        report_date,
        grace_days,
    )
    return Snapshots(spark, output_dir, report_date).report(
        rates_df, "youth_missingness"
    )


def missing_worklist(spark: SparkSession, input_dir: str) -> DataFrame:
    """List tests that are marked as administered in a remote visit's summary but have no data, for site follow-up."""
    coverage_df = compute_coverage(
        StudyTables(spark, input_dir), ADULT, list(REMOTE_CHECKBOXES)
    )
    was_administered = any_of(
        (F.col("instrument") == name) & was_given_remotely(name)
        for name in REMOTE_CHECKBOXES
    )
    missing_df = coverage_df.filter(was_administered & (F.col("status") == MISSING))
    return missing_df.select(
        "subject",
        "instrument",
        "site",
        "event_date",
        "registration",
        "covid_summary_notes",
    )


def status_crosstab(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count found, missing, unexpected, refiled and excused data per study, site, event and instrument."""
    tables = StudyTables(spark, input_dir)
    keys = ["study", "site", "event", "instrument"]
    coverage_df = union_by_name(
        compute_coverage(tables, study, instruments).select(*keys, "status")
        for study, instruments in (
            (ADULT, protocol.ADULT_INSTRUMENTS),
            (YOUTH, protocol.YOUTH_TESTS),
        )
    )
    status = F.col("status")
    conditions = {
        "found": status == FOUND,
        "found_but": status == protocol.FOUND_UNEXPECTEDLY,
        "missing": status == MISSING,
        "not_expected": status.isin(*_NOT_EXPECTED_STATUSES),
        "elsewhere": status.startswith("SEE"),
    }
    return count_where(
        coverage_df.filter(F.isnotnull("site")),
        keys,
        **conditions,
        excused=~any_of(conditions.values())
    )


def coverage_by_age(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    report_date: datetime.date = FREEZE_DATE,
) -> DataFrame:
    """Count youth visits with and without a child or parent battery by age in years, for all and for imaged visits."""
    tables = StudyTables(spark, input_dir)
    events_df = with_imaging(
        compute_statuses(tables, YOUTH, ["battery", "battery_parent"]), tables
    )
    visits_df = events_df.filter(
        F.col("event").isin(*protocol.VISITS[YOUTH]) & F.isnotnull("event_age")
    )
    scopes = F.when(
        F.col("imaging") == protocol.STAGED, F.lit(["all", "imaged"])
    ).otherwise(F.lit(["all"]))
    scoped_df = visits_df.select(
        F.explode(scopes).alias("scope"),
        F.floor(round_half_even("event_age", 2)).alias("age_years"),
        F.lit(FOUND)
        .isin(F.col("status_battery"), F.col("status_battery_parent"))
        .alias("has_data"),
    )
    counts_df = count_where(
        scoped_df,
        ["scope", "age_years"],
        covered=F.col("has_data"),
        uncovered=~F.col("has_data"),
    )
    return Snapshots(spark, output_dir, report_date).report(
        counts_df, "coverage_by_age", split_by="scope"
    )
