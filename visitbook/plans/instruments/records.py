"""Data quality checks for the cognitive, task and q instruments. Each should have one record per subject and visit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.numbers import read_number
from visitbook.functions.text import (
    is_filled,
    contains_any_token,
    tidy,
    trim_whitespace,
)
from visitbook.operators.groups import find_duplicate_rows
from visitbook.operators.profile import compute_filter_funnel
from visitbook.protocol import SUPERSEDED_MARKER
from visitbook.sources.tables import StudyTables

SOURCES = ("cognitive", "task", "q")


def is_usable(flag_col: str = "unusable") -> Column:
    """Check that the record is not flagged as unusable. A blank flag evaluates to true."""
    return ~read_number(flag_col).eqNullSafe(1)


def is_confirmed_usable(flag_col: str = "unusable") -> Column:
    """Check that the record's unusable flag is explicitly 0. A blank flag evaluates to false."""
    return read_number(flag_col).eqNullSafe(0)


def is_superseded() -> Column:
    """Check whether ``cc`` or ``subject_id`` marks the record as superseded by a repeat visit."""
    return F.col("cc").eqNullSafe(f"_{SUPERSEDED_MARKER}") | contains_any_token(
        "subject_id", SUPERSEDED_MARKER
    )


def cleaning_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the records retained and dropped at each cleaning step, per instrument."""
    filters = {
        "usable": is_usable(),
        "not_cc": ~is_superseded(),
        "identified": is_filled("subject_id") & is_filled("visit"),
    }
    records_df = StudyTables(spark, input_dir)["test_records"]
    return compute_filter_funnel(
        records_df,
        "source",
        filters,
        [trim_whitespace("subject_id"), trim_whitespace("visit")],
    )


def duplicate_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all usable records for visits entered more than once, distinguishing exact duplicates from conflicts."""
    records_df = StudyTables(spark, input_dir)["test_records"].filter(is_usable())
    content = F.struct(*[name for name in records_df.columns if name != "row_no"])
    keyed_df = records_df.withColumn("content", content).withColumns(
        {"subject": tidy("subject_id"), "visit": tidy("visit")}
    )
    return find_duplicate_rows(
        keyed_df, ["source", "subject", "visit"], "row_no", F.col("content")
    )
