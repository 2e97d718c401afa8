"""Youth interviews and the mood supplements later added to some of them.

The table may have thousands of answer columns. They are packed into two array columns, ``mood`` and ``item``, at
scan time so that query plan size does not grow with the column count.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.basics import quoted, to_string_array
from visitbook.functions.ids import extract_interview_pin
from visitbook.functions.text import is_filled, contains_any_token
from visitbook.operators import overlay
from visitbook.operators.columns import (
    find_matching_columns,
    name_at,
    with_column_no_pushdown,
)
from visitbook.operators.profile import count_where, fill_missing_counts
from visitbook.plans.instruments.records import is_usable
from visitbook.protocol import SUPERSEDED_MARKER
from visitbook.sources.tables import StudyTables

ADULT_INTERVIEW_EVENTS = {"visit_1_arm_1": "V1", "visit_2_arm_1": "V2"}

INTERVIEW_KEY = ["pin", "patienttype"]
SUPPLEMENT_MARKER = "MOOD"
SUPPLEMENT_ONLY_NOTE = "Mood supplement only"


def answer_columns(interviews_df: DataFrame) -> dict[str, list[str]]:
    """Return the sorted answer column names for the ``mood`` and ``item`` groups."""
    return {
        group: find_matching_columns(interviews_df, [f"{group}_"])
        for group in ("mood", "item")
    }


def concat_answers(answers: Column) -> Column:
    """Join an array of answers into a pipe-delimited string, replacing nulls with empty strings."""
    return F.array_join(answers, "|", "")


def filter_usable_interviews(interviews_df: DataFrame) -> DataFrame:
    """Keep usable rows, add ``pin`` and ``is_supplement``, and fill null ``patienttype`` with an empty string."""
    is_valid = (
        is_usable("k_unusable")
        & is_filled("patientid")
        & ~contains_any_token("patientid", SUPERSEDED_MARKER)
    )
    return with_column_no_pushdown(
        interviews_df.filter(is_valid),
        "pin",
        extract_interview_pin("patientid", SUPPLEMENT_MARKER),
    ).withColumns(
        {
            "patienttype": F.coalesce("patienttype", F.lit("")),
            "is_supplement": contains_any_token("patientid", SUPPLEMENT_MARKER),
        }
    )


def merge_interview_supplements(interviews_df: DataFrame) -> DataFrame:
    """Return one packed row per pin and informant, overwriting the interview's mood answers with the supplement's.

    Row counts are reconciled eagerly in a pass over the key columns.
    """
    cols_by_group = answer_columns(interviews_df)
    answer_cols = {name for names in cols_by_group.values() for name in names}
    packed_df = interviews_df.select(
        *[quoted(name) for name in interviews_df.columns if name not in answer_cols],
        *[
            to_string_array(names).alias(group)
            for group, names in cols_by_group.items()
        ],
    )
    usable_df = filter_usable_interviews(packed_df)
    merged_df = overlay.overlay_supplements(
        usable_df, INTERVIEW_KEY, "is_supplement", "record_id", ["mood"]
    )
    overlay.check_overlay(usable_df, merged_df, INTERVIEW_KEY, "is_supplement")
    is_supplement_only = F.col("origin") == overlay.SUPPLEMENT
    return merged_df.withColumns(
        {
            "patientid": F.when(is_supplement_only, F.col("pin")).otherwise(
                F.col("patientid")
            ),
            "additionalinfo": F.when(
                is_supplement_only, SUPPLEMENT_ONLY_NOTE
            ).otherwise(F.col("additionalinfo")),
        }
    )


def interview_supplement_overlay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge each mood supplement into its interview. Unmatched supplements are kept and noted in ``additionalinfo``."""
    merged_df = merge_interview_supplements(
        StudyTables(spark, input_dir)["youth_interviews"]
    )
    return merged_df.select(
        *INTERVIEW_KEY,
        "origin",
        "record_id",
        "patientid",
        "dateofinterview",
        "additionalinfo",
        concat_answers(F.col("mood")).alias("mood_answers"),
        concat_answers(F.col("item")).alias("item_answers"),
    )


def overlay_blank_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count blanks per answer column before and after the merge, to verify that only mood columns changed."""
    interviews_df = StudyTables(spark, input_dir)["youth_interviews"]
    cols_by_group = answer_columns(interviews_df)
    answer_cols = [*cols_by_group["mood"], *cols_by_group["item"]]
    matched_df = merge_interview_supplements(interviews_df).filter(
        F.col("origin") == overlay.BOTH
    )
    matched_df = matched_df.select(
        F.concat("mood_before", "item").alias("before"),
        F.concat("mood", "item").alias("after"),
    )
    exploded_df = matched_df.select(
        "after", F.posexplode("before").alias("position", "value")
    ).select(
        "position",
        is_filled("value").alias("had"),
        is_filled(F.get("after", F.col("position"))).alias("has"),
    )
    had_value, has_value = F.col("had"), F.col("has")
    counts_df = count_where(
        exploded_df,
        ["position"],
        blanks_before=~had_value,
        blanks_after=~has_value,
        filled=has_value & ~had_value,
        emptied=had_value & ~has_value,
    )
    return fill_missing_counts(
        counts_df.withColumn("column_name", name_at(answer_cols)).drop("position"),
        "column_name",
        answer_cols,
    )
