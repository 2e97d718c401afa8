"""Manual visit-level corrections maintained by the curators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.operators.joins import join_lookup, flag_matching_keys
from visitbook.plans.inventory.events import VISIT_KEY, build_event_spine
from visitbook.sources.tables import StudyTables
from visitbook.workspace import materialize

# Correction kinds that only take effect if the visit exists in the inventory.
_KINDS_REQUIRING_VISIT = ("status", "imaging", "parent_pin", "redact")


def with_latest_correction(
    visits_df: DataFrame, tables: StudyTables, kind: str
) -> DataFrame:
    """Add each visit's latest non-null correction value of the given ``kind``, in a column named after that kind."""
    corrections_df = tables.corrections(kind).filter(F.isnotnull("new_value"))
    return visits_df.join(
        corrections_df.groupBy(VISIT_KEY).agg(F.max_by("new_value", "seq").alias(kind)),
        VISIT_KEY,
        "left",
    )


def stale_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    """List no-op corrections: those that reference an unknown subject or event, or duplicate an earlier correction."""
    tables = StudyTables(spark, input_dir)
    visits_df = materialize(build_event_spine(tables).select(VISIT_KEY))
    corrections_df = tables.corrections(*_KINDS_REQUIRING_VISIT)
    corrections_df = corrections_df.withColumn(
        "content", F.struct(*[name for name in corrections_df.columns if name != "seq"])
    )
    flagged_df = join_lookup(
        corrections_df,
        corrections_df.groupBy("content").agg(F.min("seq").alias("first_seq")),
        ["content"],
    )
    flagged_df = flag_matching_keys(flagged_df, visits_df, ["subject"], "known_subject")
    flagged_df = flag_matching_keys(flagged_df, visits_df, VISIT_KEY, "known_event")
    problem = (
        F.when(~F.col("known_subject"), "unknown_subject")
        .when(~F.col("known_event"), "unknown_event")
        .when(F.col("seq") > F.col("first_seq"), "repeat")
    )
    return flagged_df.select(
        "seq", "kind", "subject", "event", problem.alias("problem")
    ).filter(F.isnotnull("problem"))
