"""Reports that explain how each status was derived and where missing data may be found."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.basics import nulls_last_key
from visitbook.functions.ids import strip_id_suffix, tail
from visitbook.operators.columns import union_by_name
from visitbook.operators.groups import first_per_key
from visitbook.operators.joins import join_lookup
from visitbook.plans.instruments.battery import summarize_battery_pins
from visitbook.plans.inventory.coverage import (
    compute_corrected_coverage,
    compute_coverage_with_reasons,
    compute_statuses,
)
from visitbook.plans.inventory.events import VISIT_KEY
from visitbook.plans.inventory.links import get_cross_study_aliases
from visitbook.protocol import (
    ADULT,
    ALL_VISITS,
    MISSING,
    STATUSES,
    STUDIES,
    STATUSES_WITH_DATA,
    YOUTH,
)
from visitbook.sources.tables import StudyTables

# Maps each study to the battery instrument and id column used for a person enrolled in both studies.
_ALIAS_ROLES = {
    ADULT: ("battery", "subject"),
    YOUTH: ("battery_parent", "parent_at_visit"),
}


def status_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the rule or correction that last changed each status in both inventories.

    ``reason`` is null where the status only reflects whether data was found.
    """
    tables = StudyTables(spark, input_dir)
    columns = ["study", "subject", "sub_event", "instrument", "status", "reason"]
    return union_by_name(
        compute_coverage_with_reasons(tables, study).select(columns)
        for study in STUDIES
    )


def correction_effects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit the status corrections by comparing each corrected status with the rule-based status.

    A correction can become stale when data arrives late. The ``verdict`` is ``no_effect``, ``unknown_status``
    (misspelt status), ``claims_data`` (no data exists), ``hides_data`` (the rules would release the data) or ``ok``.
    """
    tables = StudyTables(spark, input_dir)
    columns = ["study", "subject", "sub_event", "instrument", "by_rules"]
    status = F.col("status")
    verdict = (
        F.when(status == F.col("by_rules"), "no_effect")
        .when(~status.isin(*STATUSES), "unknown_status")
        .when(status.isin(*STATUSES_WITH_DATA) & ~F.col("found"), "claims_data")
        .when(
            ~status.isin(*STATUSES_WITH_DATA)
            & F.col("by_rules").isin(*STATUSES_WITH_DATA),
            "hides_data",
        )
        .otherwise("ok")
    ).alias("verdict")
    return union_by_name(
        compute_corrected_coverage(tables, study).select(*columns, status, verdict)
        for study in STUDIES
    )


def batteries_under_alias(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find missing batteries that may be recorded under the person's id in the other study.

    An adult who is also the parent of an enrolled child often takes the battery once for both studies. For each of
    their missing batteries, this returns the pin, under any of their other ids, that was finished closest to the
    visit date, so that a curator can enter a ``SEE DOUBLE`` correction.
    """
    tables = StudyTables(spark, input_dir)

    def find_missing(study: str) -> DataFrame:
        instrument, id_col = _ALIAS_ROLES[study]
        missing_df = compute_statuses(tables, study, [instrument]).filter(
            F.col(f"status_{instrument}") == MISSING
        )
        return missing_df.selectExpr(
            *VISIT_KEY,
            f"'{instrument}' AS instrument",
            "study",
            f"{id_col} AS id",
            "event_date",
        )

    stack_expr = f"stack(2, '{ADULT}', adult_id, youth_id, '{YOUTH}', youth_id, adult_id) AS (study, id, alias_id)"
    aliases_df = get_cross_study_aliases(tables).dropna().selectExpr(stack_expr)
    summary_df = summarize_battery_pins(tables["battery_scores"]).filter(
        tail("pin").isin(*ALL_VISITS)
    )
    pins_df = summary_df.select(
        strip_id_suffix("pin").alias("alias_id"),
        F.col("pin").alias("alias_pin"),
        "first_finished",
    )
    alias_pins_df = join_lookup(aliases_df, pins_df, ["alias_id"], "inner")
    candidates_df = join_lookup(
        union_by_name(map(find_missing, STUDIES)),
        alias_pins_df,
        ["study", "id"],
        "inner",
    )
    gaps_df = candidates_df.withColumn(
        "days_apart", F.abs(F.datediff("first_finished", "event_date")).cast("long")
    )
    order_by = [nulls_last_key("days_apart"), "alias_pin"]
    return first_per_key(
        gaps_df, [*VISIT_KEY, "instrument"], order_by, ["alias_pin", "days_apart"]
    )
