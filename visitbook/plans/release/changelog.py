"""Report the changes between a planned release and an earlier one."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.operators.columns import union_by_name
from visitbook.operators.joins import join_lookup
from visitbook.plans.inventory.events import VISIT_KEY
from visitbook.plans.inventory.inventories import Inventories
from visitbook.plans.release.whole import CUTS, per_tier
from visitbook.protocol import FREEZE_DATE, LAST_RELEASE_DATE, STUDIES
from visitbook.sources.snapshots import Snapshots
from visitbook.workspace import materialize, run_concurrently

_KEY = ["dataset", "tier", *VISIT_KEY]
_ROW_COUNT_COLUMNS = ["old_rows", "new_rows"]


def _count_planned_visit_rows(inventories: Inventories) -> DataFrame:
    """Return rows whose ``row_count`` sums to each visit's row count in the planned release, per dataset and tier."""

    def get_visit_counts(name: str) -> DataFrame:
        if name == "inventories":
            return inventories.visits(*STUDIES).selectExpr(
                f"'{name}' AS dataset", *VISIT_KEY, "1L AS row_count"
            )
        return CUTS[name](inventories).visits()

    return per_tier(
        union_by_name(
            run_concurrently(
                inventories.tables.spark,
                [partial(get_visit_counts, name) for name in CUTS],
            )
        )
    )


def find_changed_visits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return visits whose total ``row_count`` differs between releases, per dataset and tier. Matching is null-safe."""
    count_dfs = [
        df.selectExpr(*_KEY, f"row_count AS {name}")
        for df, name in zip((old_df, new_df), _ROW_COUNT_COLUMNS)
    ]
    totals = [F.sum(name).alias(name) for name in _ROW_COUNT_COLUMNS]
    visits_df = materialize(
        union_by_name(count_dfs)
        .groupBy(_KEY)
        .agg(*totals)
        .fillna(0, _ROW_COUNT_COLUMNS)
    )
    visits_df = visits_df.withColumn("holder", F.struct("dataset", "tier", "subject"))

    subject_change = F.when(F.sum("old_rows") == 0, "subject_added").when(
        F.sum("new_rows") == 0, "subject_removed"
    )
    subjects_df = (
        visits_df.groupBy("holder")
        .agg(subject_change.alias("of_subject"))
        .filter(F.isnotnull("of_subject"))
    )
    visit_change = F.when(F.col("old_rows") == 0, "visit_added").when(
        F.col("new_rows") == 0, "visit_removed"
    )
    change = F.coalesce("of_subject", visit_change, F.lit("rows_changed")).alias(
        "change"
    )
    return join_lookup(
        visits_df.filter("old_rows != new_rows"), subjects_df, ["holder"]
    ).select(*_KEY, change, *_ROW_COUNT_COLUMNS)


def release_changelog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
    inventory_date: datetime.date | None = None,
    earlier_date: datetime.date = LAST_RELEASE_DATE,
) -> DataFrame:
    """List the subjects and visits that a release would add or remove, or whose row count it would change.

    The baseline is the ``earlier_date`` release in ``published_rows``. Cell values are not compared, and nothing
    is published. Writes the ``release_changes`` and ``release_change_summary`` reports.
    """
    inventories = Inventories.of(
        spark, input_dir, output_dir, inventory_date
    ).for_admitting()
    snapshots = Snapshots(spark, output_dir, snapshot_date)
    published_df = inventories.tables["published_rows"].filter(
        F.col("snapshot_date") == earlier_date
    )
    changes_df = find_changed_visits(
        published_df.withColumn("row_count", F.lit(1)),
        _count_planned_visit_rows(inventories),
    )
    changes_df = snapshots.report(changes_df, "release_changes")
    summary_df = changes_df.groupBy("dataset", "tier", "change").agg(
        F.count_distinct("subject").alias("subjects"),
        F.count("*").alias("visits"),
        *[F.sum(name).alias(name) for name in _ROW_COUNT_COLUMNS],
    )
    snapshots.write(summary_df, "release_change_summary")
    return changes_df
