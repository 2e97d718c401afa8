"""Build a codebook for the open tier, so analysts can see what is available before requesting the data."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.basics import typed_literal
from visitbook.operators.columns import union_by_name
from visitbook.operators.profile import value_counts
from visitbook.plans.inventory.inventories import Inventories
from visitbook.plans.release import databases, interviews
from visitbook.protocol import ADULT, CHILD, FREEZE_DATE, PARENT, TEEN, YOUTH
from visitbook.sources.snapshots import OPEN, Snapshots

# Maps each data dictionary dataset with coded answers to its release dataset builder and the part to read.
_CODED_DATASETS = {
    ADULT: (databases.adult_export_dataset, ADULT),
    CHILD: (databases.child_teen_dataset, CHILD),
    TEEN: (databases.child_teen_dataset, TEEN),
    PARENT: (databases.parent_dataset, YOUTH),
    "adult_interview": (interviews.adult_interviews_dataset, ADULT),
    "youth_interview": (interviews.youth_interviews_dataset, YOUTH),
}


def release_codebook(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
    inventory_date: datetime.date | None = None,
) -> DataFrame:
    """Count the answers to every single-choice question in the open tier, with their data dictionary labels.

    Blank cells are counted under a null ``code``. Any other code without a ``label`` is missing from the dictionary.
    """
    inventories = Inventories.of(
        spark, input_dir, output_dir, inventory_date
    ).for_admitting()
    snapshots = Snapshots(spark, output_dir, snapshot_date)

    def count_answers(dataset: str) -> DataFrame:
        build_dataset, part = _CODED_DATASETS[dataset]
        open_df = build_dataset(inventories).bound_by(snapshots).files(part, OPEN)
        fields = inventories.tables.dictionary.describe(dataset, open_df.columns)
        labels = {
            name: field.labels
            for name, field in fields.items()
            if field.kind == "radio"
        }
        label = typed_literal(labels, "map<string,map<string,string>>")[
            F.col("column_name")
        ][F.col("value")]
        counts_df = value_counts(open_df, [], list(labels)).withColumns(
            {"dataset": F.lit(dataset), "label": label}
        )
        return counts_df.selectExpr(
            "dataset", "column_name", "value AS code", "label", "count AS row_count"
        )

    return snapshots.report(
        union_by_name(map(count_answers, _CODED_DATASETS)), "codebook"
    )
