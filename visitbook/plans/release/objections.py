"""The persisted list of retracted visits and subjects, which all later writers must exclude from publication.

Deleting rows from the files is not enough. They would be reintroduced by a release built from a previously approved
inventory, a dataset that filters by subject only, or a restored edition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitbook.functions.text import trim_whitespace
from visitbook.operators.columns import union_by_name
from visitbook.operators.joins import join_lookup, flag_matching_keys
from visitbook.plans.inventory.events import VISIT_KEY, get_withdrawn_visits
from visitbook.plans.inventory.roster import get_excluded_subjects
from visitbook.sources.snapshots import RETRACTION_TABLE_PATH, Snapshots
from visitbook.sources.stored_table import StoredTable
from visitbook.sources.tables import StudyTables
from visitbook.workspace import materialize


def visit_key() -> Column:
    """Combine subject and event into a struct join key, ``_visit``, which matches even when the event is null."""
    return F.struct(*VISIT_KEY).alias("_visit")


@dataclass(frozen=True)
class RetractionList:
    """The ``withdrawn`` visits and ``excluded`` subjects for an output directory."""

    withdrawn: DataFrame
    excluded: DataFrame

    @classmethod
    def lodge(cls, tables: StudyTables, snapshots: Snapshots) -> RetractionList:
        """Persist the current retractions for all dates. Overwriting the previous list unblocks reinstated subjects."""
        dfs_by_kind = {
            "withdrawn": get_withdrawn_visits(tables).distinct(),
            "excluded": get_excluded_subjects(tables),
        }
        _get_retraction_table(snapshots).replace(
            union_by_name(
                df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
            )
        )
        return cls.standing(snapshots)

    @classmethod
    def standing(cls, snapshots: Snapshots) -> RetractionList | None:
        """Load the latest persisted retraction list, or return ``None`` if there is none."""
        if not _get_retraction_table(snapshots).exists():
            return None
        retractions_df = _get_retraction_table(snapshots).read()
        withdrawn_df, excluded_df = (
            retractions_df.filter(F.col("kind") == kind)
            for kind in ("withdrawn", "excluded")
        )
        return cls(withdrawn_df.select(VISIT_KEY), excluded_df.select("subject"))

    def mark(self, visits_df: DataFrame) -> DataFrame:
        """Flag retracted visits in a ``must_go`` column, ignoring case and surrounding whitespace in subject ids."""
        normalized_df = visits_df.withColumns(
            {"typed": F.col("subject"), "subject": F.upper(trim_whitespace("subject"))}
        )
        flagged_df = flag_matching_keys(
            normalized_df, self.withdrawn, VISIT_KEY, "withdrawn"
        )
        flagged_df = flag_matching_keys(
            flagged_df, self.excluded, ["subject"], "excluded"
        )
        result_df = flagged_df.withColumns(
            {
                "subject": F.col("typed"),
                "must_go": F.col("withdrawn") | F.col("excluded"),
            }
        )
        return result_df.drop("typed", "withdrawn", "excluded")

    def remove_from(
        self, df: DataFrame, visit_counts_df: DataFrame | None = None
    ) -> tuple[DataFrame, int]:
        """Filter out retracted rows and return the remaining rows and the number removed.

        Retractions are checked per visit first, so ``df`` is only joined if there are rows to remove. The ``count``
        column of ``visit_counts_df`` must sum to each visit's row count. If omitted, the keys of ``df`` are counted.
        """
        visit_counts_df = (
            df.select(*VISIT_KEY, F.lit(1).alias("count"))
            if visit_counts_df is None
            else visit_counts_df
        )
        visits_df = materialize(
            visit_counts_df.groupBy(VISIT_KEY).agg(F.sum("count").alias("count"))
        )
        retracted_df = materialize(
            self.mark(visits_df).filter("must_go").select(visit_key(), "count")
        )
        removed_count = retracted_df.agg(F.sum("count")).first()[0]
        if not removed_count:
            return df, 0
        keyed_df = df.select("*", visit_key())
        key_counts_df = visits_df.select(visit_key(), "count")
        return (
            join_lookup(
                keyed_df,
                retracted_df.drop("count"),
                ["_visit"],
                "left_anti",
                key_counts_df,
            ).drop("_visit"),
            removed_count,
        )


def _get_retraction_table(snapshots: Snapshots) -> StoredTable:
    return StoredTable(snapshots.root / RETRACTION_TABLE_PATH, keys=())
