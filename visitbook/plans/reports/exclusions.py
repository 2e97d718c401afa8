"""Reports on visits that the scan team, the ethics office or the roster maintainers want excluded from a release.

Each group maintains its own list in its own format; the ``reviewer`` column identifies an entry's source list.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook import protocol
from visitbook.functions.basics import null_as_false
from visitbook.functions.ids import classify_by_substring, strip_id_suffix
from visitbook.functions.numbers import read_number, round_half_even
from visitbook.functions.text import concat_non_blank, contains_any_token, tidy
from visitbook.operators.profile import count_where, crosstab
from visitbook.plans.inventory.corrections import with_latest_correction
from visitbook.plans.inventory.events import VISIT_KEY
from visitbook.plans.inventory.inventories import Inventories
from visitbook.protocol import (
    ADULT,
    BEHAVIORAL_ONLY,
    FREEZE_DATE,
    ID_PREFIXES,
    STAGED,
    YOUTH,
)
from visitbook.sources.snapshots import Snapshots
from visitbook.sources.tables import StudyTables
from visitbook.workspace import materialize

SCAN, ETHICS, ROSTER = LISTS = ("scan", "ethics", "roster")
_ETHICS_SHEETS = ("board", "release")
_VOTE_COUNTS = {"one_vote": 1, "two_votes": 2, "three_votes": 3}


def _normalize_exclusions(tables: StudyTables) -> DataFrame:
    """Return one row per list, subject and event. Entries that do not specify a visit default to V1."""
    reviewer = F.col("reviewer")
    entry = F.col("entry")
    # Keep the full id of a superseded visit, so that it does not exclude the visit that replaced it.
    is_superseded = (reviewer == ROSTER) & contains_any_token(
        entry, protocol.SUPERSEDED_MARKER
    )
    entries_df = (
        tables["exclusion_lists"]
        .filter(reviewer.isin(*LISTS))
        .withColumns(
            {
                "subject": tidy(
                    F.when(is_superseded, entry).otherwise(
                        F.substring_index(strip_id_suffix(entry), "(", 1)
                    )
                ),
                "event": F.when(
                    (reviewer == ETHICS) & entry.contains("V2"), "V2"
                ).otherwise("V1"),
            }
        )
    )

    def first_value(name: str, sheet: str | None = None) -> Column:
        return F.min_by(
            name,
            (
                F.when(F.col("sheet") == sheet, F.col("row_no"))
                if sheet
                else F.col("row_no")
            ),
        )

    ethics_texts = [
        first_value(name, sheet)
        for sheet in _ETHICS_SHEETS
        for name in ("reason", "more_info")
    ]
    reason = (
        F.when(reviewer == SCAN, tidy(first_value("reason")))
        .when(reviewer == ROSTER, tidy(first_value("entry")))
        .otherwise(concat_non_blank("...", *ethics_texts))
    )
    merged_df = (
        entries_df.filter(F.isnotnull("subject"))
        .groupBy("reviewer", *VISIT_KEY)
        .agg(
            reason.alias("reason"),
            read_number(first_value("age")).alias("age"),
            F.count("*").alias("entries"),
        )
    )
    reinstated_df = tables.corrections("reinstate").select(
        F.lit(ROSTER).alias("reviewer"), "subject"
    )
    return merged_df.join(
        reinstated_df.distinct(), ["reviewer", "subject"], "left_anti"
    )


def _count_exclusion_votes(inventories: Inventories) -> DataFrame:
    """Return every visit in an inventory or exclusion list, with its exclusion votes and whether it is releasable."""
    tables = inventories.tables
    reasons = {
        f"{name}_reason": F.max(F.when(F.col("reviewer") == name, F.col("reason")))
        for name in LISTS
    }
    exclusions_df = (
        _normalize_exclusions(tables)
        .groupBy(VISIT_KEY)
        .agg(
            F.count("*").alias("votes"),
            F.max(F.when(F.col("reviewer") == ROSTER, F.col("age"))).alias(
                "listed_age"
            ),
            *[reason.alias(name) for name, reason in reasons.items()],
        )
    )
    inventory_df = inventories.visits_in_person().withColumn(
        "in_inventory", F.lit(True)
    )
    visits_df = with_latest_correction(
        inventory_df.join(exclusions_df, VISIT_KEY, "full"), tables, "note"
    )
    is_candidate = null_as_false(F.col("imaging").isin(STAGED, BEHAVIORAL_ONLY))
    return visits_df.select(
        *VISIT_KEY,
        classify_by_substring(
            "subject", {ID_PREFIXES[YOUTH]: YOUTH, ID_PREFIXES[ADULT]: ADULT}, "pilot"
        ).alias("study"),
        F.isnotnull("in_inventory").alias("in_inventory"),
        "imaging",
        "votes",
        *reasons,
        is_candidate.alias("release_candidate"),
        (is_candidate & F.isnull("votes")).alias("releasable"),
        round_half_even(F.coalesce("event_age", "listed_age"), 1).alias("age"),
        "note",
    )


def exclusion_lists_normalize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize the three exclusion lists to one row per list, subject and visit, with a reason."""
    return _normalize_exclusions(StudyTables(spark, input_dir))


def exclusion_review(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
    inventory_date: datetime.date | None = None,
) -> DataFrame:
    """Join the exclusion lists to the inventories and report each visit's exclusion votes and reasons.

    A ``release_candidate`` is staged for imaging or behavioural only; it is ``releasable`` if it is not on any list.
    """
    votes_df = _count_exclusion_votes(
        Inventories.of(spark, input_dir, output_dir, inventory_date)
    )
    return Snapshots(spark, output_dir, snapshot_date).report(
        votes_df, "exclusion_votes"
    )


def release_breakdown(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
    inventory_date: datetime.date | None = None,
) -> DataFrame:
    """Count candidates, releasable visits and votes per study and visit, and write them as crosstabs."""
    candidate = F.col("release_candidate")
    behavior_only = F.col("imaging").eqNullSafe(BEHAVIORAL_ONLY)
    metrics = {
        "candidates": candidate,
        "imaged_candidates": candidate & ~behavior_only,
        "behavior_only": behavior_only,
    }
    vote_flags = {name: F.col("votes") == count for name, count in _VOTE_COUNTS.items()}
    visits_df = _count_exclusion_votes(
        Inventories.of(spark, input_dir, output_dir, inventory_date)
    )
    counts_df = materialize(
        count_where(
            visits_df,
            ["study", "event"],
            visits=True,
            **metrics,
            releasable=F.col("releasable"),
            **vote_flags,
        )
    )
    Snapshots(spark, output_dir, snapshot_date).write_all(
        vote_counts=counts_df.select("study", "event", *vote_flags),
        **{
            f"{name}_by_visit": crosstab(
                counts_df, "study", "event", protocol.IN_PERSON_VISITS, name
            )
            for name in metrics
        },
    )
    return counts_df
