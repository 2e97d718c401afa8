"""Referential integrity checks for records with no inventory match and subjects found in only one database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.basics import null_as_false
from visitbook.functions.ids import clean_pin, strip_id_suffix, is_flagged
from visitbook.functions.text import tidy, trim_whitespace
from visitbook.operators.columns import with_column_no_pushdown
from visitbook.operators.joins import (
    anti_join_keys,
    join_lookup,
    semi_join_keys,
    flag_matching_keys,
    join_indicator,
)
from visitbook.operators.profile import count_where
from visitbook.plans.inventory.events import (
    VISIT_KEY,
    build_event_spine,
    get_withdrawn_visits,
)
from visitbook.plans.inventory.imaging import count_staged_sessions
from visitbook.plans.inventory.parents import get_known_ids
from visitbook.plans.inventory.presence import compute_presence
from visitbook.plans.inventory.roster import (
    get_baseline_rows,
    get_excluded_subjects,
    get_flagged_ids,
)
from visitbook.protocol import CHILD, PARENT, STUDIES, YOUTH
from visitbook.sources.tables import StudyTables
from visitbook.workspace import materialize


def orphan_subjects(spark: SparkSession, input_dir: str) -> DataFrame:
    """List ids that have usable instrument data but are not in the inventories, with the affected events.

    Parents take the battery but no other instrument, so a parent id only counts as known for the battery.
    """
    tables = StudyTables(spark, input_dir)
    is_known = F.col("is_subject") | (
        F.col("is_parent") & (F.col("instrument") == "battery")
    )
    presence_df = join_lookup(
        compute_presence(tables),
        get_known_ids(tables).withColumnRenamed("id", "subject"),
        ["subject"],
    )
    events = F.array_join(F.sort_array(F.collect_list("event")), ",")
    orphans_df = (
        presence_df.filter(~null_as_false(is_known))
        .groupBy("instrument", "subject")
        .agg(events.alias("events"))
    )
    flagged_df = flag_matching_keys(
        orphans_df, get_flagged_ids(tables, *STUDIES), ["subject"], "flagged"
    )
    return flagged_df.select("instrument", "subject", "events", "flagged")


def orphan_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """List known subjects' instrument data and scans for events that are missing from the inventories."""
    tables = StudyTables(spark, input_dir)
    visits_df = materialize(build_event_spine(tables).select(VISIT_KEY))
    scans_df = count_staged_sessions(tables).selectExpr(
        "'scan' AS instrument", *VISIT_KEY
    )
    records_df = compute_presence(tables).select(scans_df.columns).unionByName(scans_df)
    orphans_df = semi_join_keys(
        anti_join_keys(records_df, visits_df, VISIT_KEY), visits_df, ["subject"]
    )
    return flag_matching_keys(
        orphans_df, get_withdrawn_visits(tables), VISIT_KEY, "withdrawn"
    ).select(*scans_df.columns, "withdrawn")


def flagged_subject_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the instrument rows still stored for each withdrawn or excluded subject."""
    tables = StudyTables(spark, input_dir)
    subjects_df = get_excluded_subjects(tables)
    sources = {
        "item_rows": ("battery_items", strip_id_suffix(clean_pin("pin"))),
        "score_rows": ("battery_scores", strip_id_suffix(clean_pin("pin"))),
        "test_rows": ("test_records", trim_whitespace(strip_id_suffix("subject_id"))),
    }
    for name, (table, subject) in sources.items():
        counts_df = (
            with_column_no_pushdown(tables[table], "subject", subject)
            .groupBy("subject")
            .agg(F.count("*").alias(name))
        )
        subjects_df = subjects_df.join(counts_df, "subject", "left")
    return subjects_df.fillna(0)


def parent_child_roster_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each child's records in the child and parent databases to detect typos and duplicates."""
    is_child = F.col("source_db") == CHILD
    is_parent = F.col("source_db") == PARENT
    child_id = F.when(is_child, F.col("subject_id")).when(is_parent, F.col("child_id"))
    baseline_df = get_baseline_rows(StudyTables(spark, input_dir), YOUTH).withColumn(
        "subject", tidy(child_id)
    )
    unflagged_df = baseline_df.filter(~is_flagged("subject"))
    counts_df = count_where(
        unflagged_df, ["subject"], child_records=is_child, parent_records=is_parent
    )
    side = join_indicator(
        F.col("child_records") > 0,
        F.col("parent_records") > 0,
        ("both", "child_only", "parent_only"),
    )
    return counts_df.select(
        "subject", side.alias("side"), "child_records", "parent_records"
    )
