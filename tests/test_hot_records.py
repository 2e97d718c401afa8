"""Data skew test: one record holds most of the adult export's rows, all with event names missing from the calendar."""

import pytest
from pyspark.sql import functions as F

from tests.support import get_formatted_plan, collect_sorted_rows
from visitbook.operators import joins
from visitbook.plans.inventory.events import SPINE_COLUMNS, build_adult_event_rows
from visitbook.sources.tables import StudyTables

ROW_COUNT = 600


def test_roster_join_spreads_hot_key_across_partitions(
    spark, study, request, monkeypatch
):
    join_results = []
    for record_id in (1, 2):
        baseline = {
            "event_name": "visit_1_arm_1",
            "subject_id": f"SYA000000{record_id}",
            "visit": "1",
        }
        study.add("adult_export", record_id=record_id, **baseline)
    for i in range(ROW_COUNT):
        study.add("adult_export", record_id=1, event_name=f"unlisted_{i}")
    tables = StudyTables(spark, study.write())
    broadcast_rows = collect_sorted_rows(
        build_adult_event_rows(tables).select(SPINE_COLUMNS)
    )

    def spy_join_lookup(*args):
        join_results.append(joins.join_lookup(*args))
        return join_results[-1]

    request.getfixturevalue("no_broadcast")
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 50)
    monkeypatch.setattr("visitbook.plans.inventory.events.join_lookup", spy_join_lookup)
    assert (
        collect_sorted_rows(build_adult_event_rows(tables).select(SPINE_COLUMNS))
        == broadcast_rows
        and len(broadcast_rows) == ROW_COUNT + 2
    )
    partition_counts = join_results[0].groupBy(F.spark_partition_id()).count()
    assert (
        "Broadcast" not in get_formatted_plan(partition_counts)
        and max(row["count"] for row in partition_counts.collect()) < ROW_COUNT * 0.6
    )
