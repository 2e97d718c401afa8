"""However the uploads are cut and wherever a run stops, the streams end with the figures of the whole table."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.people import answer
from tests.support import assert_matches_sql, assert_rows_equal, capture_plan_nodes
from visitbook.sources.folders import Folder
from visitbook.sources.stored_table import BatchTable, StoredTable
from visitbook.sql_checks import PACKAGE_FOLDER, SqlChecks
from visitbook.streaming.items import get_answers_table, stream_item_intake
from visitbook.streaming.scores import (
    stream_battery_presence,
    stream_daily_site_activity,
)


@pytest.fixture
def run_with_a_stop(spark, messy, tmp_path, output, configure):
    """Feed a job three shuffled files. The run on the second stops after its write, before Spark notes the batch."""
    configure({"spark.sql.shuffle.partitions": 2})

    def run(job, table, sink, write):
        rows = pq.read_table(f"{messy}/{table}.parquet")
        order = random.Random(5).sample(range(len(rows)), len(rows))
        landing = tmp_path / "landing" / f"{table}.parquet"
        landing.mkdir(parents=True)

        def upload(part):
            pq.write_table(
                rows.take(order[part::3]), landing / f"upload-{part}.parquet"
            )

        def catch_up():
            return job(spark, str(landing.parent), str(output), bytes_per_batch=1)

        def write_then_stop(*arguments):
            write(*arguments)
            raise RuntimeError("stopped for the test")

        assert catch_up().count() == 0
        upload(0)
        catch_up()
        upload(1)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(sink, write.__name__, write_then_stop)
            catch_up()
        upload(2)
        result = catch_up()
        assert_matches_sql(
            result, SqlChecks(PACKAGE_FOLDER).statement(job.__name__), messy
        )
        return result, len(rows)

    return run


def test_presence_counts_or_sets_aside_every_row_once(spark, run_with_a_stop, output):
    presence, total = run_with_a_stop(
        stream_battery_presence, "battery_scores", StoredTable, StoredTable.upsert
    )
    set_aside = spark.read.parquet(str(output / "tables" / "unplaced_scores")).count()
    assert (
        set_aside > 0
        and set_aside + presence.groupBy().sum("row_count").first()[0] == total
    )


def test_late_rows_count_on_their_own_day(run_with_a_stop):
    run_with_a_stop(
        stream_daily_site_activity, "battery_scores", StoredTable, StoredTable.upsert
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_each_answer_is_stored_once_on_its_shelf(
    spark, run_with_a_stop, output, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    run_with_a_stop(stream_item_intake, "battery_items", BatchTable, BatchTable.append)
    answers = get_answers_table(Folder(spark, output)).read()
    assert answers.count() == answers.drop("uploaded_at").distinct().count()
    shelves = set(map(tuple, answers.select("outcome", "shelf").distinct().collect()))
    assert shelves == {
        ("accepted", "accepted"),
        ("bad_pin", "quarantine"),
        ("no_test", "quarantine"),
    }


def test_a_backlog_of_answers_is_shuffled_once_and_written_once_without_a_sort(
    spark, study, output
):
    for item_id in ("a", "a", "b", " "):
        answer(study, "SYA0000001_V1", item_id)
    folder, results = study.write(), []
    steps = capture_plan_nodes(
        spark, lambda: results.append(stream_item_intake(spark, folder, str(output)))
    )
    assert_rows_equal(
        results[0], [("adult", "1", "accepted", 3, 2), ("adult", "1", "no_test", 1, 1)]
    )
    assert sum(step.startswith("Exchange") and "pin#" in step for step in steps) == 1
    assert (
        sum(
            "InsertIntoHadoopFsRelationCommand" in step and "digest" in step
            for step in steps
        )
        == 1
    )
    assert not [step for step in steps if step.startswith("Sort")]
