"""A lost executor takes its shuffle output with it. Jobs must then come to the same result from retried tasks."""

import threading

import pytest

from tests.support import assert_matches_sql
from visitbook.plans.instruments.records import duplicate_report
from visitbook.plans.inventory.links import family_clusters
from visitbook.sql_checks import PACKAGE_FOLDER, SqlChecks

# Spark gives a stage up at its fourth failure in a row.
SHUFFLE_LOSS_COUNT = 3


@pytest.mark.parametrize(
    "job, seconds_between", [(family_clusters, 1.5), (duplicate_report, 0.5)]
)
def test_a_job_survives_lost_shuffle_output(
    spark, messy, no_broadcast, job, seconds_between
):
    environment = spark._jvm.org.apache.spark.SparkEnv.get()
    finished = threading.Event()

    def lose_output():
        for _ in range(SHUFFLE_LOSS_COUNT):
            if not finished.wait(seconds_between):
                environment.mapOutputTracker().removeOutputsOnExecutor(
                    environment.executorId()
                )

    losses = threading.Thread(target=lose_output)
    losses.start()
    try:
        assert_matches_sql(
            job(spark, messy), SqlChecks(PACKAGE_FOLDER).statement(job.__name__), messy
        )
    finally:
        finished.set()
        losses.join()
