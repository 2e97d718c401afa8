"""Check that every job with a ``.sql`` file matches DuckDB's result for that query on dirty input data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_formatted_plan
from visitbook.cli import get_study_jobs
from visitbook.sql_checks import PACKAGE_FOLDER, SqlChecks

SQL_CHECKS = SqlChecks(PACKAGE_FOLDER)
JOBS = {name: job for name, job in get_study_jobs().items() if name in SQL_CHECKS}


def _check_job(spark, name, folder):
    result_df = JOBS[name](spark, folder)
    assert_matches_sql(result_df, SQL_CHECKS.statement(name), folder)
    plan = get_formatted_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
        if node in plan
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark, messy):
    """Return a future per selected test. Checks run concurrently because query planning dominates small jobs."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    sessions = {
        "test_job_matches_its_sql": spark,
        "test_job_matches_its_sql_without_broadcasts": no_broadcast_session,
    }
    selected_tests = [
        item for item in request.session.items if item.originalname in sessions
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            item.name: pool.submit(
                _check_job,
                sessions[item.originalname],
                item.callspec.params["name"],
                messy,
            )
            for item in selected_tests
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_its_sql(request, outcomes, name):
    outcomes[request.node.name].result()
