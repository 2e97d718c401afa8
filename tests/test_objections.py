"""Check that retracted rows are excluded from all later releases. All subjects and scores are synthetic."""

from datetime import date

import pytest

from tests.people import V2, adult, describe, score
from tests.support import assert_rows_equal, get_formatted_plan, read_csv_rows
from visitbook.operators import joins
from visitbook.plans.release.objections import RetractionList
from visitbook.protocol import FREEZE_DATE
from visitbook.sources.snapshots import Snapshots
from visitbook.sources.tables import StudyTables
from visitbook.workspace import materialize

LATER_DATE = date(2023, 1, 1)


def read_visit_keys(folder):
    return {
        (row["subject"], row["event"])
        for row in read_csv_rows(folder)
        if "subject" in row
    }


@pytest.fixture
def objections(spark, study, output):
    snapshots = Snapshots(spark, str(output), FREEZE_DATE)
    assert RetractionList.standing(snapshots) is None
    adult(study, 1, "SYA2_withdrawn")
    study.add("corrections", kind="withdraw", subject="SYA1", event="V2")
    RetractionList.lodge(StudyTables(spark, study.write()), snapshots)
    return RetractionList.standing(snapshots.on(LATER_DATE))


def test_retraction_handles_hot_keys_null_keys_and_column_name_collisions(
    spark, objections, no_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 50)
    schema = "typed string, subject string, event string, count int"
    retained_rows = [("a", "SYA1", "V1", 7)] * 300 + [
        ("b", "SYA1", None, 7),
        ("c", None, "V2", 7),
    ]
    retracted_rows = [("d", "\tsya1 ", "V2", 7)] * 200 + [("e", "sya2", None, 7)]
    retained_df, removed_count = objections.remove_from(
        materialize(spark.createDataFrame(retained_rows + retracted_rows, schema))
    )
    assert removed_count == len(retracted_rows) and "_salt" in get_formatted_plan(
        retained_df
    )
    assert_rows_equal(retained_df, retained_rows)

    clean_df = materialize(retained_df)
    assert objections.remove_from(clean_df) == (clean_df, 0)
