import re
import shutil
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.people import V2, adult, child, describe, score
from tests.support import assert_rows_equal, read_csv_rows
from visitbook.operators.checks import CheckFailed
from visitbook.operators.columns import union_by_name
from visitbook.plans.release.changelog import find_changed_visits
from visitbook.plans.release.codebook import release_codebook
from visitbook.plans.release.instruments import release_cognitive_tests
from visitbook.plans.release.policy import open_tier_identifier_screen
from visitbook.plans.release.publish import Dataset, PartLayout, publish
from visitbook.protocol import FREEZE_DATE
from visitbook.sources.snapshots import Snapshots


def current(output, name, tier):
    return output / tier / name / str(FREEZE_DATE)


def test_publish_rejects_tiers_with_mismatched_rows(spark, output):
    class MismatchedTiersDataset(Dataset):
        def files(self, part, tier):
            return super().files(part, tier).filter(f"subject != '{tier}'")

    rows = [("adult", "open", "V1"), ("adult", "restricted", "V1")]
    df = spark.createDataFrame(rows, ["study", "subject", "event"])
    snapshots = Snapshots(spark, str(output), FREEZE_DATE)
    with pytest.raises(CheckFailed, match="different rows"):
        publish(
            MismatchedTiersDataset("uneven", df, {"adult": PartLayout(withheld=())}),
            snapshots,
        )
    assert (
        snapshots.stored() == []
        and not (output / "open").exists()
        and read_csv_rows(output) == []
    )


def test_rerelease_removes_withdrawn_visits_and_withheld_columns_from_open_tier(
    spark, study, output
):
    for record in (1, 2):
        adult(study, record, f"SYA{record}")
        study.add(
            "test_records",
            source="cognitive",
            subject_id=f"SYA{record}",
            visit="V1",
            examiner="E",
        )
    release_cognitive_tests(spark, study.write(), str(output))
    assert [row["examiner"] for row in read_csv_rows(output / "open")] == ["E", "E"]

    study.add("corrections", kind="withdraw", subject="SYA1", event="V1")
    describe(study, "cognitive", "examiner", withheld="y")
    assert release_cognitive_tests(spark, study.write(), str(output)).count() == 1
    open_tier_df = spark.read.csv(
        str(current(output, "cognitive_tests", "open")), header=True
    )
    assert [row.subject for row in open_tier_df.collect()] == [
        "SYA2"
    ] and "examiner" not in open_tier_df.columns
    assert len(read_csv_rows(output / "open")) == 1

    describe(study, "cognitive", "acuracy", withheld="y")
    with pytest.raises(CheckFailed, match="acuracy"):
        release_cognitive_tests(spark, study.write(), str(output))


def test_codebook_counts_open_tier_answers_in_released_rows(spark, study):
    answers = {"SYA1": "1", "SYA2": " 1", "SYA3": "7", "SYA4": "", "not enrolled": "2"}
    for record, (subject, answer) in enumerate(answers.items()):
        adult(study, record, subject, gender=answer)
    describe(study, "adult", "gender", kind="radio", choices="1, Male | 2, Female")
    describe(study, "adult", "site", withheld="y", kind="radio", choices="1, North")
    expected = [
        ("adult", "gender", *entry)
        for entry in [("1", "Male", 2), ("7", None, 1), (None, None, 1)]
    ]
    assert_rows_equal(release_codebook(spark, study.write()), expected)


def test_detects_each_change_type_between_releases(spark):
    def build_release_df(*visits):
        df = spark.createDataFrame(
            visits, "subject string, event string, row_count long"
        )
        return df.selectExpr("'d' AS dataset", "'open' AS tier", "*")

    old_df = build_release_df(
        ("a", "V1", 1),
        ("a", "V1", 1),
        ("a", "V2", 1),
        ("a", None, 1),
        ("b", "V1", 1),
        (None, "V1", 1),
    )
    new_df = build_release_df(
        ("a", "V1", 2), ("a", "V2", 3), ("a", "V3", 1), ("B", "V1", 1), (None, "V1", 2)
    )
    assert_rows_equal(
        find_changed_visits(old_df, new_df).drop("dataset", "tier"),
        [
            ("a", "V2", "rows_changed", 1, 3),
            ("a", "V3", "visit_added", 0, 1),
            ("a", None, "visit_removed", 1, 0),
            ("b", "V1", "subject_removed", 1, 0),
            ("B", "V1", "subject_added", 0, 1),
            (None, "V1", "rows_changed", 1, 2),
        ],
    )


def test_identifier_screen_flags_only_open_tier_columns(spark, study):
    # The names, dates and ages below are synthetic.
    dates = [
        "fine. " * 4_000 + "rebooked from 3/14/2019",
        "seen on March 3rd, 2020",
        "2019/03/14",
        "03-14-2019",
    ]
    dates += [
        "14-Mar-2019",
        "2019-3-4",
        "14.3.19",
        "14mar2019",
        "the 3rd of May 2020",
        "file 20190314",
    ]
    ages = [
        "is 94 years old",
        "90.5 years",
        "aged 120",
        "age: 94",
        "a 102-year-old",
        "her 91st birthday",
    ]
    names = [
        "QUESSEL helped",
        "came with cousin Ilvañe",
        "her daughter Anna came",
        "Maria Vostrel drove her",
        "ask Li",
    ]
    non_identifiers = [
        "room at 26°, 91 points, shelf 3/14",
        "aged 90, 89.95 years, age 96 months",
        "page 120 of 130",
    ]
    non_identifiers += [
        "Felt fine. Left early, with a jr clerk",
        "version 1.2.3, marked 12 of 2000",
        "li",
    ]
    texts_by_counts = {
        (2, 0, 0): dates,
        (0, 2, 0): ages,
        (0, 0, 2): names,
        (0, 0, 0): non_identifiers,
    }
    notes = dict(
        enumerate(
            (counts, text)
            for counts, texts in texts_by_counts.items()
            for text in texts
        )
    )
    cases = {f"note_{index}": case for index, case in notes.items()}
    cases |= {
        "age_v2": ((0, 2, 0), "90.5"),
        "age": ((0, 0, 0), "90"),
        "test": ((0, 0, 0), "Word Meaning v2"),
    }
    cases |= {
        "event_name": ((0, 0, 0), "visit_1_arm_1"),
        "remarks": ((0, 0, 2), "Maria Vostrel"),
    }
    for record in (1, 2):
        values = {name: text for name, (_, text) in cases.items()}
        study.add(
            "adult_export",
            record_id=record,
            general_note="Quessel on 2020-01-02",
            **values,
        )
        study.add("test_records", source="cognitive", examiner="Li")
    study.add("test_records", source="q", examiner="Quessel, Jr.")
    describe(study, "adult", "general_note", withheld="y")
    describe(study, "adult", "remarks", kind="notes")
    describe(study, "q", "examiner", withheld="y")
    screen_df = open_tier_identifier_screen(spark, study.write())
    assert_rows_equal(
        screen_df.select(
            "column_name",
            "filled_cells",
            "date_cells",
            "high_age_cells",
            "name_cells",
            "withhold",
        ),
        [
            ("examiner", 2, 0, 0, 2, True),
            *[(name, 2, *counts, any(counts)) for name, (counts, _) in cases.items()],
        ],
    )
