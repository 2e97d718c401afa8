"""Check that single-pass JSON parsing loses no fields and catches misspelled ones. All records are synthetic."""

import gzip
import json

import pytest

from tests.support import assert_rows_equal, capture_file_scans
from visitbook.operators.checks import CheckFailed
from visitbook.plans.intake.landed_files import load_export, read_saved_report

FIRST_RECORD = {
    "record_id": 1,
    "event_name": "e",
    "free.text / note": 'a "}" é',
    "unanswered": None,
}


def write_raw_records(path, records):
    is_jsonl = path.suffix == ".jsonl"
    path.write_text(
        "\n\n".join(map(json.dumps, records))
        if is_jsonl
        else json.dumps(records, indent=1)
    )
    return str(path)


def count_spark_jobs(spark, action):
    """Return the number of Spark jobs triggered by ``action``. Schema inference counts as one job."""
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    initial_count = get_job_count()
    action()
    return get_job_count() - initial_count


@pytest.mark.parametrize("name", ["report.json", "report.jsonl"])
def test_report_with_declared_fields_is_read_in_one_pass(spark, tmp_path, name):
    path = write_raw_records(
        tmp_path / name, [FIRST_RECORD, {"record_id": "02", "unanswered": ""}]
    )
    expected = [(None, "1"), ("", "02")]
    fields = ["unanswered", "record_id"]
    assert (
        count_spark_jobs(
            spark,
            lambda: assert_rows_equal(read_saved_report(spark, path, fields), expected),
        )
        == 1
    )


def test_report_finds_fields_in_later_records_and_rejects_misspelled_fields(
    spark, tmp_path
):
    path = write_raw_records(
        tmp_path / "report.json", [FIRST_RECORD, {"late": "x", "always_null": None}]
    )
    scans = capture_file_scans(
        spark,
        lambda: assert_rows_equal(
            read_saved_report(spark, path, ["late"]), [(None,), ("x",)]
        ),
    )
    assert sum(scan.startswith("FileScan json") for scan in scans) == 1
    assert_rows_equal(
        read_saved_report(spark, path, ["always_null"]), [(None,), (None,)]
    )
    for misspelled_field in ("lat", "Late"):
        with pytest.raises(CheckFailed, match=f"lacks the columns {misspelled_field}"):
            read_saved_report(spark, path, ["record_id", misspelled_field])


@pytest.mark.parametrize("name", ["export.json", "export.jsonl"])
def test_export_loads_in_one_pass_regardless_of_field_order(
    spark, tmp_path, output, name
):
    path = write_raw_records(
        tmp_path / name,
        [
            FIRST_RECORD,
            FIRST_RECORD | {"unanswered": 0.5},
            {"event_name": "", "record_id": "2"},
        ],
    )
    assert (
        count_spark_jobs(
            spark, lambda: load_export(spark, path, "adult_migrated", str(output))
        )
        == 1
    )
    loaded_df = load_export(spark, path, "adult_migrated")
    assert loaded_df.columns == list(FIRST_RECORD)
    assert_rows_equal(
        loaded_df,
        [(1, "e", 'a "}" é', None), (1, "e", 'a "}" é', "0.5"), (2, "", None, None)],
    )


def test_export_loads_field_missing_from_first_record(spark, tmp_path):
    path = write_raw_records(
        tmp_path / "export.jsonl", [FIRST_RECORD, {"record_id": 2, "added": "x"}]
    )
    assert_rows_equal(
        load_export(spark, path, "adult_migrated").select("record_id", "added"),
        [(1, None), (2, "x")],
    )


def test_empty_input_returns_no_rows_and_malformed_record_raises(spark, tmp_path):
    path = write_raw_records(tmp_path / "export.json", [])
    assert (
        load_export(spark, path, "adult_migrated").count()
        == read_saved_report(spark, path, ["any"]).count()
        == 0
    )
    (tmp_path / "cut.jsonl").write_text(
        f'{json.dumps(FIRST_RECORD)}\n{{"record_id": 2, "event_'
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_export(spark, str(tmp_path / "cut.jsonl"), "adult_migrated")
