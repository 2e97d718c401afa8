"""Tests for file ingestion, snapshots and stored tables. All rows and names are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import (
    assert_rows_equal,
    get_formatted_plan,
    read_csv_rows,
    capture_plan_nodes,
)
from visitbook.operators.checks import CheckFailed
from visitbook.operators.columns import build_string_schema
from visitbook.plans.intake.landed_files import (
    load_export,
    pool_site_files,
    read_cognitive_export,
    read_saved_report,
)
from visitbook.plans.inventory.events import adult_events
from visitbook.sources import files, stored_table
from visitbook.sources.files import scan_csv, write_csv
from visitbook.sources.folders import Folder
from visitbook.sources.snapshots import OPEN, Snapshots
from visitbook.sources.stored_table import BatchTable, StoredTable
from visitbook.sources.tables import SCHEMAS, StudyTables

EARLY, LATE = date(2021, 11, 19), date(2022, 2, 4)
# Synthetic values that exercise CSV parsing edge cases.
EDGE_CASE_VALUES = [
    "a,b",
    'say "hi"',
    '"',
    "a\r\nb",
    "\r",
    " padded\t",
    "back\\",
    '\\"',
    "NA",
    "#1",
    "é🙂",
    "x" * 30_000,
    None,
]


def test_csv_round_trip_preserves_edge_case_values(spark, output):
    rows = list(enumerate(EDGE_CASE_VALUES))
    df = spark.createDataFrame(rows, "n long, `free.text / note` string")
    write_csv(df, str(output))
    assert_rows_equal(scan_csv(spark, str(output), df.schema), rows)


def test_csv_files_are_unioned_by_name_and_validated(spark, tmp_path):
    for name, content in {
        "one": "a,b\n1,2\n",
        "two": "\ufeffb,c,a\n4,x,3\n",
        "short": "a\n5\n",
    }.items():
        (tmp_path / f"{name}.csv").write_text(content, "utf-8")

    def scan_files(*names):
        return scan_csv(
            spark,
            [str(tmp_path / f"{name}.csv") for name in names],
            build_string_schema("ab"),
        )

    assert_rows_equal(scan_files("one", "two"), [("1", "2"), ("3", "4")])
    with pytest.raises(CheckFailed, match="short.csv lacks the columns b"):
        scan_files("one", "short")
    with pytest.raises(FileNotFoundError, match="gone"):
        scan_files("one", "gone")


def test_csv_without_multiline_values_is_split_across_tasks(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "10k"})
    path = tmp_path / "large.csv"
    path.write_text("n,note\n" + "".join(f'{n},"a, ""b"""\n' for n in range(5_000)))
    for line_breaks, min_partitions in ((True, 1), (False, 5)):
        df = scan_csv(spark, str(path), line_breaks=line_breaks)
        assert_rows_equal(df, [(str(n), 'a, "b"') for n in range(5_000)])
        assert df.select(F.spark_partition_id()).distinct().count() >= min_partitions


def test_wider_tables_get_fewer_rows_per_file(spark, output, monkeypatch):
    monkeypatch.setattr(files, "CELLS_PER_FILE", 100)
    for column_count in (1, 10):
        df = spark.range(100, numPartitions=1).selectExpr(
            *[f"id AS c{n}" for n in range(column_count)]
        )
        write_csv(df, f"{output}/{column_count}")
        assert len(list((output / str(column_count)).glob("*.csv"))) == column_count


def test_cognitive_export_is_decoded_and_typed(spark, tmp_path):
    path = tmp_path / "cognitive.csv"
    header = "examiner,row_no,subject_id,visit,unusable,unusable_specify,age,accuracy,median_rt,extra\r\n"
    path.write_bytes(
        f'{header}"Zoë, Jr.",1, SYA1,NA,1.0,"two\nlines",55.5,1e3,,x\r\n'.encode(
            "latin-1"
        )
    )
    expected = (1, " SYA1", "NA", "Zoë, Jr.", "two\nlines", True, 55.5, None, None)
    assert_rows_equal(read_cognitive_export(spark, str(path)), [expected])


def test_pool_site_files_uses_first_manifest_entry_per_site(spark, tmp_path, output):
    def create_manifest_entry(entry_no, table, study, row_count):
        columns = sorted(SCHEMAS[table].names, reverse=study == "youth")
        values = {
            "pin": " sya1_v1",
            "study": study,
            "site": "1",
            "item_count": "4",
            "date_finished": "####",
        }
        row = ",".join(values.get(column, "") for column in columns)
        path = tmp_path / f"export{entry_no}.csv"
        path.write_text("\n".join([",".join(columns), *[row] * row_count]))
        return f"{entry_no},{table},{study},1,{path}"

    manifest = tmp_path / "manifest.csv"
    entries = [
        create_manifest_entry(1, "battery_items", "adult", 5),
        create_manifest_entry(10, "battery_scores", "adult", 1),
        create_manifest_entry(9, "battery_scores", "adult", 3),
        create_manifest_entry(11, "battery_scores", "youth", 2),
    ]
    manifest.write_text("\n".join(["entry_no,table,study,site,path", *entries]))
    assert_rows_equal(
        pool_site_files(spark, str(manifest), table="battery_items"),
        [("adult", "1", 5, 1, 5, None, None, 0)],
    )
    summary_df = pool_site_files(spark, str(manifest), str(output))
    assert_rows_equal(
        summary_df,
        [
            ("adult", "1", 3, 1, 12, None, None, 3),
            ("youth", "1", 2, 1, 8, None, None, 2),
        ],
    )
    assert sorted(path.name for path in output.rglob("study=*")) == [
        "study=adult",
        "study=youth",
    ]
    assert (
        StudyTables(spark, str(output / "tables"))["battery_scores"]
        .filter("study = 'youth'")
        .count()
        == 2
    )


def test_json_values_are_read_as_strings_and_empty_strings_are_preserved(
    spark, tmp_path
):
    path = tmp_path / "report.json"
    path.write_text(json.dumps([{"b": "", "a": 7, "c": "x"}, {"a": "07"}], indent=1))
    assert_rows_equal(
        read_saved_report(spark, str(path), ["b", "a"]), [("", "7"), (None, "07")]
    )
    with pytest.raises(CheckFailed, match="lacks the columns bb"):
        read_saved_report(spark, str(path), ["bb", "a"])


def test_load_export_enforces_schema_and_writes_input_table(spark, tmp_path, output):
    path = tmp_path / "export.jsonl"
    path.write_text(
        json.dumps({"record_id": "12", "event_name": "visit_1_arm_1", "answer": "3"})
    )
    result_df = load_export(spark, str(path), "adult_migrated", str(output))
    for df in (result_df, StudyTables(spark, str(output / "tables"))["adult_migrated"]):
        assert_rows_equal(
            df.select("record_id", "event_name", "answer"), [(12, "visit_1_arm_1", "3")]
        )
    with pytest.raises(CheckFailed, match="lacks the columns subject_id"):
        load_export(spark, str(path), "adult_export")


def test_table_missing_required_columns_fails_validation(spark, tmp_path):
    spark.range(1).toDF("row_no").write.parquet(str(tmp_path / "crosswalks.parquet"))
    with pytest.raises(CheckFailed, match="kind, left_id, right_id"):
        StudyTables(spark, str(tmp_path))["crosswalks"]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data):
    plan = get_formatted_plan(adult_events(spark, str(data / "sf0.001")))
    assert (
        "EqualTo(event_name,visit_1_arm_1)" in plan and "EqualTo(kind,withdraw)" in plan
    )
    assert "general_note" not in plan and "life_01" not in plan


def test_snapshot_overwrite_does_not_affect_other_snapshots(spark, output):
    early = Snapshots(spark, str(output), EARLY)
    late = Snapshots(spark, str(output), LATE)
    for snapshots, name in ((early, "a"), (early, "b/c"), (late, "a")):
        snapshots.write(spark.range(2), name)
    early.write(spark.range(5, 6), "a")
    assert_rows_equal(early.read("a"), [("5",)])
    assert early.read("b/c").count() == late.read("a").count() == 2
    assert read_csv_rows(output / "internal" / "a" / str(EARLY)) == [{"id": "5"}]
    assert read_csv_rows(output / "work" / "superseded") == [{"id": "0"}, {"id": "1"}]


def test_failed_write_preserves_previous_snapshot(spark, output):
    snapshots = Snapshots(spark, str(output), EARLY)
    snapshots.write(spark.range(1), "a")
    with pytest.raises(Exception, match="stopped"):
        snapshots.write(
            spark.range(1).select(F.raise_error("stopped").cast("string")), "a"
        )
    assert_rows_equal(snapshots.read("a"), [("0",)])
    with pytest.raises(FileNotFoundError):
        snapshots.read("never written")


def test_republish_preserves_partitions_and_is_idempotent(spark, output):
    early = Snapshots(spark, str(output), EARLY)
    df = spark.createDataFrame([(1, "adult"), (2, "you/th")], "n long, study string")
    early.write(df, "split", OPEN, split_by="study")
    early.write(df.limit(0), "empty", OPEN, split_by="study")
    with early.work("model").writing() as version:
        df.write.parquet(version.path)
    early.republish(LATE)
    late = early.republish(LATE)
    assert late.stored() == early.stored() == [("empty", OPEN), ("split", OPEN)]
    assert_rows_equal(
        late.read("split", OPEN, df.schema), [(1, "adult"), (2, "you/th")]
    )
    assert_rows_equal(late.read("empty", OPEN, df.schema), [])
    assert read_csv_rows(output / OPEN / "split" / str(LATE) / "study=adult") == [
        {"n": "1"}
    ]


def test_republish_preserves_overwritten_partitions_even_if_empty(spark, output):
    early = Snapshots(spark, str(output), EARLY)
    df = spark.createDataFrame(
        [(1, "a/b"), (2, "01"), (3, "c"), (4, None)], "n long, source string"
    )
    early.write(df, "records", split_by="source")
    early.rewrite_part(df.withColumn("n", -df.n), "records", "source", "a/b")
    early.rewrite_part(df.limit(0), "records", "source", "c")
    assert_rows_equal(
        early.republish(LATE).read("records", schema=df.schema),
        [(-1, "a/b"), (2, "01"), (4, None)],
    )
    assert (output / "internal" / "records" / str(LATE) / "source=c").is_dir()


def test_upserts_replace_by_key_and_are_compacted_periodically(
    spark, output, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_PENDING_CHANGES", 2)
    table = StoredTable(Folder(spark, output), ["key"])
    expected = {}
    for changes in (
        {"a": 1, None: 1},
        {None: 2, "b": 2},
        {"b": None},
        {"c": 4},
        {"a": 5},
    ):
        table.upsert(
            spark.createDataFrame(list(changes.items()), "key string, value long")
        )
        expected |= changes
        assert_rows_equal(table.read(), list(expected.items()))
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2
    assert table.changes().count() == 5


def test_batch_append_is_idempotent(spark, output):
    table = BatchTable(Folder(spark, output), StructType().add("id", "long"))
    assert_rows_equal(table.read(), [])
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(table.read(), [(0,), (1,)])


@pytest.mark.parametrize("open_files", [2, 64])
def test_partitioned_write_does_not_presort_rows(
    spark, output, monkeypatch, open_files
):
    monkeypatch.setattr("visitbook.workspace.OPEN_FILES", open_files)
    monkeypatch.setattr(files, "CELLS_PER_FILE", 8)
    df = spark.range(30, numPartitions=1).selectExpr("id", "id % 3 AS part")
    original_conf = spark.conf.getAll
    plan_nodes = capture_plan_nodes(spark, lambda: write_csv(df, str(output), ["part"]))
    assert plan_nodes and not [node for node in plan_nodes if node.startswith("Sort")]
    for partition in range(3):
        assert sorted(
            int(row["id"]) for row in read_csv_rows(output / f"part={partition}")
        ) == list(range(partition, 30, 3))
    assert spark.conf.getAll == original_conf
