import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    SmallStudy,
    assert_rows_equal,
    get_formatted_plan,
    read_csv_rows,
    collect_sorted_rows,
)
from visitbook.operators.checks import CheckFailed
from visitbook.plans.migration.check import (
    Migration,
    compare_columns,
    compare_databases,
    compare_exports,
)
from visitbook.plans.migration.merge import upsert_export
from visitbook.sources.folders import Folder
from visitbook.sources.stored_table import StoredTable
from visitbook.workspace import materialize


def test_changed_cells_compares_normalized_values(spark):
    equal_pairs = [
        ("1", "1.0"),
        (None, " "),
        ("a", " a\n"),
        ("a\r\nb", "ab"),
        ("-0", "0"),
    ]
    changed_pairs = [
        ("cat", "dog"),
        ("a", "A"),
        ("a b", "a  b"),
        ("0", None),
        ("1e3", "1000"),
        ("41.94", "42.0"),
    ]
    equal_when_rounded = [("41.96", "42.4"), ("-0.5", "-1")]

    def build_export(side):
        rows = [
            (n, pair[side], pair[side])
            for n, pair in enumerate(equal_pairs + changed_pairs + equal_when_rounded)
        ]
        return spark.createDataFrame(rows, "id long, exact string, age string")

    changes_df = Migration(
        build_export(0), build_export(1), ["id"], coarse=["age"]
    ).changed_cells()
    expected = [("exact", *pair) for pair in changed_pairs + equal_when_rounded] + [
        ("age", *pair) for pair in changed_pairs
    ]
    assert_rows_equal(
        changes_df.select("column_name", "old_value", "new_value"), expected
    )


def test_identical_exports_have_no_differences(spark, messy):
    path = f"{messy}/adult_export.parquet"
    summary = dict(
        collect_sorted_rows(
            compare_exports(spark, path, path, ["record_id", "event_name"])
        )
    )
    assert summary.pop("old_rows") == summary.pop("new_rows") > 0
    assert len(summary) == 9 and not any(summary.values())


@pytest.fixture
def exports(tmp_path):
    contents = {
        "old.csv": "Rec. no,a/b,notes,form_complete,skip,gone\n1,1,x,0,p,g\n2,2,y,0,p,\n3,,,2,p,\n",
        "new.jsonl": '{"Rec. no": 1, "a/b": 1.0, "notes": "X", "form_complete": "2", "skip": "q"}\n'
        '{"Rec. no": 2, "a/b": "", "notes": "y"}\n{"Rec. no": 4, "a/b": "4"}\n',
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    return [str(tmp_path / name) for name in contents]


def test_compare_exports_writes_report_per_difference_type(spark, exports, output):
    summary_df = compare_exports(
        spark, *exports, ["Rec. no"], ignore=["sk*"], output_dir=str(output)
    )
    diff_metrics = [
        "columns_old_only",
        "keys_old_only",
        "keys_new_only",
        "value_cells",
        "note_cells",
    ]
    assert_rows_equal(
        summary_df.filter("n > 0"),
        [("old_rows", 3), ("new_rows", 3), *[(metric, 1) for metric in diff_metrics]],
    )
    reports_dir = output / "internal"
    assert [
        row["new_value"] for row in read_csv_rows(next(reports_dir.rglob("kind=note")))
    ] == ["X"]
    assert [
        row["Rec. no"] for row in read_csv_rows(reports_dir / "migration_rows_dropped")
    ] == ["3"]
    filled_counts = {
        row["side"]: row["filled_cells"]
        for row in read_csv_rows(reports_dir / "migration_keys")
    }
    assert filled_counts == {"old_only": "0", "new_only": "1"}


def test_changes_are_counted_for_every_column(spark, exports):
    expected = [("a/b", 2, 1, 1), ("notes", 2, 1, 0), ("skip", 2, 2, 1)]
    assert_rows_equal(compare_columns(spark, *exports, ["Rec. no"]), expected)


def test_detects_injected_changes_among_thousands_of_columns(
    spark, tmp_path, configure
):
    configure({"spark.sql.parquet.columnarReaderBatchSize": 16})
    old_columns = {
        "id": [1, 2, 3],
        **{f"q{n}": [str(n), None, "x"] for n in range(8_300)},
    }
    overrides = {
        "q0": ["1", None, "x"],
        "q4000": ["4000.0", " ", "x\n"],
        "q8299": [None, "new", ""],
    }
    paths = [str(tmp_path / name) for name in ("old.parquet", "new.parquet")]
    for path, columns in zip(paths, (old_columns, old_columns | overrides)):
        pq.write_table(pa.table(columns), path)
    counts = {
        name: metrics
        for name, *metrics in compare_columns(spark, *paths, ["id"]).collect()
    }
    assert counts == {name: [3, 0, 0] for name in old_columns if name != "id"} | {
        "q0": [3, 1, 0],
        "q8299": [3, 3, 2],
    }


def test_record_ids_do_not_match_across_databases(spark, tmp_path, output):
    old_study = SmallStudy(tmp_path / "old")
    new_study = SmallStudy(tmp_path / "new")
    old_study.add("youth_export", source_db="child", record_id=1, event_name="e")
    new_study.add("youth_export", source_db="teen", record_id=1, event_name="e")
    for study, age, field_type in (
        (old_study, "17.24", "notes"),
        (new_study, "17", "text"),
    ):
        study.add(
            "youth_export",
            source_db="teen",
            record_id=2,
            event_name="e",
            covid18_age=age,
            weight=age,
        )
        study.add(
            "data_dictionary",
            dataset="teen",
            field_name="weight",
            form_name="f",
            field_type=field_type,
        )
    summary_df = compare_databases(
        spark,
        old_study.write(),
        new_study.write(),
        ["child", "teen"],
        output_dir=str(output),
    )
    teen_rows = [
        ("teen", metric, 1)
        for metric in ("old_rows", "keys_new_only", "value_cells", "attributes_changed")
    ]
    expected = [
        ("child", "old_rows", 1),
        ("child", "keys_old_only", 1),
        ("teen", "new_rows", 2),
        *teen_rows,
    ]
    assert_rows_equal(summary_df.filter("n > 0"), expected)
    assert [
        row["column_name"]
        for row in read_csv_rows(output / "internal" / "teen_migration_cells")
    ] == ["weight"]


def test_compare_exports_rejects_duplicate_keys(spark, exports, output):
    with pytest.raises(CheckFailed, match="repeat in the old export"):
        compare_exports(spark, *exports, ["skip"], output_dir=str(output))
    assert not output.exists()


def test_upsert_applies_nulls_preserves_dropped_columns_and_is_idempotent(
    spark, output
):
    table = StoredTable(Folder(spark, output), ["id"])
    upsert_export(
        table,
        spark.createDataFrame(
            [(1, "a", "x"), (2, "b", "y")], "id long, shared string, legacy string"
        ),
    )
    updates_df = spark.createDataFrame(
        [("g", None, 2), ("h", "c", 3)], "added string, shared string, id long"
    )
    upsert_export(table, updates_df)
    expected = [
        (1, "kept", "a", "x", None),
        (2, "updated", None, "y", "g"),
        (3, "inserted", "c", None, "h"),
    ]
    assert_rows_equal(table.read(), expected)
    upsert_export(table, updates_df)
    assert_rows_equal(
        table.read().drop("origin"), [(key, *values) for key, _, *values in expected]
    )


def test_wide_exports_are_not_broadcast(spark):
    answer_exprs = [f"string(id % 3) AS answer_{i}" for i in range(20)]
    export_df = materialize(spark.range(400_000).selectExpr("id", *answer_exprs))
    migration = Migration(export_df, export_df, ["id"])
    assert "Broadcast" not in get_formatted_plan(migration.changed_cells())
    assert "BroadcastHashJoin LeftAnti" not in get_formatted_plan(
        migration.one_sided_keys()
    )
