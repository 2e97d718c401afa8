"""Helpers shared by the tests."""

import csv
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from visitbook.sources.folders import Folder, TemporaryFolder
from visitbook.sources.tables import SCHEMAS


class SmallStudy:
    """Builder for a small synthetic study. Unspecified columns default to null and row numbers auto-increment."""

    _NUMBERED = {
        "test_records": "row_no",
        "crosswalks": "row_no",
        "exclusion_lists": "row_no",
        "corrections": "seq",
        "youth_interviews": "record_id",
    }

    def __init__(self, data_dir: Path):
        self._folder = data_dir
        self._rows: dict[str, list[dict]] = {table: [] for table in SCHEMAS}

    def add(self, table: str, **values: object) -> dict:
        """Add a row and return it, so the caller can modify it before the next ``write``."""
        if table in self._NUMBERED:
            values.setdefault(self._NUMBERED[table], len(self._rows[table]) + 1)
        self._rows[table].append(values)
        return values

    def write(self) -> str:
        self._folder.mkdir(exist_ok=True)
        for table, rows in self._rows.items():
            schema = to_arrow_schema(SCHEMAS[table])
            for name in sorted(
                {name for row in rows for name in row} - set(schema.names)
            ):
                schema = schema.append(pa.field(name, pa.string()))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), self._folder / f"{table}.parquet"
            )
        return str(self._folder)


def get_formatted_plan(df: DataFrame) -> str:
    """Return the query plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def capture_plan_nodes(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Run ``action`` and return the description of every node in its executed plans."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_execution_ids() -> list[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList(max(store.executionsCount() - 100, 0), 100)
        return [executions.apply(i).executionId() for i in range(executions.size())]

    last_id = max(get_recent_execution_ids(), default=-1)
    action()
    plans = [
        store.planGraph(exec_id).allNodes()
        for exec_id in get_recent_execution_ids()
        if exec_id > last_id
    ]
    return [plan.apply(i).desc() for plan in plans for i in range(plan.size())]


def capture_file_scans(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Run ``action`` and return the description of every file scan in its executed plans."""
    return [
        node
        for node in capture_plan_nodes(spark, action)
        if node.startswith("FileScan")
    ]


class _SimulatedCrash(BaseException):
    pass


@contextmanager
def dying_at(step: int, within: Path | str = "") -> Iterator[None]:
    """Allow ``step`` touch, move or remove operations under ``within``, then simulate a job crash on the next one."""
    op_counter = count()

    def inject_crash(method: Callable) -> Callable:
        def wrapper(folder: Folder, *args: Folder) -> None:
            if folder.path.startswith(str(within)) and next(op_counter) >= step:
                raise _SimulatedCrash
            method(folder, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(_SimulatedCrash):
        for cls, method_name in (
            (Folder, "touch"),
            (Folder, "move_to"),
            (TemporaryFolder, "remove"),
        ):
            patch.setattr(cls, method_name, inject_crash(getattr(cls, method_name)))
        yield


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _row_sort_key(row: tuple) -> list:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [
        str(non_floats),
        [f"{value + 0.0:.5e}" for value in row if isinstance(value, float)],
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other and type(one) is type(other)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted deterministically by value."""
    return sorted(
        zip(*(column.to_pylist() for column in df.toArrow().columns)), key=_row_sort_key
    )


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual, expected = collect_sorted_rows(df), sorted(expected, key=_row_sort_key)
    mismatch = next(
        (
            (got, want)
            for got, want in zip(actual, expected)
            if not all(map(_values_match, got, want))
        ),
        None,
    )
    assert (len(actual), mismatch) == (len(expected), None), (
        len(actual),
        len(expected),
        mismatch,
    )
    assert all(len(row) == len(df.columns) for row in expected)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    columns, rows = run_sql(query, data_dir)
    assert rows, "An empty result proves nothing"
    assert df.columns == columns
    assert_rows_equal(df, rows)


def read_csv_rows(directory: str | Path) -> list[dict[str, str]]:
    """Recursively read the rows of all CSV part files under ``directory``, without Spark."""
    rows = []
    for path in sorted(Path(directory).rglob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows
