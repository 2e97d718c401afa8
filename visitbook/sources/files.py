"""Read landed files by column name against a declared schema, and write CSV output."""

import csv
from collections.abc import Iterable, Sequence
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from visitbook.operators.checks import require_columns
from visitbook.operators.columns import (
    conform_to_schema,
    union_by_name,
    build_string_schema,
)
from visitbook.operators.groups import first_per_key
from visitbook.sources.folders import Folder
from visitbook.sources.records import scan_records
from visitbook.workspace import run_concurrently, writing_unsorted

# Escape quotes by doubling them and preserve whitespace, to match CSV from spreadsheets and study databases.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size, because a CSV file with multiline quoted values cannot be split across tasks.
CELLS_PER_FILE = 20_000_000


def write_csv(
    rows: DataFrame,
    path: str,
    split_by: Sequence[str] = (),
    encoding: str = "UTF-8",
    mode: str = "errorifexists",
) -> None:
    """Write CSV files with headers to a folder, partitioned by the ``split_by`` columns."""
    rows_per_file = max(CELLS_PER_FILE // len(rows.columns), 1)
    writer = rows.write.mode(mode).options(
        **CSV_DIALECT, encoding=encoding, maxRecordsPerFile=rows_per_file
    )
    with writing_unsorted(rows.sparkSession):
        writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").partitionBy(
            *split_by
        ).csv(path)


def csv_header(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> tuple[str, ...]:
    """Return the column names of a CSV file, or a folder of files sharing a header, without triggering a Spark job."""
    location = Folder(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"Missing export: {path}")
    for file in location.data_files():
        with closing(file.lines(encoding)) as lines:
            records = csv.reader(
                line.removeprefix("\N{BYTE ORDER MARK}") for line in lines
            )
            if header := next(filter(None, records), None):
                return tuple(header)
    return ()


def group_paths_by_header(
    spark: SparkSession, paths: Sequence[str], encoding: str = "UTF-8"
) -> dict[tuple[str, ...], list[str]]:
    """Group paths by their CSV header."""
    paths_by_header: dict[tuple[str, ...], list[str]] = {}
    for path, header in zip(
        paths,
        run_concurrently(
            spark, [partial(csv_header, spark, path, encoding) for path in paths]
        ),
    ):
        paths_by_header.setdefault(header, []).append(path)
    return paths_by_header


def build_csv_reader(spark: SparkSession, columns: Iterable[str]) -> DataFrameReader:
    """Build a reader that loads all columns as strings and fails on a mismatched header or malformed row."""
    options = {
        **CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(build_string_schema(columns)).options(**options)


def scan_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    encoding: str = "UTF-8",
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV exports and union them by column name. Each path is a file, or a folder of files sharing a header.

    The result has the columns of ``schema``, or all columns as strings if none is given. Empty values are read as null.
    A missing path or column fails immediately; a mismatched header or a value of the wrong type fails at execution time.

    Each file is read by a single task, since quoted values may span lines. Set ``line_breaks=False`` for exports
    known to have no multiline values, so that Spark can split each file across tasks.
    """
    paths = [paths] if isinstance(paths, str) else paths
    if not paths:
        return spark.createDataFrame([], schema or StructType())

    dfs = []
    for header, group_paths in group_paths_by_header(spark, paths, encoding).items():
        require_columns(header, schema.names if schema else (), group_paths[0])
        dfs.append(
            build_csv_reader(spark, header)
            .options(encoding=encoding, multiLine=line_breaks)
            .csv(group_paths)
        )
    return (
        conform_to_schema(union_by_name(dfs), schema, paths[0])
        if schema
        else union_by_name(dfs)
    )


def scan_manifest(
    manifest_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    schema: StructType,
    line_breaks: bool = True,
) -> DataFrame:
    """Read and union the CSV exports in a manifest, taking the first ``path`` per key when sorted by ``order_by``.

    The manifest may list any number of exports. Exports with the same header share one scan.
    """
    paths_df = (
        first_per_key(manifest_df, keys, [order_by, "path"], ["path"])
        .select("path")
        .distinct()
    )
    paths = sorted(row.path for row in paths_df.toLocalIterator())
    return scan_csv(manifest_df.sparkSession, paths, schema, line_breaks=line_breaks)


def get_file_format(path: str) -> str:
    """Return the lowercase extension of a file or folder name, without the dot."""
    return path.rstrip("/").rpartition(".")[2].lower()


def scan_export(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read a full export, inferring the format from its extension: ``.csv``, ``.json``, ``.jsonl``, else Parquet."""
    file_format = get_file_format(path)
    if file_format == "csv":
        return scan_csv(spark, path, line_breaks=line_breaks)
    if file_format in ("json", "jsonl"):
        return scan_records(spark, path, lines=file_format == "jsonl")
    return spark.read.parquet(path)
