"""Utilities for materializing intermediate tables in the shared checkpoint directory and checking their size."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from visitbook.sources.folders import Folder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 6
# Maximum in-memory size of a broadcast table, estimated using a fixed number of bytes per cell.
MAX_BROADCAST_BYTES = 16 * 1024**2
_ESTIMATED_CELL_BYTES = 24
# Inputs up to this size are assumed to fit in memory, so the row count is skipped.
_SKIP_COUNT_MAX_BYTES = MAX_BROADCAST_BYTES // 64
# A task that writes to more partition directories than this falls back to sorting its remaining rows.
OPEN_FILES = 64
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

T = TypeVar("T")
P = ParamSpec("P")

_SCAN_PLAN_NODES = {"Project", "Filter", "SubqueryAlias"}
_tables_to_free: ContextVar[list[TemporaryFolder]] = ContextVar("tables_to_free")
_unsorted_writes: Counter[SparkSession] = Counter()
_unsorted_writes_lock = threading.Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="visitbook-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder shared by all executors. It holds restricted data, so it is deleted on application exit."""
    return TemporaryFolder(
        Folder(spark, _get_checkpoint_dir(spark)), f"visitbook-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the job's output folder, or a scratch folder for a dry run if ``output_dir`` is None."""
    return (
        create_scratch_folder(spark)
        if output_dir is None
        else Folder(spark, output_dir)
    )


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back, so it is computed only once.

    Unlike a cached DataFrame, the result survives executor loss and has accurate size statistics. ``compression``
    overrides the session's Parquet codec.
    """
    folder = create_scratch_folder(rows.sparkSession)
    _tables_to_free.get([]).append(folder)
    return _materialize_to_parquet(folder, rows, compression)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete its files when the context exits."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _materialize_to_parquet(folder, rows)
    finally:
        folder.remove()


def _materialize_to_parquet(
    folder: Folder, rows: DataFrame, compression: str | None = None
) -> DataFrame:
    rows.write.parquet((folder / "rows").path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet((folder / "rows").path)


def frees_scratch(compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and then delete the intermediate tables it materialized.

    The function must not retain references to those tables.
    """

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        scratch_folders: list[TemporaryFolder] = []
        token = _tables_to_free.set(scratch_folders)
        try:
            df = compute(*args, **kwargs)
        finally:
            _tables_to_free.reset(token)
        materialized_df = materialize(df)
        for folder in scratch_folders:
            folder.remove()
        return materialized_df

    return wrapper


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so partitioned writes can avoid sorting and spilling each task's rows.

    The setting is session-wide, so it stays set until the last active context exits. An existing value is preserved.
    """
    with _unsorted_writes_lock:
        owns_setting = (
            spark in _unsorted_writes
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(_OPEN_FILES_SETTING, OPEN_FILES)
            _unsorted_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _unsorted_writes_lock:
                _unsorted_writes[spark] -= 1
                if not _unsorted_writes[spark]:
                    del _unsorted_writes[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_file_scan(rows: DataFrame) -> bool:
    """Return whether the plan is a simple file scan, which is cheap to reread and has a deterministic row order."""
    plan_node = rows._jdf.queryExecution().analyzed()
    while plan_node.nodeName() in _SCAN_PLAN_NODES:
        plan_node = plan_node.child()
    return plan_node.nodeName() == "LogicalRelation"


def _get_input_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def has_small_inputs(rows: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's input files is within the session's broadcast threshold.

    Uses file sizes only, not cardinality estimates for filters or aggregations.
    """
    return (
        _get_input_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _fits_in_memory(rows: DataFrame, may_count: bool = True) -> bool:
    if _get_input_bytes(rows) <= _SKIP_COUNT_MAX_BYTES:
        return True
    return (
        may_count
        and rows.count() * (len(rows.columns) + 1) * _ESTIMATED_CELL_BYTES
        <= MAX_BROADCAST_BYTES
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` can be broadcast. File size is not enough: a few MB of Parquet hold millions of IDs."""
    return has_small_inputs(rows) and _fits_in_memory(rows)


def guard_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint unless the DataFrame is known to be small enough to broadcast.

    Spark estimates a projection of a wide table as a fraction of its compressed file size, which can understate
    memory usage by 100x. Only file scans are counted, to avoid executing other plans just for a size check.
    """
    return (
        rows
        if _fits_in_memory(rows, may_count=is_file_scan(rows))
        else rows.hint("merge")
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame so it is cheap to reuse, unless its inputs are already small."""
    return rows if has_small_inputs(rows) else materialize(rows)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
