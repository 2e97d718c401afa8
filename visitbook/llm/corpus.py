"""Utilities for reading a corpus and passing its text to Python workers in size-bounded batches."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.workspace import materialize

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

T = TypeVar("T")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def read_quality_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``labels`` table as ``doc_id`` and ``label`` (1 for high quality, 0 for low quality)."""
    return read_table(spark, input_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    Both the JVM and the Python worker retain buffers several times the size of the largest batch they have seen.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory_after(items: Iterable[T]) -> Iterator[T]:
    """Yield all items, then release unused memory to the OS, since Python workers are reused across tasks."""
    yield from items
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` with the types and Arrow batch size that downstream operators expect."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all items into consecutive slices, each totalling less than ``limit`` excluding its last item."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def _slice_texts(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = CHUNK_BYTES,
    column_name: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each holds about ``target_bytes`` in ``column_name``."""
    return release_memory_after(
        batch[span]
        for batch in batches
        for span in _slice_texts(batch[column_name], target_bytes)
    )


def map_text_column(func: Callable[[pa.Array], pa.Array], data_type: str) -> Column:
    """Apply ``func`` to chunks of the ``text`` column in an Arrow UDF, passing nulls as empty strings."""
    configure_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(data_type)
    def from_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in release_memory_after(batches):
            yield pa.concat_arrays(
                [
                    func(texts[span].fill_null(""))
                    for span in _slice_texts(texts, CHUNK_BYTES)
                ]
            )

    return from_text(F.col("text").cast("string"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, int]:
    """Return a hash-based sample of up to ``max_examples`` documents (``doc_id``, ``text``, ``label``) and its size.

    ``labels`` needs ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored; the rest are averaged by document.
    """
    docs = select_texts(docs)
    avg_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = avg_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    # Downsample to about twice the sample size first, because the final limit runs in a single task.
    candidates = matched_labels.filter(
        uniform("doc_id") * matched_labels.count() < 2 * max_examples
    )
    sampled_labels = materialize(
        candidates.orderBy(uniform("doc_id"), "doc_id").limit(max_examples)
    )
    return docs.join(F.broadcast(sampled_labels), "doc_id"), sampled_labels.count()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose element ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )
