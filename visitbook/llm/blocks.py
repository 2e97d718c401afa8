"""Broadcast a table of any size to all tasks, one block at a time."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitbook.workspace import create_scratch_folder

BLOCK_BYTES = 32 << 20


def map_table_blocks(
    table: DataFrame,
    key: Sequence[str],
    bytes_per_row: int,
    block_fn: Callable[[Broadcast[pa.Table]], DataFrame],
) -> DataFrame:
    """Apply ``block_fn`` to each block of a materialized table with a unique ``key`` and union the results.

    The table is counted and hash-partitioned into blocks of about ``BLOCK_BYTES``, assuming a task needs
    ``bytes_per_row`` for each row. An empty table yields one empty block. Each block's result is written to the shared
    scratch folder before the next block is broadcast, so the non-broadcast side is scanned once per block but never
    shuffled.
    """
    spark = table.sparkSession
    scratch_folder = create_scratch_folder(table.sparkSession)
    num_blocks = table.count() * bytes_per_row // BLOCK_BYTES + 1
    for block_id in range(num_blocks):
        block = spark.sparkContext.broadcast(
            table.filter(
                F.pmod(F.xxhash64(*key), F.lit(num_blocks)) == block_id
            ).toArrow()
        )
        result_df = block_fn(block)
        result_df.write.parquet((scratch_folder / str(block_id)).path)
        block.destroy()
    return spark.read.schema(result_df.schema).parquet(
        scratch_folder.path, recursiveFileLookup=True
    )
