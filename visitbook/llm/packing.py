"""Pack documents into fixed-capacity sequences using the minimum bin slack heuristic.

The method follows Gupta and Ho (1999), with each bin seeded by the longest chunk as in Fleszar and Hindi (2002).
The packing plan is built from a histogram of chunk lengths, so its size depends on the capacity, not the corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitbook.functions.basics import typed_literal
from visitbook.llm.corpus import to_binary_array, select_texts, release_memory_after
from visitbook.llm.tokenizing import DocumentEncoder
from visitbook.operators.checks import CheckFailed, collect_bounded
from visitbook.workspace import materialize, get_shuffle_partitions

SEQUENCE_CAPACITY = 1024
PIECES_PER_SLICE = 256
TEXT_BYTES_PER_SHARD = 16 << 20
_BYTES_PER_ROW = 64
_SEQUENCES_AT_ONCE = 1024
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = SEQUENCE_CAPACITY,
    id_type: DTypeLike = "<u4",
) -> DataFrame:
    """Tokenize each document and split it into chunks of ``capacity`` tokens, plus a shorter one for any remainder.

    Returns ``doc_id``, the chunk's ``start`` in its document, its ``length``, the document's ``doc_tokens``, and
    ``ids``, the chunk's token ids serialized as ``id_type``. Null or empty text yields one chunk containing the
    end-of-document token. Rows with a duplicate or null ``doc_id`` are chunked normally, so a document upsampled by a
    data mix is packed once per occurrence. Other columns are ignored, and empty input returns no rows.
    """
    if not np.can_cast(encoder.narrowest_type, id_type):
        raise CheckFailed(f"The tokenizer's ids do not fit in {np.dtype(id_type)}")
    encode = encoder.on_executors(docs.sparkSession)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_lengths in encode(batches):
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            starts = (
                np.arange(len(doc_indices))
                - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
            ) * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": to_binary_array(
                        token_ids.astype(id_type), np.append(0, np.cumsum(lengths))
                    ),
                }
            )

    return select_texts(docs).mapInArrow(
        chunk_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    ``chunks`` must have ``doc_id``, ``start`` and a ``length`` between 1 and ``capacity``. Other columns are passed
    through. Chunks of equal length are assigned in hash order, so the result does not depend on partitioning.
    Any existing assignment is overwritten, and empty input returns no rows.
    """
    spark = chunks.sparkSession
    # Token ids only compress with a codec that uses entropy coding.
    chunks = materialize(chunks.drop("sequence_id", "offset"), compression="zstd")
    counts = dict(
        collect_bounded(
            chunks.groupBy("length").agg(F.count("*")), capacity, "different lengths"
        )
    )
    if not all(length and 0 < length <= capacity for length in counts):
        raise CheckFailed(f"Every piece must have 1 to {capacity} tokens")

    slots = np.array(list(_slots(counts, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    plan = spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, slots.T))))
    assigned = (
        _rank_within_length(chunks, counts)
        .join(F.broadcast(plan), "length")
        .filter("first_rank <= rank AND rank < end_rank")
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(
    packed_chunks: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    id_type: DTypeLike = "<u4",
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``doc_ids``, their ``offsets``, ``n_tokens`` and padded ``ids``.

    ``packed_chunks`` is the output of ``pack_chunks``. Null and duplicate document ids are preserved, other columns
    are ignored, and empty input returns no rows.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padding = np.array(pad_id, id_type).tobytes()
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        "n_tokens",
        F.call_function(
            "rpad", token_ids, F.lit(capacity * len(padding)), F.lit(padding)
        ).alias("ids"),
    )


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = SEQUENCE_CAPACITY,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into training-ready sequences, shuffling the token ids only once.

    Chunks are hash-partitioned into shards of about ``TEXT_BYTES_PER_SHARD`` of text, so each shard is a random sample
    of the corpus. Shards are planned and packed independently. Returns ``shard``, the sequence's ``position`` in it,
    ``doc_ids``, their ``offsets``, ``n_tokens`` and ``ids``, padded to ``capacity`` and serialized in the encoder's
    narrowest dtype. Nulls, empty texts and duplicates are handled as in ``chunk_documents``. Hash ties are broken by
    document id, start and content, so the result does not depend on partitioning.
    """
    id_type = encoder.narrowest_type
    text_bytes = (
        select_texts(docs)
        .agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_ROW))
        .first()[0]
    )
    num_shards = (text_bytes or 0) // TEXT_BYTES_PER_SHARD + 1

    def sort_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = pa.Table.from_batches(list(batches))
        chunks = chunks.sort_by(
            [
                (name, "ascending")
                for name in ("length", "turn", "doc_id", "start", "ids")
            ]
        )
        yield from release_memory_after(_pack_shard(chunks, capacity, id_type, pad_id))

    chunks = chunk_documents(docs, encoder, capacity, id_type).withColumn(
        "turn", F.xxhash64("doc_id", "start", "ids")
    )
    sharded = chunks.select(
        F.pmod("turn", F.lit(num_shards)).alias("shard"),
        "turn",
        "doc_id",
        "start",
        "length",
        "ids",
    )
    schema = "shard long, position long, doc_ids array<long>, offsets array<long>, n_tokens long, ids binary"
    return sharded.groupBy("shard").applyInArrow(sort_and_pack, schema)


def _pack_shard(
    chunks: pa.Table, capacity: int, id_type: np.dtype, pad_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's packed sequences in random order rather than plan order. ``chunks`` must be sorted by length."""
    lengths = chunks["length"].to_numpy()
    shard = chunks["shard"][0].as_py()
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for length, first_rank, end_rank, per_sequence, sequence_id, offset in _slots(
        Counter(lengths.tolist()), capacity
    ):
        indices = np.searchsorted(lengths, length) + np.arange(first_rank, end_rank)
        sequence_deltas, slot_indices = np.divmod(np.arange(len(indices)), per_sequence)
        sequence_ids[indices], offsets[indices] = (
            sequence_id + sequence_deltas,
            offset + slot_indices * length,
        )

    positions = np.random.default_rng(shard).permutation(sequence_ids.max() + 1)[
        sequence_ids
    ]
    order = np.lexsort([offsets, positions])
    sequence_bounds = np.append(0, np.cumsum(np.bincount(positions)))
    for batch_start in range(0, len(sequence_bounds) - 1, _SEQUENCES_AT_ONCE):
        bounds = sequence_bounds[batch_start : batch_start + _SEQUENCES_AT_ONCE + 1]
        chunk_indices = order[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        n_tokens = np.add.reduceat(lengths[chunk_indices], bounds[:-1])
        token_ids = np.full((len(n_tokens), capacity), pad_id, id_type)
        token_buffer = chunks["ids"].take(chunk_indices).combine_chunks().buffers()[2]
        token_ids[np.arange(capacity) < n_tokens[:, None]] = np.frombuffer(
            token_buffer, id_type, n_tokens.sum()
        )
        yield pa.record_batch(
            {
                "shard": np.full(len(token_ids), shard),
                "position": batch_start + np.arange(len(token_ids)),
                "doc_ids": pa.ListArray.from_arrays(
                    bounds, chunks["doc_id"].take(chunk_indices).combine_chunks()
                ),
                "offsets": pa.ListArray.from_arrays(bounds, offsets[chunk_indices]),
                "n_tokens": n_tokens,
                "ids": to_binary_array(
                    token_ids.ravel(), np.arange(len(token_ids) + 1) * capacity
                ),
            }
        )


def find_best_fill(counts: Mapping[int, int], remaining_capacity: int) -> Counter:
    """Return the chunk counts by length that best fill ``remaining_capacity`` without exceeding it.

    Solves a bounded subset-sum problem with a bitset, preferring longer chunks. Bit ``s`` of ``reachable`` is set if
    the lengths considered so far can sum to ``s``. Backtracking through its earlier values recovers the number of
    chunks of each length in the best sum.
    """
    reachable = 1
    capacity_mask = (2 << remaining_capacity) - 1
    history = []
    for length in sorted(
        (length for length in counts if length <= remaining_capacity), reverse=True
    ):
        history.append((length, reachable))
        for _ in range(min(counts[length], remaining_capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable >> remaining_capacity:
            break

    pattern = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not (prev_reachable >> total) & 1:
            pattern[length] += 1
            total -= length
    return pattern


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns, each with the number of sequences that use it, until all chunks are assigned."""
    remaining = +Counter(counts)
    while remaining:
        longest = Counter([max(remaining)])
        pattern = longest + find_best_fill(
            remaining - longest, capacity - max(remaining)
        )
        repeats = min(
            remaining[length] // num_chunks for length, num_chunks in pattern.items()
        )
        remaining -= {
            length: num_chunks * repeats for length, num_chunks in pattern.items()
        }
        yield pattern, repeats


def _slots(counts: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield the packing plan as rows of ``_SLOT_COLUMNS``, each assigning a rank range of equal-length chunks."""
    assigned, sequence_id = Counter(), 0
    for pattern, repeats in plan_sequences(counts, capacity):
        offset = 0
        for length, num_chunks in sorted(pattern.items(), reverse=True):
            yield length, assigned[length], assigned[
                length
            ] + num_chunks * repeats, num_chunks, sequence_id, offset
            assigned[length] += num_chunks * repeats
            offset += num_chunks * length
        sequence_id += repeats


def _rank_within_length(chunks: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Return each chunk as a ``piece`` struct with its ``length`` and its ``rank`` among chunks of that length.

    Frequent lengths are split into hash slices and ranked in parallel to avoid skew.
    """
    max_slices = 4 * get_shuffle_partitions(chunks.sparkSession)
    max_length = max(counts, default=0)
    slice_counts = [
        min(counts.get(length, 0) // PIECES_PER_SLICE + 1, max_slices)
        for length in range(max_length + 1)
    ]
    chunk_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "start"), 32)
    slice_id = F.shiftright(
        chunk_hash
        * typed_literal(slice_counts, "array<int>")[F.col("length").cast("int")],
        32,
    )
    sliced = chunks.select(
        "length",
        slice_id.alias("slice"),
        chunk_hash.alias("turn"),
        F.struct("*").alias("piece"),
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    )
    offsets = (
        sliced.groupBy("length", "slice")
        .count()
        .withColumn("before", cumulative_count - F.col("count"))
    )
    tie_breakers = [
        F.col("piece")[name] for name, dtype in chunks.dtypes if "map<" not in dtype
    ]
    slice_window = Window.partitionBy("length", "slice").orderBy("turn", *tie_breakers)
    ranked = sliced.withColumn("place", F.row_number().over(slice_window)).join(
        offsets, ["length", "slice"]
    )
    return ranked.selectExpr("piece", "length", "before + place - 1 AS rank")
