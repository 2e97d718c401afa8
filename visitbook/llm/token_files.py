"""Read and write token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map and index.

A directory contains ``*.arrows`` files and a Parquet table, ``manifest``, that defines their order. Token ids are
concatenated across documents and continue over sequence boundaries. Each file contains whole documents, and only its
last sequence is padded. Each sequence is one row:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them;
- ``attention_mask``: a fixed-size list of booleans, false for padding;
- ``doc_ids`` and ``doc_offsets``: the documents that start in the sequence, and their start offsets.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.llm.corpus import to_binary_array, slice_by_size, select_texts
from visitbook.llm.packing import SEQUENCE_CAPACITY
from visitbook.llm.tokenizing import DocumentEncoder, EncodedBatch
from visitbook.operators.groups import with_running_total
from visitbook.sources.folders import Folder
from visitbook.workspace import materialize

MANIFEST = "manifest"
SEQUENCE_LENGTH = 2048
TOKENS_PER_FILE = 1 << 26
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame,
    encoder: DocumentEncoder,
    output_dir: str,
    sequence_length: int = SEQUENCE_LENGTH,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Write all documents in id order to a directory with no existing token files, and return the manifest.

    The manifest lists each ``file`` with its ``n_sequences``, ``n_tokens`` and global token offset ``start``. It is
    written last and only includes files from successful tasks, so executor loss cannot corrupt the output.

    A null or empty text produces only the end-of-document token, and a long text spans multiple sequences. Rows with
    a null id sort first, and rows with duplicate ids are all written, ordered by text. Empty input produces an empty
    manifest. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    open_writer = partial(
        _StreamingWriter, length=sequence_length, id_type=encoder.narrowest_type
    )
    return _write_folder(
        sorted_docs,
        output_dir,
        encoder.on_executors(docs.sparkSession),
        open_writer,
        tokens_per_file,
    )


def write_packed_files(
    sequences: DataFrame,
    encoder: DocumentEncoder,
    output_dir: str,
    capacity: int = SEQUENCE_CAPACITY,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Write the output of ``pack_documents`` as is, without a shuffle, and return the manifest.

    Any packed sequence may end in padding, and ``doc_ids`` lists its chunks, so these files must be read by sequence
    rather than by document. Extra columns are ignored, and empty input produces an empty manifest.
    """
    open_writer = partial(
        _PackedWriter, length=capacity, id_type=encoder.narrowest_type
    )
    df = sequences.select("doc_ids", "offsets", "n_tokens", "ids")
    return _write_folder(df, output_dir, iter, open_writer, tokens_per_file)


def _write_folder(
    df: DataFrame,
    output_dir: str,
    preprocess: Callable[[Iterator[pa.RecordBatch]], Iterator],
    open_writer: Callable[[pa.NativeFile], "_SequenceWriter"],
    tokens_per_file: int,
) -> DataFrame:
    spark = df.sparkSession
    folder = Folder(spark, output_dir)
    if (folder / MANIFEST).exists():
        raise FileExistsError(f"{folder.path} already holds token files")
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        preprocessed = preprocess(batches)
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        for file_index, first_batch in enumerate(preprocessed):
            name = f"tokens-{task.partitionId():07d}-{file_index:05d}-{task.taskAttemptId()}.arrows"
            with fs.open_output_stream(f"{path}/{name}") as sink:
                writer = open_writer(sink)
                for batch in chain([first_batch], preprocessed):
                    writer.add(batch)
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.close()
            yield pa.record_batch(
                {
                    "file": [name],
                    "n_sequences": [writer.n_sequences],
                    "n_tokens": [writer.n_tokens],
                }
            )

    files = materialize(
        df.mapInArrow(write_partition, "file string, n_sequences long, n_tokens long")
    )
    running_totals = with_running_total(
        files.withColumn("corpus", F.lit(0)), "corpus", "file", F.col("n_tokens")
    )
    running_totals.selectExpr(
        *files.columns, "running - n_tokens AS start"
    ).write.parquet((folder / MANIFEST).path)
    return spark.read.parquet((folder / MANIFEST).path)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` as little-endian 32-bit integers."""
    folder = Folder(spark, input_dir)
    uri = folder.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from TokenFile(f"{uri}/{entry['file']}").documents(entry["start"])

    manifest = spark.read.parquet((folder / MANIFEST).path)
    files = manifest.repartition(max(manifest.count(), 1))
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random access to a token file's sequences. Local files are memory-mapped, and remote files are read once."""

    def __init__(self, uri: str):
        fs, path = FileSystem.from_uri(uri)
        with (
            pa.memory_map(path)
            if isinstance(fs, LocalFileSystem)
            else fs.open_input_stream(path)
        ) as source:
            self._table = pa.ipc.open_stream(source).read_all()

    def __len__(self) -> int:
        return len(self._table)

    def __getitem__(self, number: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        return (
            self._table["input_ids"][number].values,
            self._table["attention_mask"][number].values,
        )

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield document batches in the ``read_token_files`` schema. ``start`` is the file's global token offset."""
        tokens = pc.list_flatten(self._table["input_ids"])
        offsets = self._table["doc_offsets"].combine_chunks()
        doc_ids = self._table["doc_ids"].combine_chunks().flatten()
        starts = (
            pc.list_parent_indices(offsets).to_numpy() * (len(tokens) // len(self))
            + offsets.flatten().to_numpy()
        )
        doc_bounds = np.append(starts, len(tokens) - self[-1][1].false_count)
        for span in slice_by_size(np.diff(doc_bounds), _TOKENS_PER_READ):
            bounds = doc_bounds[span.start : span.stop + 1]
            ids = to_binary_array(
                tokens[bounds[0] : bounds[-1]].to_numpy().astype("<u4"),
                bounds - bounds[0],
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[span],
                    "start": start + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": ids,
                }
            )


class _SequenceWriter(ABC):
    """Base class that writes sequences to an Arrow stream and tracks sequence and token counts."""

    def __init__(self, sink: pa.NativeFile, length: int, id_type: np.dtype):
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_offsets": pa.list_(pa.int32()),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._length = length
        self._id_type = id_type
        self.n_tokens = self.n_sequences = 0

    @abstractmethod
    def add(self, batch) -> None:
        """Append a batch of tokens."""

    def close(self) -> None:
        self._stream.close()

    def _write(
        self,
        ids: np.ndarray,
        mask: np.ndarray,
        doc_ids: pa.Array,
        doc_offsets: pa.Array,
    ) -> None:
        token_columns = [
            pa.FixedSizeListArray.from_arrays(values, self._length)
            for values in (ids, mask)
        ]
        batch = pa.record_batch(
            [*token_columns, doc_ids, doc_offsets], names=self._schema.names
        )
        self._stream.write_batch(batch.cast(self._schema))
        self.n_sequences += len(doc_ids)


class _PackedWriter(_SequenceWriter):
    """Writes sequences that are already packed and padded."""

    def add(self, batch: pa.RecordBatch) -> None:
        n_tokens = batch["n_tokens"].to_numpy()
        ids_buffer = pa.concat_arrays([batch["ids"]]).buffers()[2]
        mask = (np.arange(self._length) < n_tokens[:, None]).ravel()
        self._write(
            np.frombuffer(ids_buffer, self._id_type),
            mask,
            batch["doc_ids"],
            batch["offsets"],
        )
        self.n_tokens += int(n_tokens.sum())


class _StreamingWriter(_SequenceWriter):
    """Writes full sequences as documents arrive, and buffers the remaining tokens."""

    def __init__(self, sink: pa.NativeFile, length: int, id_type: np.dtype):
        super().__init__(sink, length, id_type)
        self._ids = np.empty(0, id_type)
        self._doc_ids = pa.array([], pa.int64())
        self._doc_starts = np.empty(0, int)

    def add(self, batch: EncodedBatch) -> None:
        doc_ids, ids, doc_lengths = batch
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._doc_starts = np.concatenate(
            [self._doc_starts, len(self._ids) + np.cumsum(doc_lengths) - doc_lengths]
        )
        self._ids = np.concatenate([self._ids, ids])
        self.n_tokens += len(ids)
        self._flush(len(self._ids) // self._length)

    def close(self) -> None:
        self._flush(1 if len(self._ids) else 0)
        super().close()

    def _flush(self, n_sequences: int) -> None:
        if not n_sequences:
            return
        size = n_sequences * self._length
        ids = self._ids[:size]
        bounds = np.searchsorted(
            self._doc_starts, np.arange(n_sequences + 1) * self._length
        )
        n_started_docs = bounds[-1]
        doc_ids = pa.ListArray.from_arrays(bounds, self._doc_ids[:n_started_docs])
        doc_offsets = pa.ListArray.from_arrays(
            bounds, self._doc_starts[:n_started_docs] % self._length
        )
        self._write(
            np.pad(ids, (0, size - len(ids))),
            np.arange(size) < len(ids),
            doc_ids,
            doc_offsets,
        )
        self._ids, self._doc_ids = self._ids[size:], self._doc_ids[n_started_docs:]
        self._doc_starts = self._doc_starts[n_started_docs:] - size
