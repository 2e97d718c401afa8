"""Test tokenization, token files and packing against full-text encoding with the tokenizers library."""

import json
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    sort_rows,
    unpack_sequences,
    generate_text,
    table,
)
from tests.support import assert_rows_equal, collect_sorted_rows
from visitbook.llm import packing, tokenizing
from visitbook.llm.packing import (
    assemble_sequences,
    chunk_documents,
    find_best_fill,
    pack_chunks,
    plan_sequences,
)
from visitbook.llm.queries import (
    packed_files,
    packed_pieces,
    packing_encoder,
    tokenized_documents,
)
from visitbook.llm.token_files import TokenFile, read_token_files, write_token_files
from visitbook.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from visitbook.operators.checks import CheckFailed

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name, text, end_id):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def encode_texts(tokenizer_path, texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    encoded_batches = DocumentEncoder(tokenizer_path, end_id=7).encode(
        iter([batch[:3], batch[3:]])
    )
    return [
        doc_tokens.tolist()
        for _, ids, lengths in encoded_batches
        for doc_tokens in np.split(ids, np.cumsum(lengths)[:-1])
    ]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def read_documents(input_dir):
    columns = pq.read_table(input_dir / "documents.parquet").to_pydict()
    return sorted(zip(columns["doc_id"], columns["text"]))


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_fragment_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "ENCODED_BYTES_AT_ONCE", 50_000)
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 100_000)
    fragments = [
        " ",
        "\n",
        " ",
        "　",
        ".",
        ",",
        "a",
        "Σ",
        "'s",
        "1",
        "́",
        "<|endoftext|>",
    ]
    texts = [*EDGE_CASE_TEXTS, *map("".join, product(fragments, repeat=4))]
    assert encode_texts(get_tokenizer_path(name), texts) == [
        reference_token_ids(name, text, 7) for text in texts
    ]


def test_falls_back_to_full_text_when_tokenizer_may_merge_across_words(tmp_path):
    tokenizer_config = json.loads(Path(get_tokenizer_path(BYTES)).read_text("utf-8"))
    tokenizer_config["pre_tokenizer"].update(add_prefix_space=True, use_regex=False)
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(tokenizer_config))
    assert encode_texts(str(path), EDGE_CASE_TEXTS[:-1]) == [
        reference_token_ids(str(path), text, 7) for text in EDGE_CASE_TEXTS[:-1]
    ]


@pytest.mark.parametrize("end_id, id_type", [(1, pa.uint16()), (70_000, pa.uint32())])
def test_token_files_round_trip_documents_and_sequences(
    spark, no_broadcast, tmp_path, monkeypatch, end_id, id_type
):
    monkeypatch.setattr(tokenizing, "ENCODED_BYTES_AT_ONCE", 300)
    rows = [
        *EDGE_CASE_ROWS,
        *[(n * 37 % 101 - 20, generate_text(n, n % 23)) for n in range(101)],
    ]
    output = tmp_path / "token files"
    encoder = DocumentEncoder(get_tokenizer_path(WORDS), end_id)
    manifest = sorted(
        write_token_files(
            table(spark, rows), encoder, str(output), 16, tokens_per_file=250
        ).collect()
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1]))
    token_ids = [reference_token_ids(WORDS, text, end_id) for _, text in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], start, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for row, start, doc_tokens in zip(rows, starts, token_ids)
    ]
    (output / "tokens-left-by-a-lost-task.arrows").write_text(
        "made up, and not in the manifest"
    )
    assert_rows_equal(read_token_files(spark, str(output)), expected)

    files = [TokenFile(str(output / entry.file)) for entry in manifest]
    allocated_before = pa.total_allocated_bytes()
    sequences = [file[index] for file in files for index in range(len(file))]
    assert pa.total_allocated_bytes() <= allocated_before and len(files) > 8
    assert [
        token for tokens, mask in sequences for token in tokens.filter(mask).to_pylist()
    ] == sum(token_ids, [])
    assert sum(mask.false_count > 0 for _, mask in sequences) <= len(files)
    schema = pa.ipc.open_stream(output / manifest[0].file).schema
    assert schema.types[:2] == [pa.list_(id_type, 16), pa.list_(pa.bool_(), 16)]


def test_write_token_files_handles_empty_input_and_refuses_to_overwrite(spark, output):
    docs = table(spark, [])
    encoder = packing_encoder()
    assert (
        write_token_files(docs, encoder, str(output)).count()
        == read_token_files(spark, str(output)).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, encoder, str(output))


def test_tokenized_documents_query_returns_every_document(spark, data):
    tokens_by_doc = {
        doc_id: reference_token_ids(WORDS, text, 1)
        for doc_id, text in read_documents(data / "sf0.001")
    }
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(doc_tokens), checksum(doc_tokens))
        for (doc_id, doc_tokens), start in zip(tokens_by_doc.items(), starts)
    ]
    assert_rows_equal(tokenized_documents(spark, str(data / "sf0.001")), expected)


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 60),
)
def test_best_fill_matches_brute_force_optimum(counts, capacity):
    choices = product(
        *[range(0, length * count + 1, length) for length, count in counts.items()]
    )
    pattern = find_best_fill(counts, capacity)
    assert sum(pattern.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )
    assert pattern <= Counter(counts)


def test_packing_plan_for_billions_of_chunks_is_compact_and_complete():
    counts = {length: 10**9 // (length + 50) + length for length in range(1, 257)}
    plan = list(plan_sequences(counts, 256))
    used_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 256
        used_counts.update(
            {length: n_chunks * repeats for length, n_chunks in pattern.items()}
        )
    total_tokens = sum(length * count for length, count in counts.items())
    assert (
        used_counts == counts
        and len(plan) < 1_000
        and total_tokens > 0.999 * 256 * sum(repeats for _, repeats in plan)
    )


def test_sequences_contain_each_token_once_regardless_of_partitioning(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_SLICE", 10)
    rows = [*EDGE_CASE_ROWS, *[(n, generate_text(n % 60, n % 60)) for n in range(90)]]
    chunks = chunk_documents(table(spark, rows), packing_encoder(), 64, "<u2")
    packed_chunks = pack_chunks(chunks, 64)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_chunks, 64, "<u2", pad_id=9).collect()
    }
    actual = []
    for chunk in packed_chunks.collect():
        sequence = sequences[chunk.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u2").tolist()
        assert ids[sequence.n_tokens :] == [9] * (64 - sequence.n_tokens)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id
        actual.append(
            (chunk.doc_id, chunk.start, ids[chunk.offset : chunk.offset + chunk.length])
        )
    encoded_docs = [
        (doc_id, reference_token_ids(BYTES, text, 0)) for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(
        (n, start, ids[start : start + 64])
        for n, ids in encoded_docs
        for start in range(0, len(ids), 64)
    )
    assert sorted(sequences) == list(range(len(sequences)))

    monkeypatch.setattr(packing, "PIECES_PER_SLICE", 1_000)
    assert collect_sorted_rows(
        pack_chunks(chunks.repartition(5), 64)
    ) == collect_sorted_rows(packed_chunks)


def test_shards_contain_each_token_once_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "TEXT_BYTES_PER_SHARD", 100_000)
    monkeypatch.setattr(packing, "_SEQUENCES_AT_ONCE", 100)
    rows = [*EDGE_CASE_ROWS, *[(n, generate_text(n % 60, n % 60)) for n in range(300)]]
    packed = packing.pack_documents(table(spark, rows), packing_encoder(), 64, pad_id=9)
    sequences = packed.collect()
    encoded_docs = [
        (doc_id, reference_token_ids(BYTES, text, 0)) for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids[start : start + 64])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 64)
    ]
    assert sort_rows(unpack_sequences(sequences, 64, pad_id=9)) == sort_rows(expected)
    assert sum(sequence.n_tokens for sequence in sequences) > 0.99 * 64 * len(sequences)

    shard_sizes = Counter(sequence.shard for sequence in sequences)
    assert len(shard_sizes) > 2 and {row[:2] for row in sequences} == {
        (shard, index) for shard in shard_sizes for index in range(shard_sizes[shard])
    }
    repacked = packing.pack_documents(
        table(spark, rows[::-1]).repartition(5), packing_encoder(), 64, pad_id=9
    )
    assert sort_rows(repacked.collect()) == sort_rows(sequences)


def test_packed_files_contain_every_chunk_with_attention_mask(spark, data, output):
    chunks = []
    for entry in packed_files(spark, str(data / "sf0.001"), str(output)).collect():
        file = TokenFile(str(output / entry.file))
        assert len(file) == entry.n_sequences and {
            len(values) for values in file[0]
        } == {1024}
        for sequence in pa.ipc.open_stream(output / entry.file).read_all().to_pylist():
            spans = pairwise(
                [*sequence["doc_offsets"], sum(sequence["attention_mask"])]
            )
            chunks += [
                (n, sequence["input_ids"][start:stop])
                for n, (start, stop) in zip(sequence["doc_ids"], spans)
            ]
    encoded_docs = [
        (doc_id, reference_token_ids(BYTES, text, 0))
        for doc_id, text in read_documents(data / "sf0.001")
    ]
    assert sorted(chunks) == sorted(
        (n, ids[offset : offset + 1024])
        for n, ids in encoded_docs
        for offset in range(0, len(ids), 1024)
    )


def test_packing_handles_empty_input_and_rejects_oversized_chunks_and_token_ids(spark):
    assert_rows_equal(
        pack_chunks(chunk_documents(table(spark, []), packing_encoder())), []
    )
    with pytest.raises(CheckFailed, match="1 to 8 tokens"):
        pack_chunks(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, start long, length long"),
            8,
        )
    with pytest.raises(CheckFailed, match="do not fit"):
        chunk_documents(table(spark, []), packing_encoder(), id_type="u1")


def test_packing_query_leaves_no_gaps_and_little_padding(spark, data):
    tokens_by_doc = {
        doc_id: reference_token_ids(BYTES, text, 0)
        for doc_id, text in read_documents(data / "sf0.001")
    }
    sequence_lengths = defaultdict(int)
    covered_positions = defaultdict(list)
    for chunk in sorted(
        packed_pieces(spark, str(data / "sf0.001")).collect(),
        key=lambda chunk: chunk.offset,
    ):
        doc_tokens, end = tokens_by_doc[chunk.doc_id], chunk.start + chunk.length
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            checksum(doc_tokens[chunk.start : end]),
            len(doc_tokens),
        )
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        covered_positions[chunk.doc_id] += range(chunk.start, end)
    assert all(
        sorted(covered_positions[doc_id]) == list(range(len(doc_tokens)))
        for doc_id, doc_tokens in tokens_by_doc.items()
    )
    assert max(sequence_lengths.values()) <= 1024 and sum(
        sequence_lengths.values()
    ) > 0.98 * 1024 * len(sequence_lengths)
