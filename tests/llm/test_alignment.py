"""Test cross-tokenizer alignment against a byte-level reference that encodes full texts with both libraries."""

import hashlib
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, generate_text, table
from tests.support import assert_rows_equal
from visitbook.llm import alignment, blocks, tokenizing
from visitbook.llm.alignment import align_tokenizers
from visitbook.llm.piece_encoding import SentencePieceEncoder
from visitbook.llm.queries import tokenizer_alignment, vocabulary_map
from visitbook.llm.token_paths import Aligner
from visitbook.llm.tokenizing import LibraryEncoder, get_tokenizer_path
from visitbook.operators import joins


def files():
    return get_tokenizer_path("byte_bpe_50k.json"), get_tokenizer_path(
        "piece_bpe_32k.model"
    )


@cache
def tokenizers():
    tokenizer_a = Tokenizer.from_file(files()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=files()[1])


@cache
def walked(text):
    """Align a text byte by byte and return its token counts, serialized groups and links as token id pairs."""
    a, b = tokenizers()
    encoding = a.encode(f" {text}", add_special_tokens=False)
    b_ids = b.encode(text or "")
    pieces = [b.id_to_piece(n).replace("▁", " ") for n in b_ids]
    pieces = [
        bytes([int(piece[1:-1], 16)]) if b.is_byte(n) else piece.encode()
        for n, piece in zip(b_ids, pieces)
    ]
    if (
        not text
        or a.decode(encoding.ids) != f" {text}"
        or b"".join(pieces) != f" {text}".encode()
    ):
        return (0, 0), [], []

    byte_to_token = [
        [pos for pos, token in enumerate(tokens) for _ in token]
        for tokens in (encoding.tokens, pieces)
    ]
    overlaps = [pair for pair, _ in groupby(zip(*byte_to_token))]
    groups = []
    a_ids = encoding.ids
    for (i, j), (prev_i, prev_j) in zip(overlaps, [(-1, -1), *overlaps]):
        if i != prev_i and j != prev_j:
            groups.append(({}, {}))
        groups[-1][0][i], groups[-1][1][j] = str(a_ids[i]), str(b_ids[j])
    serialized_groups = [
        "|".join(",".join(side.values()) for side in group) for group in groups
    ]
    return (
        (len(a_ids), len(b_ids)),
        serialized_groups,
        [(a_ids[i], b_ids[j]) for i, j in overlaps],
    )


def brute_force_alignment(rows):
    """Compute the expected token pair counts and the per-document metrics and alignment groups."""
    counts = Counter(pair for _, text in rows for pair in walked(text)[2])
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    documents = []
    for doc_id, text in rows:
        token_counts, groups, links = walked(text)
        num_best = sum(counts[pair] == max_counts[pair[1]] for pair in links)
        total = sum(map(counts.get, links))
        documents.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(links),
                num_best,
                total,
                ";".join(groups),
            )
        )
    return [
        (*pair, count, count == max_counts[pair[1]]) for pair, count in counts.items()
    ], documents


def make_aligner():
    a, b = map(Path, files())
    return Aligner(
        LibraryEncoder(a.read_text("utf-8"), special_as_text=True),
        SentencePieceEncoder(b.read_bytes()),
    )


def test_word_is_encoded_once_regardless_of_trailing_punctuation(monkeypatch):
    texts = [f"unbelievably{suffix} unbelievably" for suffix in ("", ".", ",")]
    aligner = make_aligner()
    expected = [";".join(walked(text)[1]) for text in texts]
    original_encode = SentencePieceProcessor.encode
    calls = []

    def spy_encode(model, text, **kwargs):
        calls.append(text)
        return original_encode(model, text, **kwargs)

    monkeypatch.setattr(SentencePieceProcessor, "encode", spy_encode)
    assert aligner.paths(pa.array(texts)).group_texts().to_pylist() == expected
    assert str(calls).count("unbelievably") == 1


def test_splitting_on_punctuation_and_newlines_preserves_groups():
    # Synthetic texts that put every character class on both sides of every split boundary.
    pieces = [" ", "\n", "\t", "\xa0", "▁", ".", ",", '"', "word", "É", "字", "1"]
    aligner = make_aligner()
    texts = list(map("".join, product(pieces, repeat=4)))
    for batch in (texts[::2], texts):
        expected = [";".join(walked(text)[1]) for text in batch]
        assert aligner.paths(pa.array(batch)).group_texts().to_pylist() == expected


def test_aligns_edge_cases_and_duplicates_with_multi_block_pair_counts(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 40_000)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 100)
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 50_000)
    monkeypatch.setattr(alignment, "ENCODED_BYTES_AT_ONCE", 2_000)
    monkeypatch.setattr(alignment, "_LINKS_AT_ONCE", 2_000)
    pieces = [
        " ",
        "\n",
        "\r",
        "▁",
        ".",
        "a",
        "é🙂",
        "'s",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
    ]
    texts = [
        *map("".join, product(pieces, repeat=3)),
        *[generate_text("copied", 12)] * 600,
        " " * 40,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 1_000)]
    aligned, (pairs, documents) = align_tokenizers(
        table(spark, rows), *files()
    ), brute_force_alignment(rows)
    assert len(pairs) * alignment._BYTES_PER_PAIR > blocks.BLOCK_BYTES
    assert aligned.texts.count() == len({text for _, text in rows})
    assert_rows_equal(aligned.pair_counts(), pairs)
    assert_rows_equal(
        aligned.per_document(aligned.measures().join(aligned.groups(), "text_key")),
        documents,
    )


def test_documents_without_tokens_get_zeros_and_empty_input_returns_no_rows(
    spark, tmp_path
):
    for name, rows in {"none": [], "blank": [(1, None), (2, ""), (3, "a▁b")]}.items():
        table(spark, rows).write.parquet(str(tmp_path / name / "documents.parquet"))
        assert_rows_equal(
            tokenizer_alignment(spark, str(tmp_path / name)),
            [(row[0], *[0] * 6, "") for row in rows],
        )
        assert_rows_equal(vocabulary_map(spark, str(tmp_path / name)), [])


def test_alignment_query_returns_metrics_and_group_hash_per_document(spark, data):
    columns = pq.read_table(data / "sf0.001" / "documents.parquet").to_pydict()
    _, documents = brute_force_alignment(list(zip(columns["doc_id"], columns["text"])))
    expected = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in documents
    ]
    assert_rows_equal(tokenizer_alignment(spark, str(data / "sf0.001")), expected)


def test_vocabulary_map_normalizes_link_counts_per_token_id(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [generate_text("copied", 40)] * 7 + ["unbelievably unbelievable belief"],
            1_000,
        ),
    ]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pairs = sorted(
        brute_force_alignment(rows)[0], key=lambda pair: (pair[1], -pair[2], pair[0])
    )
    expected = []
    for b_id, group in groupby(pairs, lambda pair: pair[1]):
        a_ids, _, counts, _ = zip(*group)
        expected.append(
            (b_id, sum(counts), list(a_ids), [count / sum(counts) for count in counts])
        )
    assert any(len(a_ids) > 1 for _, _, a_ids, _ in expected)
    assert_rows_equal(vocabulary_map(spark, str(tmp_path)), expected)
