from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    replace_random_words,
    collect_id_text_pairs,
    unpack_sequences,
    generate_text,
    table,
)
from visitbook.workspace import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_labels(directory, labels):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(
        pa.table([list(labels), list(labels.values())], schema=schema),
        directory / "labels.parquet",
    )


def test_each_stage_applies_its_transformation(spark, tmp_path):
    texts = {
        n: f"{generate_text(n, 100)}\nPosted on day {n} by the editors"
        for n in range(40)
    }
    # Add synthetic low-quality documents, then an exact duplicate and a near duplicate.
    texts |= {n: generate_text(n, 100).replace(" ", "### ") for n in range(40, 60)}
    texts |= {60: texts[5], 61: replace_random_words(generate_text(6, 100), "copy", 1)}
    rows = [(n, text, "en", "abc"[n % 3], len(text)) for n, text in texts.items()]
    docs = table(
        spark,
        [*rows, rows[7], *[(*row, None, None, None) for row in EDGE_CASE_ROWS]],
        DOCUMENT_SCHEMA,
    )
    write_labels(tmp_path, {n: int(n < 40) for n in range(0, 60, 2)})

    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, str(tmp_path)))
        )
    filtered, cleaned, deduplicated, mixed, sequences = (
        result.collect() for result in results
    )
    for result in results[:-1]:
        assert_preserves_columns(result, docs)

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert (
        count_ids(filtered)
        == count_ids(cleaned)
        == Counter([*range(40), 7, 60, 61, 908, None])
    )
    assert [row.doc_id for row in cleaned if "Posted" in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert count_ids(deduplicated) == count_ids(cleaned) - Counter([60, 61])
    assert count_ids(deduplicated) != count_ids(mixed) <= count_ids(deduplicated * 2)
    assert Counter(
        doc_id for doc_id, chunk in unpack_sequences(sequences, 1024) if chunk[-1] == 0
    ) == count_ids(mixed)


def test_boilerplate_removal_keeps_one_near_duplicate_and_drops_leftover_fragments(
    spark,
):
    body = "\n".join(generate_text(("line", n), 20) for n in range(20))
    near_duplicate_rows = [(n, f"{body}\n{generate_text(n, 6)}") for n in range(8)]
    short_unique_row = (8, generate_text("short", 10))
    cleaned = materialize(
        corpus_pipeline.remove_boilerplate(
            spark, table(spark, [*near_duplicate_rows, short_unique_row]), ""
        )
    )
    assert collect_id_text_pairs(cleaned) == [near_duplicate_rows[0], short_unique_row]


def test_pipeline_packs_dense_sequences_without_duplicates_or_short_documents(
    spark, data
):
    documents = pq.read_table(data / "sf0.001" / "documents.parquet").to_pydict()
    texts = dict(zip(documents["doc_id"], documents["text"]))
    sequences = corpus_pipeline.run(spark, str(data / "sf0.001")).collect()
    packed_ids = {doc_id for doc_id, _ in unpack_sequences(sequences, 1024)}
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > len(texts) / 2
    )
    assert min(len(texts[doc_id].split()) for doc_id in packed_ids) >= 50
    assert sum(sequence.n_tokens for sequence in sequences) > 0.97 * 1024 * len(
        sequences
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    write_labels(tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
