"""Synthetic text data and shared test helpers."""

import random
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from visitbook.workspace import materialize

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row size count score kept label length start ids lines rest dropped leaf line text_hash copies target turn shard "
    "rank bucket component host range folder file verdict _salt _word _bits"
).split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate sentences of random synthetic words. Different seeds have almost no vocabulary overlap."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=3)) + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É É é x y \x1c \x00 🙂 漢字",
    " It's  spaced\t\toddly,\r\n\n and ends. \n",
    "before <|endoftext|> after",
    "x" * 5_000,
    generate_text("long", 30_000),
]
# The edge-case texts, followed by a duplicate row, a duplicate id and a null id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 900),
    (903, "one"),
    (903, "another"),
    (None, generate_text("no id", 60)),
]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Materialize the rows as a few files, adding columns whose names collide with the operators' internal ones."""
    df = spark.createDataFrame(rows, schema).coalesce(2)
    return materialize(
        df.withColumns({name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "a.b c"]})
    )


def collect_id_text_pairs(docs: DataFrame) -> list[tuple]:
    """Collect all ``(doc_id, text)`` pairs in a deterministic order."""
    return sort_rows(map(tuple, docs.select("doc_id", "text").collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def unpack_sequences(
    sequences: list[Row], seq_len: int, pad_id: int = 0
) -> list[tuple]:
    """Split packed sequences into ``(doc_id, token_ids)`` segments, validating their padding."""
    segments = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u2").tolist()
        assert sequence.offsets[0] == 0 and ids[sequence.n_tokens :] == [pad_id] * (
            seq_len - sequence.n_tokens
        )
        spans = pairwise([*sequence.offsets, sequence.n_tokens])
        segments += [
            (doc_id, ids[start:stop])
            for doc_id, (start, stop) in zip(sequence.doc_ids, spans, strict=True)
        ]
    return segments


def assert_preserves_columns(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert {tuple(row) for row in result.select(CONFLICTING_COLUMNS).collect()} == {
        tuple(CONFLICTING_COLUMNS)
    }


def capture_python_plans(spark: SparkSession, action) -> list[str]:
    """Run ``action`` and return the executed physical plans that contain a Python operator."""

    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        runs = store.executionsList(max(store.executionsCount() - 60, 0), 60)
        return {
            run.executionId(): run.physicalPlanDescription()
            for run in map(runs.apply, range(runs.size()))
        }

    last_execution_id = max(get_recent_plans(), default=-1)
    action()
    new_plans = [
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id > last_execution_id
    ]
    assert new_plans
    return [
        plan
        for plan in new_plans
        if any(node in plan for node in ("Python", "Pandas", "Arrow", "ExistingRDD"))
    ]
