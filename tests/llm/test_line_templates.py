"""Test line deduplication. All names and addresses are fictional."""

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    sort_rows,
    collect_id_text_pairs,
    generate_text,
    capture_python_plans,
    table,
)
from tests.support import assert_rows_equal
from visitbook.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    recurring_templates,
)
from visitbook.llm.queries import documents_without_boilerplate


def make_boilerplate_lines(n):
    name = ["ana", "ben", "cleo"][n % 3]
    topic = ["news", "sport", "arts", "food"][n % 4]
    return [
        f"Posted by {name} on 2021-03-{n:02d} under {topic} with thanks",
        f" Mail\t{name}@example.org  now\r",
    ]


def reference_drop_template_lines(rows):
    """Compute the expected result of template line removal in memory, using the default rules."""

    def tokenize(line):
        raw_tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in raw_tokens
        ]
        return tuple(masked if any(map(str.isalpha, "".join(masked))) else raw_tokens)

    def get_fields(line):
        return [(len(line), line[:2], *field) for field in enumerate(line)]

    lines = {tokenize(line) for _, text in rows for line in text.split("\n")} - {()}
    support = Counter(field for line in lines for field in get_fields(line))
    templates = {}
    texts = defaultdict(set)
    for line in lines:
        min_support = sorted(
            (support[field] for field in get_fields(line)), reverse=True
        )[math.ceil(len(line) * 60 / 100) - 1]
        templates[line] = tuple(
            field for field in get_fields(line) if support[field] >= min_support
        )
    for _, text in rows:
        for line in filter(None, map(tokenize, text.split("\n"))):
            texts[templates[line]].add(text)
    for doc_id, text in rows:
        retained_lines = [
            line
            for line in text.split("\n")
            if len(texts[templates.get(tokenize(line))]) < 5
        ]
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


def test_replaces_variable_fields_with_wildcards(spark):
    rows = [
        (
            n,
            "\n".join(
                [
                    *make_boilerplate_lines(n),
                    f"Posted by {generate_text(n, 7)}",
                    f"{n} {n}.5",
                ]
            ),
        )
        for n in range(24)
    ]
    expected = [
        ("Posted by <*> on <*> under <*> with thanks", 24),
        ("Mail <*> now", 24),
    ]
    assert_rows_equal(recurring_templates(table(spark, rows)), expected)


def test_drops_only_lines_recurring_in_enough_distinct_texts(
    spark, no_broadcast, configure
):
    configure({"spark.sql.shuffle.partitions": 3})
    bodies = {
        n: f"  {generate_text(n, 9)}\r\n\n" + "Only in four documents\n" * (n < 4)
        for n in range(6)
    }
    duplicates = [(n, "A text with many exact copies") for n in range(10, 20)]
    unchanged = [*duplicates, (30, "Often in one text\n" * 20), *EDGE_CASE_ROWS]
    rows = [
        (n, "{}\n{own}\n{}".format(*make_boilerplate_lines(n), own=text))
        for n, text in bodies.items()
    ]
    docs = table(
        spark,
        [
            *rows,
            rows[0],
            (None, rows[1][1]),
            (40, make_boilerplate_lines(9)[0]),
            *unchanged,
        ],
    )
    cleaned = drop_template_lines(docs)
    assert collect_id_text_pairs(cleaned) == sort_rows(
        [*bodies.items(), (0, bodies[0]), (None, bodies[1]), (40, ""), *unchanged]
    )
    assert_preserves_columns(cleaned, docs)


def test_can_keep_first_occurrence_and_drop_emptied_documents(spark):
    rows = [(n, f"Page {n} of 9\n{generate_text(n, n % 2)}") for n in range(2, 8)]
    docs = table(spark, [*rows, (1, ""), (0, None)])
    cleaned = drop_template_lines(
        docs, TemplateRules(keep_first=True), min_words_left=1
    )
    assert collect_id_text_pairs(cleaned) == sort_rows(
        [(0, None), (1, ""), rows[0], *[(n, generate_text(n, 1)) for n in (3, 5, 7)]]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_id_text_pairs(drop_template_lines(table(spark, []))) == []


def test_query_matches_reference_without_python_operators(spark, data):
    columns = pq.read_table(data / "sf0.01" / "documents.parquet").to_pydict()
    expected = list(
        reference_drop_template_lines(list(zip(columns["doc_id"], columns["text"])))
    )
    assert sum(num_dropped for *_, num_dropped in expected) > 100

    def assert_matches_reference():
        assert_rows_equal(
            documents_without_boilerplate(spark, str(data / "sf0.01")), expected
        )

    assert capture_python_plans(spark, assert_matches_reference) == []
