"""Tests for main-text extraction. All sites and pages are synthetic."""

import html
import random
import re
from functools import cache
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import generate_text, table
from tests.support import assert_rows_equal
from visitbook.llm.html_lines import FURNITURE, extract_page_lines
from visitbook.llm.page_differencing import find_common_lines, extract_main_text
from visitbook.llm.queries import page_texts

PAGE_SCHEMA = "page_id long, url string, html string"


def run_extraction(spark, rows):
    return extract_main_text(table(spark, rows, PAGE_SCHEMA)).select("page_id", "text")


def wrap_in_divs(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_alignment_is_longest_common_subsequence(first, second):
    @cache
    def lcs_length(left, right):
        if not left or not right:
            return 0
        diagonal = lcs_length(left[1:], right[1:]) + (left[0] == right[0])
        return max(lcs_length(left[1:], right), lcs_length(left, right[1:]), diagonal)

    indices = sorted(find_common_lines(list(first), list(second)))
    remaining = iter(second)
    assert len(indices) == lcs_length(first, second) and all(
        first[index] in remaining for index in indices
    )


@pytest.mark.parametrize(
    "markup, lines",
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;lt;&#233;<br>e<p>f",
            ["a bc d &lt;é", "e", "f"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- c --><![odd[ x ]]>1 < 2',
            ["1 < 2"],
        ),
        ("<nav><ul><li>m<li>n</nav>a</b></div><footer>f", ["a"]),
        (
            '<p class="ad-slot">x<p class="lead read">a<p hidden>h<div id=cookieNotice>c</div>',
            ["a"],
        ),
        (
            '<div class="has-sidebar"><h2 id="menu">a</h2><div role="navigation">n</div></div>',
            ["a"],
        ),
        (
            "<form><label>l</label><article><header><h1>a</h1>by</header><p>b</article></form>",
            ["a", "b"],
        ),
        (
            '<section class="comments"><article>c</article></section><div><a>x</a> | <a>y</a></div><p><a>a</a>',
            ["a"],
        ),
        ("<div>" * 5_000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_extracts_clean_lines_from_markup(markup, lines):
    assert [
        line for line, kind in zip(*extract_page_lines(markup)) if kind != FURNITURE
    ] == lines


@pytest.mark.parametrize("ranges", [1, 7, 30])
def test_removes_unmarked_boilerplate_regardless_of_partitioning(
    spark, no_broadcast, configure, ranges
):
    configure({"spark.sql.shuffle.partitions": ranges})
    rows, expected = [], []
    for n in range(48):
        host, section = (
            ("big.example", n % 14) if n < 42 else (f"small{n % 3}.example", 0)
        )
        body_lines = [generate_text((n, line), 12) for line in range(3)]
        page = wrap_in_divs(
            f"Welcome to {host}",
            body_lines[0],
            f"More in section {section}",
            *body_lines[1:],
            "Thanks for reading",
        )
        rows.append(
            (
                n,
                f"{('http', 'https')[n % 2]}://{host.upper() if n % 5 else host}/{section}/{n}#top",
                page,
            )
        )
        expected.append((n, "\n".join(body_lines)))
    assert_rows_equal(run_extraction(spark, rows), expected)


def test_articles_keep_shared_prose_but_drop_shared_and_marked_boilerplate(spark):
    def build_page(n):
        article = f"<h1>Title {n}</h1><div>Print this</div><p>A common quote.</p><aside>Tip {n}</aside><p>Body {n}</p>"
        return f"<p>Weather {n}</p><article>{article}</article>"

    rows = [(n, f"http://news.example/{n}", build_page(n)) for n in range(4)]
    assert_rows_equal(
        run_extraction(spark, rows),
        [(n, f"Title {n}\nA common quote.\nBody {n}") for n in range(4)],
    )


def test_preserves_main_text_despite_misleading_attributes_and_teasers(spark):
    body = generate_text("body", 40)
    cases = {
        f'<div class="content-with-sidebar"><article><p>{body}</article></div>': body,
        f'<div class="right-sidebar"><article><p>{body}<div class="ad">Buy</div></article><p>More</div>': body,
        f'<article class="post comments-open"><p>{body}</article>': body,
        f'<article class="sponsored"><p>{body}</article><div id="comments"><article>{body * 2}</article></div>': body,
        f'<article><section id="related-work">{body}</section><div class="related-links">More</div></article>': body,
        '<p>The <span class="share-price">42 dollar</span> price</p>': "The 42 dollar price",
        '<p><b class="ad">Ads</b> sell. <span class="ad">Buy now</span></p>': "Ads sell.",
        f"<main><p>{body}</main><article><p>Read this next</article>": body,
        f"<h1>Title</h1><p>{body}</p><article><h2>Read this next</h2></article>": f"Title\n{body}",
        f'<p>{body}</p><div class="sidebar"><article>Read this next</article></div>': body,
        f"<main>Loading</main><article><p>{body}</article>": body,
    }
    assert_rows_equal(
        run_extraction(spark, [(n, None, page) for n, page in enumerate(cases)]),
        list(enumerate(cases.values())),
    )


def test_preserves_text_of_duplicate_pages_with_different_view_counts(spark):
    pages = [
        [*[generate_text(line, 20) for line in range(3)], f"Viewed {n} times"]
        for n in range(3)
    ]
    rows = [
        (n, f"http://news.example/story?from={n}", wrap_in_divs(*lines))
        for n, lines in enumerate(pages)
    ]
    assert_rows_equal(
        run_extraction(spark, rows),
        [(n, "\n".join(lines)) for n, lines in enumerate(pages)],
    )


def test_neighbour_has_longest_common_path_prefix_on_same_host(spark, no_broadcast):
    rng = random.Random(0)
    paths = sorted(
        {"/" + "".join(rng.choices("ab/", k=rng.randint(1, 6))) for _ in range(50)}
    )
    rng.shuffle(paths)

    def build_shared_lines(n):
        """Build one line shared with each other page, so the removed line identifies the selected neighbour."""
        return {
            f"{min(n, other_id):02d}-{max(n, other_id):02d}": other_id
            for other_id in range(len(paths))
            if other_id != n
        }

    rows = [
        (n, f"http://host{n % 2}.example{path}", wrap_in_divs(*build_shared_lines(n)))
        for n, path in enumerate(paths)
    ]
    for page in extract_main_text(
        table(spark, rows, PAGE_SCHEMA), neighbours=1
    ).collect():
        n, lines = page.page_id, build_shared_lines(page.page_id)
        (removed_line,) = lines.keys() - page.text.split("\n")
        prefix_lengths = {
            other_id: len(commonprefix([paths[n], paths[other_id]]))
            for other_id in lines.values()
            if other_id % 2 == n % 2
        }
        assert prefix_lengths[lines[removed_line]] == max(prefix_lengths.values())


def test_aligns_long_pages_with_reordered_lines():
    lines = [f"line {n}" for n in range(3_000)]
    assert find_common_lines(lines, lines[2_000:] + lines[:2_000]) == set(range(2_000))


def test_handles_edge_case_pages(spark):
    long_body = [generate_text(n, 8) for n in range(5_000)]
    duplicate_row = (1, "http://copies.example/a", wrap_in_divs("Menu", "Story"))
    rows = [
        *[
            duplicate_row,
            duplicate_row,
            (2, "http://copies.example/b", wrap_in_divs("Menu", "Other story")),
        ],
        *[
            (3, None, wrap_in_divs("Same", "one")),
            (None, None, wrap_in_divs("Same", "two")),
        ],
        *[
            (5, "http://void.example/a", None),
            (6, "http://void.example/b", ""),
            (7, "::not a url", "plain"),
        ],
        *[
            (8, "//long.example/a", wrap_in_divs(*long_body, "first")),
            (9, "//long.example/b", wrap_in_divs("second", *long_body)),
        ],
        (10, "http://alone.example", wrap_in_divs(*long_body)),
    ]
    expected_texts = [
        "Story",
        "Story",
        "Other story",
        "Same\none",
        "Same\ntwo",
        "",
        "",
        "plain",
    ]
    expected_texts += map(
        "\n".join, ([*long_body, "first"], ["second", *long_body], long_body)
    )
    assert_rows_equal(
        run_extraction(spark, rows),
        [(row[0], text) for row, text in zip(rows, expected_texts)],
    )
    assert_rows_equal(run_extraction(spark, []), [])


def test_page_texts_query_extracts_article_from_each_page(spark, data):
    expected = []
    for page in pq.read_table(data / "sf0.1" / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        lines = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(
        page_texts(spark, str(data / "sf0.1")).drop("n_shared_lines"), expected
    )
