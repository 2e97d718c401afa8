"""Extract the main text of web pages by diffing each page against those with the nearest URLs on the same host.

Pages with neighbouring paths usually share a template. Lines that they have in common, in the same order, are
therefore treated as boilerplate, and the rest as page content.
"""

from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitbook.llm.corpus import split_batches
from visitbook.llm.html_lines import (
    ARTICLE_PROSE,
    FURNITURE,
    IN_ARTICLE,
    UNMARKED,
    extract_page_lines,
)
from visitbook.workspace import get_shuffle_partitions

NEIGHBOURS = 2
# A neighbour is a near-duplicate if it contains at least this fraction of a page's text, including its longest line.
DUPLICATE_THRESHOLD = 0.75
_SORT_COLUMNS = ["host", "path", "turn"]
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)
_ROWS_PER_BATCH = 256


def extract_main_text(pages: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_shared_lines``.

    A line is shared if it is part of a longest common subsequence with each of the page's nearest ``neighbours``.
    Shared lines are removed unless the markup identifies them as article prose, which other pages may quote. Diffing
    cannot detect boilerplate that varies between pages, such as adverts and comments, so lines that are marked up as
    boilerplate or fall outside the page's article are removed afterwards.

    Duplicate and near-duplicate neighbours are skipped, so duplicate rows and mirrored articles keep their text. A
    page that has no URL or is the only one on its host has no shared lines. Null or empty HTML yields empty text, and
    long pages are not truncated. Ties between equally near neighbours go to the one that sorts first. Other columns
    are ignored, and empty input returns no rows.

    Pages are range-partitioned and sorted by host and path, so a large host is spread across many tasks. Pages at a
    partition boundary are replicated to the adjacent partition, so the result does not depend on the boundaries.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    keyed_pages = pages.select(
        F.lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        F.xxhash64("page_id").alias("turn"),
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.col("html").cast("string").alias("text"),
    )
    num_partitions = get_shuffle_partitions(pages.sparkSession)
    partitioner = _RangePartitioner(
        _collect_range_boundaries(keyed_pages, num_partitions, neighbours), neighbours
    )

    def parse_and_route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = []
            for page in batch.to_pylist():
                lines, kinds = extract_page_lines(page["text"])
                page.update(text="\n".join(lines), kinds=bytes(kinds))
                primary, replicas = partitioner.of(
                    tuple(page[name] for name in _SORT_COLUMNS)
                )
                rows += [
                    {**page, "range": partition, "lent": partition != primary}
                    for partition in (primary, *replicas)
                ]
            extra_fields = [
                ("kinds", pa.binary()),
                ("range", pa.int32()),
                ("lent", pa.bool_()),
            ]
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema([*batch.schema, *extra_fields])
            )

    def diff_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "page_id": pa.int64(),
                "url": pa.utf8(),
                "text": pa.utf8(),
                "n_shared_lines": pa.int64(),
            }
        )
        sorted_rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches)
        )
        results = (
            _extract_page_text(page, candidates, neighbours)
            for page, candidates in _with_neighbours(sorted_rows, neighbours)
        )
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    parsed = keyed_pages.mapInArrow(
        parse_and_route,
        f"{keyed_pages.schema.toDDL()}, kinds binary, range int, lent boolean",
    )
    ordered = parsed.repartitionById(num_partitions, "range").sortWithinPartitions(
        "range", *_SORT_COLUMNS, "text", "kinds"
    )
    extracted = ordered.mapInArrow(
        diff_pages, "page_id long, url string, text string, n_shared_lines long"
    )
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_shared_lines",
    )


def find_common_lines(lines: Sequence[str], other_lines: Sequence[str]) -> set[int]:
    """Return the indices in ``lines`` of a longest common subsequence (LCS) with ``other_lines``."""
    codes = {
        line: code for code, line in enumerate(set(lines).intersection(other_lines))
    }
    line_indices = [i for i, line in enumerate(lines) if line in codes]
    left, right = (
        np.array([codes[line] for line in side if line in codes])
        for side in (lines, other_lines)
    )
    return {line_indices[position] for position in _hirschberg_lcs(left, right, 0)}


def _hirschberg_lcs(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    """Yield the indices of an LCS in ``left``, shifted by ``offset``, using Hirschberg's linear-space algorithm."""
    if len(left) == len(right) and (left == right).all():
        yield from range(offset, offset + len(left))
    elif len(left) == 1:
        yield from [offset] if left[0] in right else []
    elif len(left) and len(right):
        mid = len(left) // 2
        split = np.argmax(
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        yield from _hirschberg_lcs(left[:mid], right[:split], offset)
        yield from _hirschberg_lcs(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for code in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == code))
        )
    return lengths


def _extract_page_text(page: dict, candidates: list[dict], neighbours: int) -> dict:
    """Return the page with its boilerplate removed. ``candidates`` holds the neighbouring pages, nearest first."""
    lines = page["text"].splitlines()
    kinds = page["kinds"]
    line_lengths = {
        i: len(lines[i]) for i, kind in enumerate(kinds) if kind != FURNITURE
    }

    def is_near_duplicate(common: set[int]) -> bool:
        matched_lengths = [line_lengths[i] for i in common & line_lengths.keys()]
        has_longest = max(matched_lengths, default=0) == max(
            line_lengths.values(), default=0
        )
        return has_longest and sum(matched_lengths) >= DUPLICATE_THRESHOLD * sum(
            line_lengths.values()
        )

    alignments = (
        find_common_lines(lines, other["text"].splitlines()) for other in candidates
    )
    usable_alignments = list(
        islice(
            (common for common in alignments if not is_near_duplicate(common)),
            neighbours,
        )
    )
    shared = set.intersection(*usable_alignments) if usable_alignments else set()

    content_indices = [
        i for i, kind in enumerate(kinds) if i not in shared or kind == ARTICLE_PROSE
    ]
    min_kind = IN_ARTICLE if max(kinds, default=FURNITURE) >= IN_ARTICLE else UNMARKED
    text = "\n".join(lines[i] for i in content_indices if kinds[i] >= min_kind)
    return {**page, "text": text, "n_shared_lines": len(shared)}


def _with_neighbours(
    pages: Iterator[dict], radius: int
) -> Iterator[tuple[dict, list[dict]]]:
    """Yield each non-replica page with the same-host pages within ``radius`` rows, longest common path prefix first."""
    window = deque([None] * 2 * radius, maxlen=2 * radius + 1)
    indices_by_distance = sorted(range(2 * radius + 1), key=lambda i: abs(i - radius))[
        1:
    ]
    for next_page in chain(pages, [None] * radius):
        window.append(next_page)
        page = window[radius]
        if page and not page["lent"]:
            window_pages = (
                window[i] for i in indices_by_distance if window[i] and page["host"]
            )
            candidates = [
                other
                for other in window_pages
                if (other["range"], other["host"]) == (page["range"], page["host"])
            ]
            yield page, sorted(
                candidates,
                key=lambda other: -len(commonprefix([page["path"], other["path"]])),
            )


def _collect_range_boundaries(
    keyed_pages: DataFrame, num_partitions: int, radius: int
) -> list[tuple[tuple, int]]:
    """Collect the first and last ``radius`` sort keys of each range partition as sorted (key, partition id) pairs.

    Only URLs and page ids are read.
    """

    def select_boundary_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            buffer = pa.concat_batches([buffer[:radius], buffer[radius:][-radius:]])
        if buffer is not None:
            yield buffer.append_column(
                "range",
                pa.array([TaskContext.get().partitionId()] * len(buffer), pa.int32()),
            )

    # Set the partition count explicitly, or Spark would size partitions by these small keys instead of the full pages.
    keys = (
        keyed_pages.select(_SORT_COLUMNS)
        .repartitionByRange(num_partitions, *_SORT_COLUMNS)
        .sortWithinPartitions(_SORT_COLUMNS)
    )
    rows = keys.mapInArrow(
        select_boundary_keys, f"{keys.schema.toDDL()}, range int"
    ).collect()
    return sorted((tuple(key), partition) for *key, partition in rows)


class _RangePartitioner:
    """Maps sort keys to range partitions and tracks which partitions need replicas of boundary pages."""

    def __init__(self, boundaries: list[tuple[tuple, int]], radius: int):
        self._keys = [key for key, _ in boundaries]
        self._numbers = [partition for _, partition in boundaries]
        self._borrowers = defaultdict(set)
        for i, (key, partition) in enumerate(boundaries):
            self._borrowers[key] |= set(
                self._numbers[max(i - radius, 0) : i + radius + 1]
            ) - {partition}

    def of(self, key: tuple) -> tuple[int, set[int]]:
        """Return the primary partition for a sort key and the other partitions that need a replica of its page."""
        return self._numbers[bisect_right(self._keys, key) - 1], self._borrowers.get(
            key, set()
        )
