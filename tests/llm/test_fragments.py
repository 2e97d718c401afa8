"""Test the fragment cache against uncached computation on full texts."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from visitbook.llm.fragments import FragmentCache


def at_spaces(content):
    return content == ord(" ")


@pytest.mark.parametrize("limit", [0, 2_000, 1 << 20])
def test_matches_uncached_results_despite_collisions_and_evictions(limit):
    def compute(fragments):
        return [
            pc.utf8_upper(fragments),
            pc.replace_substring_regex(fragments, r"\D", ""),
        ]

    cache = FragmentCache(2, limit)
    for size in [0, 1, 20, 20, 300, 5, 300]:
        texts = pa.array(
            ["", *(f"é{number} and  é{number // 2}" for number in range(size))]
        )
        expected = [column.cast(pa.large_binary()) for column in compute(texts)]
        assert cache.of(texts, at_spaces, compute) == expected


def test_cached_fragment_is_not_recomputed():
    cache = FragmentCache(1, 1 << 20)
    computed_fragments = []

    def compute(fragments):
        computed_fragments.extend(fragments.to_pylist())
        return [fragments]

    for _ in range(3):
        cache.of(pa.array([" word word", " word"]), at_spaces, compute)
    assert computed_fragments == [" word"]
