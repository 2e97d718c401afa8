"""Alignment paths between two tokenizations, A and B, of the same bytes.

A path has one *step* for each byte span between consecutive token boundaries. Each span lies in exactly one A token
and one B token, so the steps are the *links*: all pairs of overlapping tokens. A step records which of its two tokens
end there. An alignment *group* ends where both do. All operations are vectorized over batches of texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from visitbook.llm.corpus import to_binary_array
from visitbook.llm.fragments import (
    FragmentCache,
    concat_by_offsets,
    decode_binary_column,
)
from visitbook.llm.tokenizing import CACHE_BYTES, FragmentEncoder

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3
# Separator after an id in the serialized groups: within a side, between sides, between groups and after the last id.
_SEPARATORS = (",", "|", ";", "")


class RaggedArray(NamedTuple):
    """Flattened values for a batch of texts. Text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: np.dtype) -> RaggedArray:
        return cls(*decode_binary_column(column, dtype))

    def only_of(self, mask: np.ndarray) -> RaggedArray:
        """Keep the values of the texts selected by ``mask``. Other texts remain as empty rows."""
        sizes = np.diff(self.bounds)
        return RaggedArray(
            self.values[np.repeat(mask, sizes)], np.append(0, np.cumsum(sizes * mask))
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Return the per-text sums of integer or boolean ``values`` that share this array's layout."""
        totals = np.zeros(len(self.bounds) - 1, np.int64)
        is_nonempty = np.diff(self.bounds) > 0
        totals[is_nonempty] = np.add.reduceat(
            values, self.bounds[:-1][is_nonempty], dtype=np.int64
        )
        return totals


class AlignmentPaths(NamedTuple):
    """The A token ids, B token ids and alignment steps for a batch of texts."""

    a_ids: RaggedArray
    b_ids: RaggedArray
    steps: RaggedArray

    @classmethod
    def from_columns(
        cls, batch: pa.RecordBatch, id_types: tuple[np.dtype, np.dtype]
    ) -> AlignmentPaths:
        return cls(
            *map(
                RaggedArray.from_binary,
                batch.select(cls._fields).columns,
                (*id_types, np.dtype(np.uint8)),
            )
        )

    def columns(self) -> dict[str, pa.Array]:
        return {name: to_binary_array(*array) for name, array in self._asdict().items()}

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct id pairs, encoded by ``encode_id_pairs``, and each step's index into them."""
        a_steps, b_steps = (
            np.diff(np.flatnonzero(self.steps.values & flag), prepend=-1)
            for flag in (A_ENDS, B_ENDS)
        )
        pairs = encode_id_pairs(
            np.repeat(self.a_ids.values, a_steps), np.repeat(self.b_ids.values, b_steps)
        )
        encoded = pa.array(pairs).dictionary_encode()
        return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()

    def group_texts(self) -> pa.Array:
        """Serialize each text's alignment groups to a string such as ``a1,a2|b1;a3|b2,b3``."""
        steps = self.steps.values
        n_separators = len(_SEPARATORS)
        group_ends = [
            np.flatnonzero(steps[steps & flag > 0] == BOTH_END)
            for flag in (A_ENDS, B_ENDS)
        ]
        side_sizes = np.diff(np.column_stack(group_ends), axis=0, prepend=-1).ravel()
        is_b = np.repeat(np.arange(len(side_sizes)) % 2 == 1, side_sizes)
        token_ids = np.empty(len(is_b), np.int64)
        token_ids[~is_b], token_ids[is_b] = self.a_ids.values, self.b_ids.values
        id_strings = pa.array(np.arange(token_ids.max(initial=0) + 1)).cast(pa.string())
        lookup = pa.concat_arrays(
            [pc.binary_join_element_wise(id_strings, sep, "") for sep in _SEPARATORS]
        )

        sep_indices = np.zeros(len(token_ids), np.uint8)
        bounds = self.a_ids.bounds + self.b_ids.bounds
        sep_indices[np.cumsum(side_sizes) - 1] = 1 + np.arange(len(side_sizes)) % 2
        sep_indices[bounds[bounds > 0] - 1] = n_separators - 1
        return concat_by_offsets(
            lookup.take(token_ids + sep_indices * np.int64(len(id_strings))), bounds
        )


class Aligner:
    """Tokenizes texts with two encoders and aligns the tokens. Each text is prefixed with a space before encoding.

    A group ends at every split point shared by both encoders. A text's path is therefore the concatenation of its
    fragments' paths, and each fragment is encoded, validated and aligned only once while it remains cached.
    """

    def __init__(self, a: FragmentEncoder, b: FragmentEncoder):
        self._encoders = (a, b)
        self._spellings = [
            pa.array(encoder.token_bytes(), pa.binary()) for encoder in (a, b)
        ]
        self._sizes = [
            pc.binary_length(token_bytes).to_numpy() for token_bytes in self._spellings
        ]
        self._cache = FragmentCache(
            len(AlignmentPaths._fields) + 1, len(self._encoders) * CACHE_BYTES
        )

    def paths(self, texts: pa.Array) -> AlignmentPaths:
        """Align a batch of texts. A text has no tokens if it is null, empty or fails to round-trip in either encoder."""
        (a, b), texts = self._encoders, texts.cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
        ).fill_null("")
        *columns, errors = self._cache.of(
            prefixed, lambda content: a.starts(content) & b.starts(content), self._walk
        )
        paths = AlignmentPaths(
            *map(
                RaggedArray.from_binary,
                columns,
                (a.id_type, b.id_type, np.dtype(np.uint8)),
            )
        )
        is_lossless = pc.binary_length(errors).to_numpy() == 0
        return (
            paths
            if is_lossless.all()
            else AlignmentPaths(*(array.only_of(is_lossless) for array in paths))
        )

    def _walk(self, fragments: pa.Array) -> list[pa.Array]:
        """Return the fragments' path columns, plus an error column with one byte per fragment that fails to round-trip."""
        sides = [
            RaggedArray.from_binary(
                encoder.encode_fragments(fragments), encoder.id_type
            )
            for encoder in self._encoders
        ]
        decoded = (
            concat_by_offsets(token_bytes.take(side.values), side.bounds)
            for token_bytes, side in zip(self._spellings, sides)
        )
        is_lossless = np.logical_and(
            *(pc.equal(text, fragments.cast(pa.binary())) for text in decoded)
        )
        if not is_lossless.all():
            sides = [side.only_of(is_lossless) for side in sides]

        byte_offsets = np.append(
            0, np.cumsum(pc.binary_length(fragments).to_numpy() * is_lossless)
        )
        end_flags = np.zeros(byte_offsets[-1], np.uint8)
        for side, token_sizes, flag in zip(sides, self._sizes, (A_ENDS, B_ENDS)):
            end_flags[np.cumsum(token_sizes[side.values]) - 1] |= flag
        end_positions = np.flatnonzero(end_flags > 0)
        paths = AlignmentPaths(
            *sides,
            RaggedArray(
                end_flags[end_positions], np.searchsorted(end_positions, byte_offsets)
            ),
        )
        return [*paths.columns().values(), pc.if_else(is_lossless, b"", b"!")]


def encode_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into one int64, with the A id in the upper 32 bits."""
    return a_ids.astype(np.int64) << 32 | b_ids
