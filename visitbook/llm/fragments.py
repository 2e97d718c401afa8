"""Memoization for text transformations that can be computed independently per fragment, such as per word."""

from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A hash slot uses 4 bytes and a cached word with its results about 40, so this keeps the load factor low.
_CACHE_BYTES_PER_SLOT = 16

# Takes the bytes of concatenated texts and returns a mask of the positions where a fragment starts.
FragmentStartsFn = Callable[[np.ndarray], np.ndarray]
# Takes fragments and returns binary columns with one value per fragment.
FragmentComputeFn = Callable[[pa.Array], Sequence[pa.Array]]


class FragmentCache:
    """Cache of ``width`` binary values per fragment, cleared entirely once it exceeds ``max_bytes``."""

    def __init__(self, width: int, max_bytes: int):
        self._width, self._limit = width, max_bytes
        self._forget()

    def of(
        self,
        texts: pa.Array,
        starts_fn: FragmentStartsFn,
        compute_fn: FragmentComputeFn,
    ) -> list[pa.Array]:
        """Return one array per output column of ``compute_fn``, with the fragment values concatenated per text.

        Only cache misses are computed. ``texts`` must not contain nulls.
        """
        if (
            sum(column.nbytes for column in (self._fragments, *self._columns))
            > self._limit
        ):
            self._forget()
        fragments, offsets = _split_into_fragments(texts, starts_fn)
        encoded = fragments.dictionary_encode()
        indices = self._places(encoded.dictionary, compute_fn)
        return [
            concat_by_offsets(column.take(indices).take(encoded.indices), offsets)
            for column in self._columns
        ]

    def _forget(self) -> None:
        self._slots = np.zeros(self._limit // _CACHE_BYTES_PER_SLOT + 1, np.int32)
        self._fragments, self._columns = _ByteStringPool(), [
            _ByteStringPool() for _ in range(self._width)
        ]

    def _places(
        self, unique_fragments: pa.Array, compute_fn: FragmentComputeFn
    ) -> np.ndarray:
        """Return each fragment's cache index, computing and inserting any misses.

        Lookups compare bytes to guard against hash collisions. A fragment whose slot was overwritten is a miss.
        """
        keys = unique_fragments.cast(pa.large_binary())
        slots = np.fromiter(
            map(hash, keys.to_numpy(zero_copy_only=False)), np.int64, len(keys)
        ) % len(self._slots)
        indices = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._fragments.take(indices), keys))
        if len(misses):
            values = compute_fn(unique_fragments.take(misses))
            self._slots[slots[misses]] = indices[misses] = len(
                self._fragments
            ) + np.arange(len(misses))
            for column, new_values in zip(
                (self._fragments, *self._columns), (keys.take(misses), *values)
            ):
                column.extend(new_values)
        return indices


class _ByteStringPool:
    """Append-only pool of byte strings. Index 0 is the empty string, which unused hash slots point to."""

    def __init__(self):
        self._content = bytearray()
        self._edges = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._edges) - 1

    @property
    def nbytes(self) -> int:
        return len(self._content) + len(self._edges) * self._edges.itemsize

    def extend(self, values: pa.Array) -> None:
        data, offsets = _array_to_buffers(values)
        self._edges.frombytes((offsets[1:] + len(self._content)).tobytes())
        self._content += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        return _array_from_buffers(pa.large_binary(), self._content, self._edges).take(
            indices
        )


def concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the values between each pair of consecutive offsets, without copying the data."""
    _, offset_buffer, data = values.buffers()
    offset_type = (
        np.int64 if values.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    return _array_from_buffers(
        values.type,
        data,
        np.frombuffer(offset_buffer, offset_type, len(values) + 1)[offsets],
    )


def decode_binary_column(
    column: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat ``dtype`` array and the row offsets into it."""
    data, offsets = _array_to_buffers(column)
    return data.view(dtype), offsets // dtype.itemsize


def _split_into_fragments(
    texts: pa.Array, starts_fn: FragmentStartsFn
) -> tuple[pa.Array, np.ndarray]:
    data, text_offsets = _array_to_buffers(texts)
    is_boundary = np.append(starts_fn(data), True)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return _array_from_buffers(pa.large_string(), data, offsets), np.searchsorted(
        offsets, text_offsets
    )


def _array_from_buffers(
    data_type: pa.DataType, data: object, offsets: np.ndarray | array
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _array_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offset_buffer, data = (
        pa.concat_arrays([values]).cast(pa.large_binary()).buffers()
    )
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets
