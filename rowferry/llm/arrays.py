"""Flat array representations of a batch of texts: bytes, code points, words and hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The five primes of the XXH64 hash function.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_TILE_COLUMNS = 4096


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(
        cls, values: np.ndarray, sizes: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow list array, treating null lists as empty rows."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(zero_copy_only=False), sizes)

    @classmethod
    def of_ranges(cls, starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Build an array whose row ``i`` contains ``sizes[i]`` consecutive integers starting at ``starts[i]``."""
        shifts = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        return cls.of_sizes(shifts + np.arange(len(shifts)), sizes)

    @classmethod
    def side_by_side(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the corresponding rows of ``parts``, in order."""
        values = [part.values for part in parts]
        sizes = [part.sizes for part in parts]
        stacked = cls.of_sizes(np.concatenate(values), np.concatenate(sizes))
        interleaved = stacked.take(
            np.arange(len(stacked)).reshape(len(parts), -1).T.ravel()
        )
        return cls(interleaved.values, interleaved.offsets[:: len(parts)])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a new array with the given values and the same row offsets."""
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        value_indices = RaggedArray.of_ranges(
            self.offsets[row_indices], self.sizes[row_indices]
        )
        return value_indices.holding(self.values[value_indices.values])

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        non_empty = self.sizes > 0
        totals = np.zeros((len(self), *self.values.shape[1:]), dtype)
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def prefixed(self, fill_value: int, count: int | np.ndarray = 1) -> RaggedArray:
        return RaggedArray.of_sizes(
            np.insert(self.values, np.repeat(self.offsets[:-1], count), fill_value),
            self.sizes + count,
        )

    def suffixed(self, fill_value: int, count: int | np.ndarray = 1) -> RaggedArray:
        return RaggedArray.of_sizes(
            np.insert(self.values, np.repeat(self.offsets[1:], count), fill_value),
            self.sizes + count,
        )

    def without_repeats(self, among: np.ndarray | bool = True) -> RaggedArray:
        """Drop consecutive duplicates within each row. Only values where the ``among`` mask is true are dropped."""
        is_duplicate = np.zeros(len(self.values) + 1, bool)
        is_duplicate[1:-1] = self.values[1:] == self.values[:-1]
        is_duplicate[self.offsets] = False
        return self.where(~(is_duplicate[:-1] & among))

    def distinct(self) -> RaggedArray:
        """Return the sorted distinct values of each row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows.without_repeats()

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the UTF-8 bytes of ``texts``, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def code_points(texts: pa.Array) -> RaggedArray:
    utf32_bytes = utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return RaggedArray.of_sizes(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()
    )


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Split each text on ASCII whitespace and return a 64-bit hash of each word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.indices.to_numpy()]
    return RaggedArray.of_sizes(
        hashes, pc.list_value_length(word_lists).to_numpy()
    ).where(hashes != xxh3_64_intdigest(b""))


def window_hashes(rows: RaggedArray, width: int) -> RaggedArray:
    """Compute a polynomial hash of each sliding window of ``width`` values within a row.

    Apply ``xxhash64`` to the hashes before summing them.
    """
    num_windows = max(len(rows.values) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes += rows.values[offset : offset + num_windows]
        hashes *= _P1
    cross_row_starts = (rows.offsets[1:, None] - np.arange(1, width)).ravel()
    is_within_row = np.ones(num_windows, bool)
    is_within_row[
        cross_row_starts[(cross_row_starts >= 0) & (cross_row_starts < num_windows)]
    ] = False
    return RaggedArray.of_sizes(
        hashes[is_within_row], np.maximum(rows.sizes - width + 1, 0)
    )


def xxhash64(
    values: np.ndarray, seeds: np.ndarray | np.uint64 = np.uint64(0)
) -> np.ndarray:
    """Hash 64-bit integers with XXH64.

    For a long ``b``, Spark's ``xxhash64(a, b)`` equals this function applied to ``b`` with Spark's ``xxhash64(a)``
    as the seed.
    """
    hashes = (seeds + _P5 + np.uint64(8)) ^ (
        _rotate_left(values.astype(np.uint64, copy=False) * _P2, 31) * _P1
    )
    hashes = _rotate_left(hashes, 27) * _P1 + _P4
    hashes = (hashes ^ (hashes >> 33)) * _P2
    hashes = (hashes ^ (hashes >> 29)) * _P3
    return hashes ^ (hashes >> 32)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute the exact intersection size of every pair of left and right sets using matrix multiplication."""
    common_values = np.intersect1d(left.values, right.values)
    counts = np.zeros((len(left), len(right)), np.int64)
    for left_tile, right_tile in zip(
        _indicator_tiles(left, common_values),
        _indicator_tiles(right, common_values),
        strict=True,
    ):
        counts += (left_tile @ right_tile.T).astype(np.int64)
    return counts


def _indicator_tiles(sets: RaggedArray, universe: np.ndarray) -> Iterator[np.ndarray]:
    """Yield bounded-width tiles of the indicator matrix: one row per set, one column per sorted ``universe`` value."""
    order = np.argsort(sets.values)
    values = sets.values[order]
    row_indices = sets.owners[order]
    for start in range(0, len(universe), _TILE_COLUMNS):
        columns = universe[start : start + _TILE_COLUMNS]
        match_starts = np.searchsorted(values, columns)
        match_indices = RaggedArray.of_ranges(
            match_starts, np.searchsorted(values, columns, "right") - match_starts
        )
        tile = np.zeros((len(sets), len(columns)), np.float32)
        tile[row_indices[match_indices.values], match_indices.owners] = 1
        yield tile
