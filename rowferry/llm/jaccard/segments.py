"""Shingle sets, their size bands, and the signatures of their segments."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowferry.llm.arrays import RaggedArray, xxhash64, window_hashes, word_hashes

# Wider bands waste segments on their small sets; narrower ones put more sets in two bands.
_BAND_GROWTH = 1.5
# Segments beyond those that the pigeonhole principle needs, so that a set can leave its commonest ones unprobed.
_SPARE_SHARE, _SPARE_SEGMENTS = 0.05, 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts link if their ``shingle_words``-word shingles have a Jaccard similarity of ``percent`` or more."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent from 1 to 100"
            )

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Each text's sorted set of 64-bit shingle hashes. A text with too few words is one shingle."""
        words = word_hashes(pc.ascii_lower(texts))
        missing = np.where(
            words.sizes > 0, np.maximum(self.shingle_words - words.sizes, 0), 0
        )
        windows = window_hashes(words.suffixed(0, missing), self.shingle_words)
        return windows.holding(xxhash64(windows.values).view(np.int64)).distinct()

    def links(self, overlap, size, other_size):
        """The exact test, for arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def place(self, sets: RaggedArray) -> Placements:
        """Put each set in the band of its size, and as a guest in the band below if a set there could link to it."""
        sizes = sets.sizes
        tops = np.array(self._band_tops())
        own = np.searchsorted(tops, sizes)
        residents = np.flatnonzero(sizes)
        guests = residents[
            100 * tops[own[residents] - 1] >= self.percent * sizes[residents]
        ]
        rows = np.concatenate([residents, guests])
        is_guest = np.arange(len(rows)) >= len(residents)
        top = tops[own[rows] - is_guest]
        largest_partner = np.where(is_guest, top, 100 * sizes[rows] // self.percent)
        needed = self._most_differences(top, 100 * top // self.percent) + 1
        segments = (needed * (1 + _SPARE_SHARE)).astype(np.int64) + np.minimum(
            needed - 1, _SPARE_SEGMENTS
        )
        return Placements(
            rows,
            is_guest,
            top,
            segments,
            self._most_differences(sizes[rows], largest_partner),
        )

    def _most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def _band_tops(self) -> list[int]:
        """The largest size of each band. Bands are so wide that linked sets lie in the same or in adjacent ones."""
        tops = [0]
        while tops[-1] < 1 << 32:
            tops.append(
                max(int(tops[-1] * _BAND_GROWTH), 100 * (tops[-1] + 1) // self.percent)
            )
        return tops


@dataclass(frozen=True)
class Placements:
    """Sets in bands: the set's row, the band's top size and number of segments, and how far a linked set may differ."""

    rows: np.ndarray
    is_guest: np.ndarray
    band: np.ndarray
    segments: np.ndarray
    differences: np.ndarray

    def split(self, sets: RaggedArray) -> Segments:
        members = sets.take(self.rows)
        shingles = members.values.view(np.uint64)
        numbers = RaggedArray.of_ranges(np.zeros_like(self.segments), self.segments)
        number_of = (
            (shingles >> 32) * np.repeat(self.segments, members.sizes).astype(np.uint64)
        ) >> 32
        segment_of = np.repeat(numbers.offsets[:-1], members.sizes) + number_of.view(
            np.int64
        )
        signatures = xxhash64(
            numbers.values, xxhash64(np.repeat(self.band, self.segments))
        )
        np.add.at(signatures, segment_of, shingles)
        return Segments(
            numbers.holding(signatures.view(np.int64)), members.values, segment_of
        )


@dataclass(frozen=True)
class Segments:
    """A row of ``signatures`` per placement, and for each of its ``shingles`` the segment that holds it.

    A signature is a hash of band and segment number plus the sum of the segment's shingles. Deleting a shingle is thus
    one subtraction. A chance collision adds a candidate, and can never lose one.
    """

    signatures: RaggedArray
    shingles: np.ndarray
    segment_of: np.ndarray

    @property
    def after_one_deletion(self) -> np.ndarray:
        return self.signatures.values[self.segment_of] - self.shingles
