"""Internal pattern matching: find other occurrences of a substring within the sequence it came from.

All queries are vectorized over NumPy arrays.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NOT_FOUND = np.iinfo(np.int32).max


class SuffixRanges(NamedTuple):
    """Substrings of a sequence, each with the suffix array range ``[low, high)`` of the suffixes that start with it."""

    start: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def only(self, selection: np.ndarray) -> SuffixRanges:
        return SuffixRanges(*(field[selection] for field in self))


class SuffixIndex:
    """A suffix array, indexed by a wavelet tree, over an integer sequence that ends in a unique sentinel.

    Suffixes are sorted by prefix doubling, which also ranks every substring whose length is a power of two.
    ``blocks`` holds the dyadic substrings (those starting at a multiple of their length) that occur more than once.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        size = len(symbols)
        suffix_array, ranks = np.zeros((2, size), np.int32)
        sa_indices = positions = np.arange(size, dtype=np.int32)
        keys, length, blocks = symbols, 1, []
        self._names: list[np.ndarray] = []
        # Each round re-sorts only the suffixes that are still tied.
        while len(sa_indices):
            order = np.argsort(keys)
            positions, keys = positions[order], keys[order]
            group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            group_sizes = np.diff(group_starts, append=len(keys)).astype(np.int32)
            lows = np.repeat(sa_indices[group_starts], group_sizes)
            counts = np.repeat(group_sizes, group_sizes)
            ranks = ranks.copy()
            suffix_array[sa_indices], ranks[positions] = positions, lows
            self._names.append(ranks)
            tied = np.flatnonzero(counts > 1)
            sa_indices = sa_indices[tied]
            positions = positions[tied]
            lows = lows[tied]
            counts = counts[tied]
            repeats = SuffixRanges(
                positions, np.full_like(positions, length), lows, lows + counts
            )
            blocks.append(repeats.only(np.flatnonzero(positions & (length - 1) == 0)))
            keys = lows.astype(np.int64) * size + ranks[positions + length]
            length *= 2
        self.blocks = SuffixRanges(*map(np.concatenate, zip(*blocks)))
        self._tree = WaveletTree(suffix_array)

    def next_occurrence(
        self, blocks: SuffixRanges, min_position: np.ndarray
    ) -> np.ndarray:
        """Return each block's first occurrence at or after ``min_position``, or ``NOT_FOUND``."""
        return self._tree.successor(blocks.low, blocks.high, min_position)

    def periodic_stretch(
        self, position: np.ndarray, period: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the maximal run with this period that covers ``[position, position + period)``."""
        start, end = position.copy(), position + period
        for level in reversed(range(len(self._names))):
            ranks = self._names[level]
            step = np.int32(1 << level)
            end += step * (ranks[end - period] == ranks[end])
            candidate_start = np.maximum(start - step, 0)
            start -= step * (
                (start >= step)
                & (ranks[candidate_start] == ranks[candidate_start + period])
            )
        return start, end


class WaveletTree:
    """Range order statistics over an array whose values are less than its length.

    The nodes of each level are stored contiguously, as in the wavelet matrix of Claude, Navarro and Ordonez (2015).
    Each level stores prefix counts of the values that have a zero in that level's bit.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._levels = []
        for bit in reversed(range(len(values).bit_length())):
            is_zero = values & (1 << bit) == 0
            zero_counts = np.zeros(len(values) + 1, np.int32)
            np.cumsum(is_zero, out=zero_counts[1:])
            self._levels.append((bit, zero_counts))
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def successor(
        self, low: np.ndarray, high: np.ndarray, min_value: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value in positions ``[low, high)`` that is at least ``min_value``, or ``NOT_FOUND``."""
        ranges = np.stack([low, high])
        n_smaller = self._count_below(ranges, min_value)
        found = np.flatnonzero(n_smaller < high - low)
        result = np.full(len(low), NOT_FOUND, np.int32)
        result[found] = self._nth_smallest(ranges.take(found, axis=1), n_smaller[found])
        return result

    def _count_below(self, ranges: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        count = np.zeros(len(threshold), np.int32)
        for bit, zero_counts in self._levels:
            left = zero_counts.take(ranges)
            goes_right = threshold >> bit & 1
            count += goes_right * (left[1] - left[0])
            ranges = left + goes_right * (zero_counts[-1] + ranges - 2 * left)
        return count

    def _nth_smallest(self, ranges: np.ndarray, rank: np.ndarray) -> np.ndarray:
        value = np.zeros(len(rank), np.int32)
        for bit, zero_counts in self._levels:
            left = zero_counts.take(ranges)
            goes_right = (rank >= left[1] - left[0]).astype(np.int32)
            value |= goes_right << bit
            rank = rank - goes_right * (left[1] - left[0])
            ranges = left + goes_right * (zero_counts[-1] + ranges - 2 * left)
        return value
