"""Hashing and indexing for NumPy arrays of concatenated sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


class SpanHasher:
    """Position-independent rolling hash that hashes any span of ``symbols`` in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        powers = np.full(len(symbols) + 1, GOLDEN_GAMMA).cumprod()
        self._sums = np.zeros(len(powers), np.uint64)
        np.cumsum(symbols * powers[:-1], out=self._sums[1:])
        self._to_end = powers[::-1]
        self._to_origin = np.uint64(pow(int(GOLDEN_GAMMA), -len(symbols), 1 << 64))

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of ``symbols[start:end]`` for each start and end."""
        return mix64(
            (self._sums[ends] - self._sums[starts])
            * self._to_end[starts]
            * self._to_origin
        )

    def grams(self, n: int) -> np.ndarray:
        """Return the hash of every complete n-gram, ordered by start position."""
        return self.between(slice(0, max(len(self._sums) - n, 0)), slice(n, None))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sequence sizes, return each element's sequence index and position in that sequence."""
    sequence_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        sequence_ids,
        np.arange(len(sequence_ids)) - sizes_to_offsets(sizes)[sequence_ids],
    )


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end
