"""An FM-index over one shard of word ids, with vectorized phrase queries.

Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet tree is stored level
by level without pointers, as in Claude and Navarro, "The Wavelet Matrix" (2012).
"""

import numpy as np

from coursemill.llm.arrays import (
    counts_to_offsets,
    find_run_boundaries,
    sort_with_indices,
)

BLANK = -1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `symbols` must end with a sentinel 0 that occurs nowhere else."""
    size = len(symbols)
    suffixes = np.arange(size)
    rank = np.empty(size, np.int32)
    unsorted = np.arange(size)
    keys = symbols.astype(np.int64) * (int(symbols.max()) + 1) + np.roll(symbols, -1)
    prefix_length = 2
    while len(unsorted):
        keys, order = sort_with_indices(keys)
        starts = suffixes[unsorted] = suffixes[unsorted][order]
        bounds = find_run_boundaries(keys)
        sizes = np.diff(bounds)
        group_ranks = rank[starts] = np.repeat(unsorted[bounds[:-1]], sizes)
        tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
        unsorted = unsorted[tied]
        keys = group_ranks[tied] * size + rank[starts[tied] + prefix_length]
        prefix_length *= 2
    return suffixes


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = counts_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[block] + np.bitwise_count(self._blocks[block] & mask)


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, least significant bit first.

    Each level stably partitions zeros to the left and ones to the right, so the leaves are in sorted order.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        self._levels = []
        for bit in range((alphabet - 1).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the number of smaller symbols plus the symbol's occurrences before each position.

        `symbols` defaults to the symbols stored at `positions`.
        """
        for bit, level in enumerate(self._levels):
            goes_right = level[positions] if symbols is None else symbols >> bit & 1
            ones_before = level.rank(positions)
            positions = np.where(
                goes_right, level.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """A phrase index over `symbols` (1 to `alphabet - 1`) that stores neither the input nor the full suffix array."""

    def __init__(
        self, symbols: np.ndarray, alphabet: int, sample_every: int = 16
    ) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        self._preceding = WaveletTree(text[suffixes - 1], alphabet)
        is_sampled = suffixes.astype(np.int32) % sample_every == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._size = len(text)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each row of `phrases`.

        Uses backward search. Shorter phrases must be padded with `BLANK`.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._size)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((low < high) & (symbols != BLANK))
            low[active] = self._preceding.sorted_rank(low[active], symbols[active])
            high[active] = self._preceding.sorted_rank(high[active], symbols[active])
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of suffix array `rows` by following the LF mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
