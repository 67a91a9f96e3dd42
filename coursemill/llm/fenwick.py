"""Vectorized prefix sum queries over a sequence of blocks.

Fenwick, "A New Data Structure for Cumulative Frequency Tables" (1994).
"""

import numpy as np


class FenwickTree:
    """Prefix sums of `counts` (one row per block, one column per counter). Node `i` sums the `i & -i` blocks before `i`."""

    def __init__(self, counts: np.ndarray) -> None:
        self._nodes = np.pad(counts.astype(np.int64), ((1, 0), (0, 0)))
        self._steps = [1 << bit for bit in range(len(counts).bit_length())]
        for step in self._steps:
            parents = self._nodes[2 * step :: 2 * step]
            parents += self._nodes[step :: 2 * step][: len(parents)]

    def totals_before(self, blocks: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums at each block index in `blocks`."""
        totals = self._nodes[blocks]
        while (blocks := blocks & (blocks - 1)).any():
            totals += self._nodes[blocks]
        return totals

    def descend(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first block where column 0's cumulative sum exceeds each target, and its exclusive prefix sums.

        Uses binary lifting: from largest to smallest, take each step whose sum does not exceed the target.
        """
        blocks = np.zeros(len(targets), np.int64)
        totals = self._nodes[blocks]
        for step in reversed(self._steps):
            next_blocks = blocks + step
            next_totals = totals + self._nodes.take(next_blocks, axis=0, mode="clip")
            can_advance = (next_blocks < len(self._nodes)) & (
                next_totals[:, 0] <= targets
            )
            blocks[can_advance], totals[can_advance] = (
                next_blocks[can_advance],
                next_totals[can_advance],
            )
        return blocks, totals
