"""Find similar windows of `width` shingles by prefix filtering, with no false negatives.

Similar windows differ in only a few shingles, so under any ordering of one window's shingles, the other contains one
of the first few, the *probes*. Ordering by rarity keeps frequent phrases from generating candidate pairs.
"""

from collections.abc import Iterator

import numpy as np

from coursemill.llm.arrays import (
    counts_to_row_indices,
    concat_ranges,
    find_run_boundaries,
)
from coursemill.llm.compact_windows import (
    find_first_contributing_starts,
    sliding_distinct_count,
)

# Filter bounds are relaxed by this much so that rounding errors cannot drop a pair exactly at the threshold.
TOLERANCE = 1e-9
_BATCH_SIZE = 2048


def chunks(count: int) -> Iterator[slice]:
    """Split `count` windows or pairs into slices small enough to expand all their shingles in memory."""
    return (slice(start, start + _BATCH_SIZE) for start in range(0, count, _BATCH_SIZE))


def probes(
    sort_keys: np.ndarray, window_starts: np.ndarray, width: int, threshold: float
) -> list[np.ndarray]:
    """Return each probe's position, the start and end of its range of windows, and the maximum size of a match.

    `sort_keys` identifies and orders the shingles, and a window's size is its distinct shingle count. The later the
    first shared shingle sorts, the smaller the possible overlap, and so the smaller a matching window must be.
    """
    positions = window_starts[:, None] + np.arange(width)
    positions = np.take_along_axis(
        positions, np.argsort(sort_keys[positions], axis=1, kind="stable"), axis=1
    )
    is_distinct = np.ones(positions.shape, bool)
    is_distinct[:, 1:] = np.diff(sort_keys[positions], axis=1) != 0
    size = is_distinct.sum(axis=1)
    max_overlap = size[:, None] - np.cumsum(is_distinct, axis=1) + 1
    prefix = row, _ = np.nonzero(
        is_distinct & (max_overlap >= threshold * size[:, None] - TOLERANCE)
    )
    max_size = np.minimum(
        max_overlap[prefix] / threshold + max_overlap[prefix] - size[row] + TOLERANCE,
        width,
    ).astype(np.int64)

    by_position = np.argsort(positions[prefix], kind="stable")
    position = positions[prefix][by_position]
    window_start = window_starts[row][by_position]
    max_size = max_size[by_position]
    is_boundary = np.ones(len(position) + 1, bool)
    is_boundary[1:-1] = (
        np.diff(position) | np.diff(max_size) | (np.diff(window_start) - 1)
    )
    bounds = np.flatnonzero(is_boundary)
    return [
        position[bounds[:-1]],
        window_start[bounds[:-1]],
        window_start[bounds[1:] - 1] + 1,
        max_size[bounds[:-1]],
    ]


def find_index_entries(
    shingles: np.ndarray, window_starts: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return each covered position with the start, end and minimum size of its windows. `window_starts` must be sorted."""
    counts = np.minimum(np.diff(window_starts, append=len(shingles)), width)
    positions = concat_ranges(window_starts, counts)
    low = np.searchsorted(window_starts, positions - width, "right")
    high = np.searchsorted(window_starts, positions, "right")
    sizes = np.append(sliding_distinct_count(shingles, width)[window_starts], width)
    min_sizes = np.minimum.reduceat(sizes, np.column_stack([low, high]).ravel())[::2]
    return [positions, window_starts[low], window_starts[high - 1] + 1, min_sizes]


class Excerpts:
    """Concatenated shingle sequences, for comparing a query window with every window of a sequence."""

    def __init__(
        self, shingles: np.ndarray, offsets: np.ndarray, width: int, threshold: float
    ) -> None:
        self._keys = (shingles >> 24).astype(np.int64)
        self._offsets = offsets
        self._width, self._threshold = width, threshold
        self._counts_from = find_first_contributing_starts(shingles, width)
        self._sizes = sliding_distinct_count(shingles, width)

    def most_similar(
        self, window_starts: np.ndarray, sequences: np.ndarray
    ) -> list[np.ndarray]:
        """Return the indices of the matching (window, sequence) pairs, with each best match's offset and similarity."""
        unique_starts, query_ids = np.unique(window_starts, return_inverse=True)
        query_keys = np.sort(
            self._keys[unique_starts[:, None] + np.arange(self._width)], axis=1
        )
        query_keys = (np.arange(len(unique_starts))[:, None] << 40 | query_keys).ravel()
        starts = self._offsets[sequences]
        ends = self._offsets[sequences + 1]
        positions = concat_ranges(starts, ends - starts)
        pair = counts_to_row_indices(ends - starts)
        lookup_keys = query_ids[pair] << 40 | self._keys[positions]
        hits = np.flatnonzero(
            query_keys.take(np.searchsorted(query_keys, lookup_keys), mode="clip")
            == lookup_keys
        )

        lookback = positions[hits] - np.maximum(
            self._counts_from[positions[hits]], starts[pair[hits]]
        )
        increments, decrements = (
            np.bincount(indices, minlength=len(positions) + 1)
            for indices in (hits - lookback, hits + 1)
        )
        overlap = np.cumsum(increments - decrements)[:-1]
        similarity = overlap / (
            self._sizes[window_starts][pair] + self._sizes[positions] - overlap
        )
        matches = np.flatnonzero(
            (similarity >= self._threshold) & (positions + self._width <= ends[pair])
        )
        matches = matches[np.lexsort((-similarity[matches], pair[matches]))]
        best = matches[find_run_boundaries(pair[matches])[:-1]]
        return [pair[best], positions[best] - starts[pair[best]], similarity[best]]
