"""Compute min-hashes and similarities for all subsequences of token sequences without enumerating them.

Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation"
(2023).
"""

import numpy as np

from coursemill.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    find_run_boundaries,
    generate_hash_seeds,
    sort_with_indices,
)

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def find_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the nodes of each sequence's Cartesian tree that span at least `width` tokens, sorted by centre.

    The result has three rows: left, centre and right. Every subsequence of [left, right) that contains the centre
    has its minimum hash at the centre. Hashes are compared by their upper 32 bits, and ties go to the first position.
    """
    high_bits = hashes & ~_LOW_32_BITS_MASK
    positions = np.arange(len(hashes), dtype=np.uint64)
    first_min_keys, last_min_keys = (
        np.append(high_bits | tiebreak, _LOW_32_BITS_MASK)
        for tiebreak in (positions, _LOW_32_BITS_MASK - positions)
    )
    nodes = [np.empty((3, 0), np.int64)]
    low = offsets[:-1]
    high = offsets[1:]
    while (is_wide := high - low >= width).any():
        # Sort descending so that `reduceat` does not scan the gaps between ranges.
        low = np.sort(low[is_wide])[::-1]
        high = np.sort(high[is_wide])[::-1]
        bounds = np.append(np.column_stack([low, high]), len(hashes))
        first_min = (
            np.minimum.reduceat(first_min_keys, bounds)[:-1:2] & _LOW_32_BITS_MASK
        ).astype(np.int64)
        last_min = (
            ~np.minimum.reduceat(last_min_keys, bounds)[:-1:2] & _LOW_32_BITS_MASK
        ).astype(np.int64)

        # Split at all tied minima at once to keep the tree shallow for repetitive text.
        candidates = concat_ranges(first_min, last_min + 1 - first_min)
        parent = counts_to_row_indices(last_min + 1 - first_min)
        is_tie = high_bits[candidates] == high_bits[first_min][parent]
        centre = candidates[is_tie]
        parent = parent[is_tie]
        left = np.roll(centre, 1) + 1
        left[find_run_boundaries(parent)[:-1]] = low
        nodes.append(np.stack([left, centre, high[parent]]))
        low = np.append(left, last_min + 1)
        high = np.append(centre, high)
    windows = np.hstack(nodes)
    windows = windows[:, windows[2] - windows[0] >= width]
    return windows[:, np.argsort(windows[1])]


def find_first_equal_windows(
    hashes: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Map each position to the first occurrence, within its sequence, of the window of `width` hashes starting there.

    `lengths` gives the sequence lengths. Positions too close to the end for a full window map to themselves.
    """
    keys, hashed_width = hashes, 1
    for seed in generate_hash_seeds((width - 1).bit_length()):
        step = min(hashed_width, width - hashed_width)
        keys = keys * seed + np.roll(keys, -step)
        hashed_width = hashed_width + step
    window_counts = np.maximum(lengths - width + 1, 0)
    first_starts = np.arange(len(hashes))
    starts = concat_ranges(counts_to_offsets(lengths)[:-1], window_counts)
    per_sequence_keys = mix64(keys[starts]).view(np.int64) + counts_to_row_indices(
        window_counts
    )
    _, first_idx, inverse = np.unique(
        per_sequence_keys, return_index=True, return_inverse=True
    )
    first_starts[starts] = starts[first_idx][inverse]
    return first_starts


def sliding_jaccard(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Compute the Jaccard similarity of two equal-length sequences over each sliding window of `width` hashes."""
    union_size = sliding_distinct_count(
        np.column_stack([left, right]).ravel(), 2 * width
    )[::2]
    return (
        sliding_distinct_count(left, width)
        + sliding_distinct_count(right, width)
        - union_size
    ) / union_size


def sliding_distinct_count(hashes: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct hashes in the window of up to `width` elements starting at each position."""
    increments = np.bincount(
        find_first_contributing_starts(hashes, width), minlength=len(hashes)
    )
    return np.cumsum(increments) - np.arange(len(hashes))


def find_first_contributing_starts(hashes: np.ndarray, width: int) -> np.ndarray:
    """Find the start of the first window containing each element but not its previous occurrence. 40 hash bits suffice."""
    sorted_hashes, order = sort_with_indices(hashes >> 24)
    first_starts = np.maximum(np.arange(len(hashes)) - width + 1, 0)
    duplicates = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    first_starts[order[duplicates + 1]] = np.maximum(
        first_starts[order[duplicates + 1]], order[duplicates] + 1
    )
    return first_starts
