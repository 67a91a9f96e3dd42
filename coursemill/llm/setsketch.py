"""SetSketch: 16-bit registers that are mergeable like HyperLogLog and locality-sensitive like MinHash.

Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). Each register hashes every element to an
exponentially distributed value and keeps the minimum, quantized to a power of `BASE`.
"""

import numpy as np

from coursemill.llm.arrays import (
    mix64,
    counts_to_row_indices,
    find_run_boundaries,
    generate_hash_seeds,
)

# The paper's parameters for two-byte registers.
BASE, RATE = 1.001, 20.0

_ELEMENTS_PER_SLICE = 1 << 16
_GRID = np.linspace(0, 1, 41)
# About z^2 / 2 for z = 5.5 standard deviations: a false negative rate of 1 in 50 million for pairs at the threshold.
_MAX_LIKELIHOOD_GAP = 15.0


def build_sketches(
    elements: np.ndarray, sizes: np.ndarray, num_registers: int
) -> np.ndarray:
    """Build one row of registers per set. `elements` holds the sets' concatenated hashes, `sizes[i]` for set `i`."""
    sketches = np.zeros((len(sizes), num_registers), np.uint16)
    set_ids = counts_to_row_indices(sizes)
    multipliers = generate_hash_seeds(num_registers).astype(np.uint32)
    for start in range(0, len(elements), _ELEMENTS_PER_SLICE):
        batch = slice(start, start + _ELEMENTS_PER_SLICE)
        odd_hashes, set_starts = (
            elements[batch].astype(np.uint32) | 1,
            find_run_boundaries(set_ids[batch])[:-1],
        )
        min_hashes = (
            np.array(
                [
                    np.minimum.reduceat(odd_hashes * multiplier, set_starts)
                    for multiplier in multipliers
                ]
            ).T
            / 2**32
        )
        register_values = 1 - np.log(-np.log1p(-min_hashes) / RATE) / np.log(BASE)
        batch_set_ids = set_ids[batch][set_starts]
        sketches[batch_set_ids] = merge_sketches(
            sketches[batch_set_ids],
            register_values.clip(0, 2**16 - 1).astype(np.uint16),
        )
    return sketches


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute LSH keys by hashing each band of consecutive registers together with its band index."""
    weighted = (sketches + np.uint64(1)) * generate_hash_seeds(sketches.shape[1])
    return mix64(weighted.reshape(len(sketches), num_bands, -1).sum(axis=2)).view(
        np.int64
    )


def estimate_jaccard(
    sketch: np.ndarray,
    size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's maximum likelihood Jaccard similarity to each other set, and whether it may reach `threshold`.

    The likelihood is based on the number of registers that are greater, less and equal, given the sizes of both sets.
    """
    num_greater = (sketch > other_sketches).sum(axis=1, keepdims=True)
    num_less = (sketch < other_sketches).sum(axis=1, keepdims=True)
    size_fraction = (size / (size + other_sizes))[:, None]
    max_similarity = (np.minimum(size, other_sizes) / np.maximum(size, other_sizes))[
        :, None
    ]
    similarity_grid = np.hstack(
        [max_similarity * _GRID, np.minimum(max_similarity, threshold)]
    )

    def compute_prob_greater(fraction: np.ndarray) -> np.ndarray:
        return -np.log1p(
            (fraction - (1 - fraction) * similarity_grid) * (1 / BASE - 1)
        ) / np.log(BASE)

    prob_greater = compute_prob_greater(size_fraction)
    prob_less = compute_prob_greater(1 - size_fraction)
    outcomes = (
        (num_greater, prob_greater),
        (num_less, prob_less),
        (len(sketch) - num_greater - num_less, 1 - prob_greater - prob_less),
    )
    log_likelihood = sum(
        count * np.log(np.maximum(prob, 1e-300)) for count, prob in outcomes
    )
    estimate = similarity_grid[
        np.arange(len(other_sketches)), log_likelihood.argmax(axis=1)
    ]
    is_candidate = (estimate >= threshold) | (
        log_likelihood.max(axis=1) - log_likelihood[:, -1] <= _MAX_LIKELIHOOD_GAP
    )
    return estimate, is_candidate & (max_similarity[:, 0] >= threshold)
