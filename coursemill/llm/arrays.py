"""NumPy helpers for ragged arrays: many short sequences stored in one flat array."""

import numpy as np

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def generate_hash_seeds(count: int) -> np.ndarray:
    """Generate deterministic odd 64-bit seeds for a family of hash functions."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. `data` must end with eight bytes of padding."""
    hashes = (
        read_uint64_prefixes(data, starts, lengths)
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, tail_counts)
    tail_offsets = 8 * concat_ranges(np.ones_like(long_spans), tail_counts)
    tails = read_uint64_prefixes(
        data, starts[span_idx] + tail_offsets, lengths[span_idx] - tail_offsets
    )
    np.add.at(
        hashes, span_idx, mix64(tails + tail_offsets.view(np.uint64) * GOLDEN_GAMMA)
    )
    return mix64(hashes)


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight leading bytes of each span as a little-endian uint64. `data` must be padded as for `hash_spans`."""
    unaligned_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return unaligned_view[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets in the flat array, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to the sequence index of each element in the flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every `i`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[find_run_boundaries(values)[:-1]]


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative integer `keys` in ascending order, returning them with their original indices.

    `sort` is several times faster than `argsort`, so the indices are packed into the keys' unused bits if they fit.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys.astype(np.int64, copy=False) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    order = packed & ((1 << index_bits) - 1)
    packed >>= index_bits
    return packed, order


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them sorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]
