"""Re-Pair compression of one shard of token ids, with random-access decoding.

Larsson and Moffat, "Off-Line Dictionary-Based Compression" (2000). Instead of one pair at a time, each pass
replaces every occurrence of a frequent pair that does not overlap a more frequent one.
"""

from typing import NamedTuple

import numpy as np

from coursemill.llm.arrays import (
    distinct,
    counts_to_offsets,
    find_run_boundaries,
    sort_with_indices,
)

# A rule stores two symbols and a length, and each use saves one symbol.
MIN_USES = 4


class Grammar(NamedTuple):
    """A compressed shard. Symbols below `terminals` are token ids. Nonterminal `terminals + i` expands to `left[i]`
    followed by `right[i]`, for a total of `lengths[i]` ids. `sequence` expands to the full shard.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray


def compress(ids: np.ndarray, min_uses: int = MIN_USES) -> Grammar:
    """Replace frequent pairs with new symbols until no pair can be replaced `min_uses` times."""
    size = len(ids)
    terminals = int(ids.max(initial=0)) + 1
    symbols = ids.astype(np.int32)
    keep_mask = np.ones(size, bool)
    # A symbol is stored at the position of its first id, so adding its expansion length gives the next position.
    lengths = np.ones(terminals, np.int32)
    previous = np.arange(-1, size, dtype=np.int32)
    lefts = [np.empty(0, np.int64)]
    rights = [np.empty(0, np.int64)]
    # An infrequent pair never becomes frequent, so later passes only revisit the positions of the other pairs.
    active = np.arange(size - 1)
    while len(active):
        alphabet_size = len(lengths)
        first_symbols = symbols.take(active).astype(np.int64)
        next_positions = active + lengths.take(first_symbols)
        pairs, ranks = _rank_pairs(
            first_symbols * alphabet_size + symbols.take(next_positions), min_uses
        )
        candidates = np.flatnonzero(
            _select_non_overlapping_pairs(ranks, next_positions[:-1] == active[1:])
        )
        candidate_ranks = ranks[candidates].astype(np.int64)
        is_rule = np.bincount(candidate_ranks, minlength=len(pairs)) >= min_uses

        left, right = np.divmod(pairs[is_rule], alphabet_size)
        lefts.append(left)
        rights.append(right)
        lengths = np.concatenate([lengths, lengths[left] + lengths[right]])

        is_replaced = is_rule[candidate_ranks]
        selected = candidates[is_replaced]
        new_symbols = (alphabet_size - 1 + np.cumsum(is_rule))[
            candidate_ranks[is_replaced]
        ]
        positions = active[selected]
        symbols[positions], keep_mask[next_positions[selected]] = new_symbols, False
        previous[positions + lengths[new_symbols]] = positions

        # No other pair can block the top-ranked one, so it is either replaced in this pass or never.
        stays_active = (ranks > 0) & (ranks < len(pairs) - 1) & keep_mask.take(active)
        stays_active[selected] = True
        active = distinct(
            np.concatenate(
                [active.compress(stays_active), previous.take(positions)],
                dtype=np.int32,
            )
        )
        active = active[
            slice(*np.searchsorted(active, np.int32([0, previous[size]])))
        ].astype(np.int64)
    return Grammar(
        terminals,
        np.concatenate(lefts),
        np.concatenate(rights),
        lengths[terminals:],
        symbols[keep_mask],
    )


def _rank_pairs(keys: np.ndarray, min_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pairs by ascending count, starting at index 1, and each key's rank (0 if infrequent)."""
    keys, order = sort_with_indices(keys)
    bounds = find_run_boundaries(keys)
    counts = np.diff(bounds)
    frequent = np.flatnonzero(counts >= min_count)
    frequent = frequent[sort_with_indices(counts[frequent])[1]]
    run_ranks = np.zeros(len(counts), np.int32)
    ranks = np.empty(len(keys), np.int32)
    run_ranks[frequent] = np.arange(1, len(frequent) + 1)
    ranks[order] = np.repeat(run_ranks, counts)
    return np.append(0, keys[bounds[frequent]]), ranks


def _select_non_overlapping_pairs(
    ranks: np.ndarray, overlaps_next: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs that outrank their overlapping neighbours. In a run of one symbol, select every other pair."""
    is_selected = ranks > 0
    is_selected[:-1] &= ~overlaps_next | (ranks[:-1] >= ranks[1:])
    is_selected[1:] &= ~overlaps_next | (ranks[1:] >= ranks[:-1])
    repeats = (
        np.flatnonzero(overlaps_next & (ranks[:-1] == ranks[1:]) & (ranks[1:] > 0)) + 1
    )
    bounds = find_run_boundaries(repeats - np.arange(len(repeats)))
    offset_in_run = np.arange(len(repeats)) - np.repeat(bounds[:-1], np.diff(bounds))
    is_selected[repeats[offset_in_run % 2 == 0]] = False
    return is_selected


class Decoder:
    """A random-access grammar decoder that expands only the symbols overlapping the requested range."""

    def __init__(self, grammar: Grammar) -> None:
        self._grammar = grammar
        self._lengths = np.concatenate(
            [np.ones(grammar.terminals, np.int64), grammar.lengths]
        )
        self._offsets = counts_to_offsets(self._lengths[grammar.sequence])

    def extract(self, start: int, end: int) -> np.ndarray:
        """Return the token ids from `start` (inclusive) to `end` (exclusive)."""
        terminals, left, right, _, sequence = self._grammar
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, end)
        symbols = sequence[first:last].astype(np.int64)
        positions = self._offsets[first:last] - start
        ids = np.empty(end - start, "<u4")
        while len(symbols) and len(ids):
            # A nonterminal written here is later overwritten by its first token id within the range.
            ids[np.maximum(positions, 0)] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= terminals)
            rules = symbols[nonterminal_indices] - terminals
            positions = positions[nonterminal_indices]
            left_symbols = left[rules].astype(np.int64)
            right_starts = positions + self._lengths[left_symbols]
            left_in_range = right_starts > 0
            right_in_range = right_starts < len(ids)
            symbols = np.concatenate(
                [left_symbols[left_in_range], right[rules][right_in_range]]
            )
            positions = np.concatenate(
                [positions[left_in_range], right_starts[right_in_range]]
            )
        return ids
