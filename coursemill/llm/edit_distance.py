"""Bounded edit distance as a Spark expression, with the diagonal band of the DP matrix encoded as integer bit vectors.

Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_THRESHOLD = 14


def banded_distance(shorter: Column, longer: Column, threshold: int) -> Column:
    """Return the character-level Levenshtein distance, capped at `threshold + 1`.

    `longer` must have between 0 and `threshold` more characters than `shorter`.
    """
    if not 0 <= threshold <= MAX_THRESHOLD:
        raise ValueError(f"the threshold must be between 0 and {MAX_THRESHOLD}")
    shorter_len = F.length(shorter)

    def distance_after_prefix(prefix_len: Column) -> Column:
        def trimmed_distance(suffix_len: Column) -> Column:
            trimmed = [
                F.substr(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
                for text in (shorter, longer)
            ]
            char_arrays = F.array(
                *[F.regexp_extract_all(text, F.lit("(?s)."), 0) for text in trimmed]
            )
            return _let(
                char_arrays,
                lambda pair: _bit_parallel_distance(pair[0], pair[1], threshold),
            )

        return _let(
            _binary_search_max(
                shorter_len - prefix_len,
                lambda n: F.endswith(longer, F.right(shorter, n)),
            ),
            trimmed_distance,
        )

    return _let(
        _binary_search_max(
            shorter_len, lambda n: F.startswith(longer, F.left(shorter, n))
        ),
        distance_after_prefix,
    )


def _bit_parallel_distance(rows: Column, columns: Column, threshold: int) -> Column:
    """Compute the distance along the diagonal ending in the last cell. Bit `i` of column `j` is row `j - threshold + i`."""
    band_mask = (1 << 2 * threshold + 1) - 1
    top_padding_mask = (1 << threshold) - 1
    length_diff = F.size(columns) - F.size(rows)

    def make_state(
        vertical_pos: Column, vertical_neg: Column, score: Column, column_idx: Column
    ) -> Column:
        return F.struct(
            vertical_pos.alias("rises"),
            vertical_neg.alias("falls"),
            score.alias("score"),
            column_idx.alias("done"),
        )

    def bitwise_nor(left: Column, right: Column) -> Column:
        return F.bitwise_not(left.bitwiseOR(right)).bitwiseAND(band_mask)

    def advance(state: Column, char: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]
        char_matches = [
            F.get(rows, state["done"] - threshold + bit) == char
            for bit in range(2 * threshold + 1)
        ]
        match_mask = sum(
            F.when(is_match, 1 << bit).otherwise(0)
            for bit, is_match in enumerate(char_matches)
        )

        def compute_diagonal_zero(match_bits: Column) -> Column:
            carry_bits = (
                match_bits.bitwiseAND(vertical_pos) + vertical_pos
            ).bitwiseXOR(vertical_pos)
            return (
                carry_bits.bitwiseOR(match_bits)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                bitwise_nor(diagonal_zero, vertical_pos)
            )
            horizontal_neg = diagonal_zero.bitwiseAND(vertical_pos)
            shifted = F.shiftright(diagonal_zero, 1)
            score = (
                state["score"] + 1 - F.getbit(diagonal_zero, threshold - length_diff)
            )
            return make_state(
                horizontal_neg.bitwiseOR(bitwise_nor(shifted, horizontal_pos)),
                shifted.bitwiseAND(horizontal_pos),
                score,
                state["done"] + 1,
            )

        return F.when(state["score"] > threshold, state).otherwise(
            _let(_let(match_mask, compute_diagonal_zero), compute_next_state)
        )

    initial_state = make_state(
        F.lit(band_mask ^ top_padding_mask),
        F.lit(top_padding_mask),
        length_diff,
        F.lit(0),
    )
    return F.aggregate(columns, initial_state, advance)["score"]


def _binary_search_max(limit: Column, predicate: Callable[[Column], Column]) -> Column:
    """Binary search for the largest integer up to `limit` that satisfies `predicate`."""

    def search(upper_bound: Column) -> Column:
        def try_set_bit(acc: Column, bit: Column) -> Column:
            candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(
                (candidate <= upper_bound) & predicate(candidate), candidate
            ).otherwise(acc)

        return F.aggregate(
            F.sequence(F.log2(upper_bound + 1).cast("int"), F.lit(0), F.lit(-1)),
            F.lit(0),
            try_set_bit,
        )

    return _let(limit, search)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]
