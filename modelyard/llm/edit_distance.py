"""Bounded edit distance over code points, as column expressions."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bit_get,
    bitwise_not,
    call_function,
    exists,
    get,
    length,
    lit,
    log2,
    octet_length,
    reverse,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    transform,
    when,
)

from modelyard.functions.columns import evaluate_once

# The band of 2 * edits + 1 diagonals and a carry bit must fit in a signed 64-bit word.
MAX_EDITS = 30


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the longest common prefix length, using binary search so long strings need few substring comparisons."""

    def extend_prefix(matched: Column, power: Column) -> Column:
        step = call_function("shiftleft", lit(1), power)
        return when(
            left.substr(matched + 1, step) == right.substr(matched + 1, step),
            matched + step,
        ).otherwise(matched)

    powers = sequence(log2(octet_length(left) + 1).cast("int"), lit(0))
    return when(left == right, length(left)).otherwise(
        aggregate(powers, lit(0), extend_prefix)
    )


def within_edits(
    shorter: Column, longer: Column, length_diff: Column, max_edits: int
) -> Column:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    ``length_diff`` must be between 0 and ``max_edits``. The common prefix and suffix are stripped, and most non-matches
    are rejected by checking a short window starting at the first mismatch. The trimmed strings differ at both ends,
    which costs two edits, so one of the ``max_edits - 1`` segments in between must appear unchanged.
    """
    window_size = lit(2 * max_edits + 2)
    n_segments = max(max_edits - 1, 1)

    def is_within_distance(left: Column, right: Column) -> Column:
        return banded_distance(left, right, length_diff, max_edits) <= max_edits

    def has_common_segment(left: Column, right: Column) -> Column:
        size = ((length(left) - 2) / n_segments).cast("int")
        return exists(
            lit(list(range(n_segments))),
            lambda i: right.contains(left.substr(2 + i * size, size)),
        )

    def trim_suffix_and_compare(reversed_pair: Column) -> Column:
        start = common_prefix_length(reversed_pair[0], reversed_pair[1]) + 1
        trimmed = evaluate_once(
            start,
            lambda start: transform(reversed_pair, lambda text: substr(text, start)),
        )
        return evaluate_once(
            trimmed,
            lambda pair: has_common_segment(pair[0], pair[1])
            & is_within_distance(pair[0], pair[1]),
        )

    def compare_after_prefix(start: Column) -> Column:
        reversed_pair = array(
            reverse(substr(shorter, start)), reverse(substr(longer, start))
        )
        return is_within_distance(
            shorter.substr(start, window_size),
            longer.substr(start, window_size + length_diff),
        ) & evaluate_once(reversed_pair, trim_suffix_and_compare)

    return evaluate_once(
        common_prefix_length(shorter, longer) + 1, compare_after_prefix
    )


def banded_distance(
    shorter: Column, longer: Column, length_diff: Column, max_edits: int
) -> Column:
    """Return the edit distance, capped at ``max_edits + 1``.

    Uses the banded variant of Myers' bit-vector algorithm (Hyyrö, 2003). Two bit vectors hold the positive and negative
    vertical deltas of one column of the distance matrix, with one bit per diagonal of the band. The distance is tracked
    along the diagonal that ends in the last cell, where it never decreases.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    above_matrix_mask = (1 << max_edits) - 1

    def bitwise_or(*bit_vectors: Column) -> Column:
        return reduce(lambda acc, x: acc.bitwiseOR(x), bit_vectors)

    def build_state(
        column: Column, vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        bit_vectors = [
            vertical_pos.cast("bigint").alias("rises"),
            vertical_neg.cast("bigint").alias("falls"),
        ]
        return struct(
            column.alias("column"), *bit_vectors, distance.cast("int").alias("distance")
        )

    def compute_distance(longer_chars: Column) -> Column:
        def advance_column(state: Column, character: Column) -> Column:
            def update_state(diagonal_zero: Column) -> Column:
                horizontal_pos = bitwise_or(
                    state.falls, bitwise_not(bitwise_or(diagonal_zero, state.rises))
                )
                horizontal_neg = state.rises.bitwiseAND(diagonal_zero)
                shifted_zero = shiftright(diagonal_zero, 1)
                vertical_pos = bitwise_or(
                    horizontal_neg,
                    bitwise_not(bitwise_or(shifted_zero, horizontal_pos)),
                ).bitwiseAND(band_mask)
                distance = (
                    state.distance + 1 - bit_get(diagonal_zero, length_diff + max_edits)
                )
                return build_state(
                    state.column + 1,
                    vertical_pos,
                    shifted_zero.bitwiseAND(horizontal_pos),
                    distance,
                )

            def compute_diagonal_zero(match_mask: Column) -> Column:
                carry_bits = (
                    match_mask.bitwiseAND(state.rises) + state.rises
                ).bitwiseXOR(state.rises)
                return bitwise_or(carry_bits, match_mask, state.falls).bitwiseAND(
                    band_mask
                )

            matches = (
                get(longer_chars, state.column + (bit - max_edits)) == character
                for bit in range(width)
            )
            match_mask = reduce(
                operator.add,
                (
                    when(match, 1 << bit).otherwise(0)
                    for bit, match in enumerate(matches)
                ),
            )
            return when(state.distance > max_edits, state).otherwise(
                evaluate_once(
                    evaluate_once(match_mask, compute_diagonal_zero), update_state
                )
            )

        initial_state = build_state(
            lit(0),
            lit(band_mask - above_matrix_mask),
            lit(above_matrix_mask),
            length_diff,
        )
        return aggregate(_split_characters(shorter), initial_state, advance_column)[
            "distance"
        ]

    return evaluate_once(_split_characters(longer), compute_distance)


def _split_characters(text: Column) -> Column:
    return array_remove(split(text, ""), "")
