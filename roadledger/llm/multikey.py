"""Multikey quicksort (Bentley and Sedgewick, 1997), vectorised across all unsorted partitions."""

import numpy as np

DIGIT_BYTES = 7


def _digits(
    octets: np.ndarray, positions: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    """Pack each string's next seven bytes and its remaining length, capped at 8, into one 64-bit digit."""
    unused_bits = (8 * (8 - np.minimum(remaining, DIGIT_BYTES))).astype(np.uint64)
    return octets[positions] >> unused_bits << unused_bits | np.minimum(
        remaining, 8
    ).astype(np.uint64)


def rank_strings(
    octets: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Rank the given strings in `Texts.octets` by the number of smaller strings. Equal strings share a rank.

    Each partition is split three ways around a pivot digit, and only the equal part advances to the next
    digit. A partition is identified by its start index in the sorted order, so no data has to be moved.
    """
    count = len(starts)
    ranks = np.zeros(count, np.int64)
    pivots = np.zeros(count, np.uint64)
    # The last write to a partition's pivot wins, so shuffling the order gives random pivots.
    pending = np.random.default_rng(0).permutation(count)
    positions, ends, rank = starts[pending], (starts + sizes)[pending], ranks.copy()
    digit = _digits(octets, positions, ends - positions)
    while pending.size:
        pivots[rank] = digit
        pivot = pivots[rank]
        is_less, is_equal = digit < pivot, digit == pivot
        num_less, num_equal = (
            np.bincount(rank[mask], minlength=count)[rank]
            for mask in (is_less, is_equal)
        )
        rank += np.where(is_less, 0, num_less + np.where(is_equal, 0, num_equal))

        is_ranked = is_equal & (
            (num_equal == 1) | (digit.astype(np.uint8) <= DIGIT_BYTES)
        )
        tied = np.flatnonzero(is_equal & ~is_ranked)
        positions[tied] += DIGIT_BYTES
        digit[tied] = _digits(octets, positions[tied], ends[tied] - positions[tied])
        if is_ranked.any():
            ranks[pending[is_ranked]] = rank[is_ranked]
            keep = np.flatnonzero(~is_ranked)
            pending, positions, ends, rank, digit = (
                pending[keep],
                positions[keep],
                ends[keep],
                rank[keep],
                digit[keep],
            )
    return ranks
