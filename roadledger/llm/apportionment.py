"""Allocate a total across sources, either exactly by weight or in whole blocks by the Sainte-Lague method."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction

HALF = Fraction(1, 2)


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess over a cap to sources with remaining capacity."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for _, source in sorted(
        (caps[source] / weight, source)
        for source, weight in enumerate(weights)
        if weight
    ):
        shares[source] = min(
            Fraction(caps[source]), total * weights[source] / remaining_weight
        )
        total = total - shares[source]
        remaining_weight = remaining_weight - weights[source]
    return shares


def sainte_lague(
    total_seats: int, votes: Sequence[Fraction], caps: Sequence[int]
) -> list[int]:
    """Apportion `total_seats` among parties, leaving seats unallocated only if all parties reach their caps.

    Each seat goes to the highest quotient `votes / (2 * seats + 1)`, with ties broken by party order. A common
    divisor allocates all but the last few seats up front, so the runtime does not grow with `total_seats`.
    """
    seats_per_vote = max(total_seats - len(votes) * HALF, 0) / (sum(votes) or 1)
    seats = [
        min(cap, math.floor(vote * seats_per_vote + HALF))
        for vote, cap in zip(votes, caps, strict=True)
    ]
    quotient_heap = [
        (-vote / (2 * seats[party] + 1), party)
        for party, vote in enumerate(votes)
        if vote
    ]
    heapq.heapify(quotient_heap)
    remaining_seats = total_seats - sum(seats)
    while remaining_seats and quotient_heap:
        _, party = heapq.heappop(quotient_heap)
        if seats[party] < caps[party]:
            seats[party] += 1
            remaining_seats -= 1
            heapq.heappush(
                quotient_heap, (-votes[party] / (2 * seats[party] + 1), party)
            )
    return seats
