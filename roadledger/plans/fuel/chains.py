"""Executor-side search for a vehicle's longest valid chain of odometer readings, in blocks of bounded size.

The search uses dynamic programming. Each reading stores the best known chain starting at it: its `length`, its
`last_km`, and the position of the `following` reading. Readings are finalized in reverse order, so the nearest
successors are evaluated last. An equally good candidate replaces the current one, so the earlier reading wins ties.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_READING = -1
DIRECT_COMPARISON_LIMIT = 256
DAY_MICROS = 86_400_000_000


def _count_excessive_gains(
    sorted_km: np.ndarray, km: np.ndarray, max_gain: np.ndarray
) -> np.ndarray:
    """Count the values each `km` exceeds by more than `max_gain`, bisecting on the gain to preserve its rounding."""
    count = np.zeros(len(km), np.int64)
    for bit in reversed(range(len(sorted_km).bit_length())):
        probe = np.minimum(count + 2**bit, len(sorted_km))
        count = np.where(km - sorted_km[probe - 1] > max_gain, probe, count)
    return count


def _find_first_covering_range(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return the index of the first half-open range covering each of `size` positions, or `len(starts)` if none."""
    first_range = np.full(size, len(starts))
    levels = np.frexp(np.maximum(ends - starts, 0))[1] - 1
    # Reverse sparse table: cover each range with two power-of-two intervals, then push minima down to their halves.
    for level in reversed(range(levels.max() + 1)):
        range_ids = np.flatnonzero(levels == level)
        width = 2**level
        first_range[width:] = np.minimum(first_range[width:], first_range[:-width])
        np.minimum.at(first_range, starts[range_ids], range_ids)
        np.minimum.at(first_range, ends[range_ids] - width, range_ids)
    return first_range


class Readings(NamedTuple):
    """Consecutive readings of one vehicle, with the best chain starting at each."""

    day: np.ndarray
    km: np.ndarray
    place: np.ndarray
    length: np.ndarray
    last_km: np.ndarray
    following: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "Readings":
        chain_arrays = (block[name].to_numpy().copy() for name in cls._fields[2:])
        return cls(
            block["micros"].to_numpy() // DAY_MICROS,
            block["odometer_reading"].to_numpy(),
            *chain_arrays,
        )

    def written_to(self, block: pa.Table) -> pa.Table:
        return pa.table(
            {name: self._asdict().get(name, block[name]) for name in block.column_names}
        )

    def only(self, indexer: slice | np.ndarray) -> "Readings":
        """Select a subset of the readings. A slice returns views that share memory with the original arrays."""
        return Readings(*(values[indexer] for values in self))

    def settle(self, max_km_per_day: float) -> None:
        """Finalize each reading's best chain in place. Any later readings must already be applied with `extend_by`."""
        if len(self.km) > DIRECT_COMPARISON_LIMIT:
            middle = len(self.km) // 2
            earlier = self.only(slice(middle))
            later = self.only(slice(middle, None))
            later.settle(max_km_per_day)
            earlier.extend_by(later, max_km_per_day)
            earlier.settle(max_km_per_day)
            return
        gain = self.km - self.km[:, None]
        max_gain = max_km_per_day * (self.day - self.day[:, None] + 1)
        is_valid_step = np.triu((gain >= 0) & (gain <= max_gain), 1)
        for i in np.flatnonzero(is_valid_step.any(axis=1))[::-1]:
            candidate_lengths = self.length * is_valid_step[i]
            longest = np.flatnonzero(candidate_lengths == candidate_lengths.max())
            best = longest[self.last_km[longest].argmin()]
            length = self.length[best] + 1
            last_km = self.last_km[best]
            if (length, -last_km) >= (self.length[i], -self.last_km[i]):
                self.length[i], self.last_km[i], self.following[i] = (
                    length,
                    last_km,
                    self.place[best],
                )

    def extend_by(self, later: "Readings", max_km_per_day: float) -> None:
        """Extend chains with finalized `later` readings. Each one's valid predecessors form one km range per day."""
        candidates = later.only(np.lexsort([later.last_km, -later.length]))
        sort_order = np.lexsort([self.km, self.day])
        for indices in np.split(sort_order, np.flatnonzero(np.diff(self.day)) + 1):
            km = self.km[indices]
            max_gain = max_km_per_day * (candidates.day - self.day[indices[0]] + 1)
            ranges = _count_excessive_gains(
                km, candidates.km, max_gain
            ), np.searchsorted(km, candidates.km, "right")
            first = _find_first_covering_range(*ranges, len(indices))
            indices = indices[first < len(candidates.km)]
            best = candidates.only(first[first < len(candidates.km)])
            length_delta = best.length + 1 - self.length[indices]
            should_update = (length_delta > 0) | (
                (length_delta == 0) & (best.last_km <= self.last_km[indices])
            )
            indices = indices[should_update]
            best = best.only(should_update)
            self.length[indices], self.last_km[indices], self.following[indices] = (
                best.length + 1,
                best.last_km,
                best.place,
            )

    def follow(self, position: int) -> tuple[np.ndarray, int]:
        """Traverse the chain from `position`, returning a membership mask and its next position outside this block."""
        is_member = np.zeros(len(self.km), bool)
        while 0 <= (offset := position - self.place[0]) < len(self.km):
            is_member[offset], position = True, self.following[offset]
        return is_member, position


def mark_whole_vehicles(
    batches: Iterator[pa.RecordBatch], max_km_per_day: float
) -> Iterator[pa.RecordBatch]:
    """Explode each `vin`'s sorted `readings` and add an `is_trusted` flag."""
    for batch in batches:
        times, values = batch["readings"].flatten().flatten()
        days = times.cast(pa.int64()).to_numpy() // DAY_MICROS
        km = values.to_numpy()
        positions = np.arange(len(values))
        batch_readings = Readings(
            days,
            km,
            positions,
            np.ones_like(positions),
            km.copy(),
            np.full(len(km), NO_READING),
        )
        is_trusted = np.zeros(len(km), bool)
        for start, end in pairwise(
            [0, *np.cumsum(batch["readings"].value_lengths().to_numpy())]
        ):
            readings = batch_readings.only(slice(start, end))
            readings.settle(max_km_per_day)
            is_trusted[start:end], _ = readings.follow(
                start
                + np.lexsort([-readings.km, readings.last_km, -readings.length])[0]
            )
        vins = batch["vin"].take(batch["readings"].value_parent_indices())
        yield pa.record_batch(
            {
                "vin": vins,
                "fill_time": times,
                "odometer_reading": values,
                "is_trusted": is_trusted,
            }
        )


def settle_block(block: pa.Table, max_km_per_day: float) -> pa.Table:
    """Apply `Readings.settle` to one block."""
    block = block.sort_by("place")
    readings = Readings.of(block)
    readings.settle(max_km_per_day)
    return readings.written_to(block)


def extend_block(
    block: pa.Table, later_block: pa.Table, max_km_per_day: float
) -> pa.Table:
    """Apply `Readings.extend_by` to `block` using `later_block`, which may be empty."""
    if not len(later_block):
        return block
    block = block.sort_by("place")
    readings = Readings.of(block)
    readings.extend_by(Readings.of(later_block.sort_by("place")), max_km_per_day)
    return readings.written_to(block)


def follow_block(block: pa.Table) -> pa.Table:
    """Flag the chain starting at the block's `entry` as `is_trusted`, and advance `entry` for the next block."""
    block = block.sort_by("place")
    is_trusted, next_entry = Readings.of(block).follow(block["entry"][0].as_py())
    passthrough_columns = {
        name: block[name] for name in ("vin", "micros", "odometer_reading", "slice")
    }
    return pa.table(
        {
            **passthrough_columns,
            "is_trusted": is_trusted,
            "entry": np.full(len(block), next_entry),
        }
    )
