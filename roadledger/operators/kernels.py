"""The few steps that run as NumPy code inside tasks, each on one bounded Arrow batch at a time."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# The functions travel with the tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of edges (`a`, `b`, `a_rank`, `b_rank`) by fewer that connect the same nodes.

    Every node gets a single edge, to the lowest-ranked node that it reaches within the batch.
    """
    for batch in batches:
        encoded = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        ranks = np.empty(len(encoded.dictionary), np.int64)
        ranks[codes] = np.concatenate([batch["a_rank"], batch["b_rank"]])
        by_rank = np.argsort(ranks)
        nodes = encoded.dictionary.take(by_rank)
        ends = np.argsort(by_rank)[codes].reshape(2, -1)

        root = np.arange(len(nodes))
        while (root[ends[0]] != root[ends[1]]).any():
            np.minimum.at(root, root[ends].max(axis=0), root[ends].min(axis=0))
            while (root != root[root]).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes.take(leaves), "b": nodes.take(root[leaves])})


def simplify_lines(
    batches: Iterator[pa.RecordBatch], tolerance: float, only: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Thin the non-empty lists of `points`, with a `latitude` and a `longitude`, of all rows or `only` flagged ones."""
    for batch in batches:
        points = batch["points"].flatten()
        bounds = np.concatenate(
            [[0], np.cumsum(batch["points"].value_lengths().to_numpy())]
        )
        keep = np.zeros(len(points), bool)
        if only:
            keep |= np.repeat(
                ~batch[only].to_numpy(zero_copy_only=False), np.diff(bounds)
            )
        keep[bounds[:-1]] = keep[bounds[1:] - 1] = True
        plane = (
            points.field("longitude").to_numpy()
            + 1j * points.field("latitude").to_numpy()
        )
        _douglas_peucker(plane, keep, tolerance)
        kept_bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
        lines = pa.ListArray.from_arrays(
            kept_bounds.astype(np.int32), points.filter(keep)
        )
        yield batch.set_column(batch.schema.get_field_index("points"), "points", lines)


def _douglas_peucker(plane: np.ndarray, keep: np.ndarray, tolerance: float) -> None:
    """Mark the farthest point between each two kept ones until none is beyond the tolerance."""
    undecided = np.flatnonzero(~keep)
    while undecided.size:
        kept = np.flatnonzero(keep)
        gap = np.searchsorted(kept, undecided)
        start = plane[kept[gap - 1]]
        segment = plane[kept[gap]] - start
        offset = plane[undecided] - start
        along = np.divide(
            offset, segment, out=np.zeros_like(offset), where=segment != 0
        ).real
        distance = np.abs(offset - np.clip(along, 0, 1) * segment)

        farthest = np.zeros(len(kept))
        np.maximum.at(farthest, gap, distance)
        too_coarse = farthest[gap] > tolerance
        peaks = np.flatnonzero(too_coarse & (distance == farthest[gap]))
        keep[undecided[peaks[np.unique(gap[peaks], return_index=True)[1]]]] = True
        undecided = undecided[too_coarse & ~keep[undecided]]


def neighbours_on_arrival(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each of a `vin`'s sorted `versions`, the starts next to its `own` among those known by its `dt`."""
    for batch in batches:
        starts, arrivals = batch["versions"].flatten().flatten()
        owner = batch["versions"].value_parent_indices().to_numpy()
        day = arrivals.cast(pa.int32()).to_numpy()
        # Each list lies between two posts that are older than anything, and at which a search thus ends.
        slots = np.arange(len(owner)) + owner + 1
        days, version = np.full(
            (2, len(owner) + len(batch) + 1), np.iinfo(np.int32).min
        )
        days[slots], version[slots] = day, np.arange(len(owner))
        nearest = (
            _previous_smaller_or_equal_indices(days),
            len(days) - 1 - _previous_smaller_or_equal_indices(days[::-1])[::-1],
        )
        before, after = (
            starts.take(pa.array(version[at[slots]], mask=version[at[slots]] < 0))
            for at in nearest
        )
        columns = {"dt": arrivals, "before": before, "own": starts, "after": after}
        yield pa.record_batch({"vin": batch["vin"].take(owner), **columns})


def _previous_smaller_or_equal_indices(days: np.ndarray) -> np.ndarray:
    """For each place, the nearest one to its left whose day is no later. The first day must be the earliest."""
    nearest = np.maximum(np.arange(len(days)) - 1, 0)
    searching = np.arange(len(days))
    while (searching := searching[days[nearest[searching]] > days[searching]]).size:
        nearest[searching] = nearest[nearest[searching]]
    return nearest
