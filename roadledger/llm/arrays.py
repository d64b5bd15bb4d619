"""NumPy helpers for the work inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, the usual multiplier for hashing integers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    mixed = (values ^ (values >> 32)) * GOLDEN_GAMMA
    mixed = (mixed ^ (mixed >> 29)) * GOLDEN_GAMMA
    return mixed ^ (mixed >> 32)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes begin when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def repeat_indices(sizes: np.ndarray) -> np.ndarray:
    """Each item's index, as many times as its size."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(begins - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each two bounds, of which the last is the number of values."""
    sums = np.zeros(len(bounds) - 1)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=np.float64)
    return sums


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a list of items into stretches whose sizes add up to less than the limit plus one item."""
    cuts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return (slice(begin, end) for begin, end in pairwise([*cuts, len(sizes)]))


def merge_spans(
    groups: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The group, begin and end of the maximal spans that each group's half-open spans cover."""
    lifted = groups.astype(np.int64) << 32
    begins = np.sort(lifted + begins)
    ends = np.sort(lifted + ends)
    opens = np.ones(len(begins), bool)
    opens[1:] = begins[1:] > ends[:-1]
    return (
        begins[opens] >> 32,
        begins[opens].astype(np.int32),
        ends[np.roll(opens, -1)].astype(np.int32),
    )


def compress_ints(values: np.ndarray) -> bytes:
    """Compress integers. Their bytes are regrouped by significance first, so leading zeros cost nothing."""
    planes = (
        np.ascontiguousarray(values, "<i8").reshape(-1, 1).view(np.uint8).T.tobytes()
    )
    return values.size.to_bytes(4) + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """The integers that `pack` was given, flat and signed."""
    count = int.from_bytes(packed[:4])
    planes = np.frombuffer(
        pa.decompress(packed[4:], 8 * count, "zstd", asbytes=True), np.uint8
    )
    return planes.reshape(8, count).T.copy().view("<i8").ravel()
