"""Executor-side steps of `substring_dedup`.

Only the first `length` bytes of a suffix, its *window*, are compared. A window's *anchor* is its minimizer: the
substring of `anchor_bytes` with the lowest hash. Equal windows have equal anchors, and adjacent windows usually
share one. Adjacent windows that share an anchor are shuffled as one byte range, a *piece*, instead of one string each.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roadledger.llm.arrays import (
    GOLDEN_GAMMA,
    merge_spans,
    repeat_indices,
    chunk_slices,
    concat_ranges,
    mix64,
)
from roadledger.llm.documents import KEY, KEY_SCHEMA
from roadledger.llm.multikey import rank_strings
from roadledger.llm.texts import Texts, split_batches

WINDOWS_SCHEMA = f"{KEY_SCHEMA}, begin int, windows int"
ANCHOR_SCHEMA = f"{WINDOWS_SCHEMA}, anchor long"
PIECE_SCHEMA = f"{WINDOWS_SCHEMA}, lead int, text binary, bucket long"
SAMPLE_SCHEMA = f"{PIECE_SCHEMA}, order_key binary"

SCAN_BATCH_BYTES = 2**23
SORT_BATCH_BYTES = 2**19
CACHED_POSITIONS = 2**15
KEY_BATCH_SIZE = 2**14


class WindowShape(NamedTuple):
    """Window and anchor sizes, in bytes."""

    length: int
    anchor_bytes: int


class Pieces(NamedTuple):
    """Runs of consecutive windows in `texts`. `rows` holds each text's document key and `begin` offset in the document."""

    rows: pa.RecordBatch | pa.Table
    texts: Texts
    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def only(self, selection: np.ndarray | slice) -> "Pieces":
        return Pieces(
            self.rows, self.texts, *(column[selection] for column in self[2:])
        )

    def singly(self) -> "Pieces":
        """Explode the runs into one piece per window."""
        starts = concat_ranges(self.first, self.windows)
        return self.only(repeat_indices(self.windows))._replace(
            first=starts, windows=np.ones_like(starts)
        )

    def places(self) -> list[np.ndarray]:
        """Return each piece's document key and offset. Sorting by these puts earlier windows first."""
        ids, digests, offsets = (
            self.rows[name].to_numpy()[self.row] for name in (*KEY, "begin")
        )
        return [
            ids,
            digests,
            (offsets + self.first - self.texts.bounds[self.row]).astype(np.int32),
        ]

    def to_batch(self, **extra_columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        columns = [
            *self.places(),
            self.windows.astype(np.int32),
            *extra_columns.values(),
        ]
        return pa.record_batch(
            columns, names=[*KEY, "begin", "windows", *extra_columns]
        )

    def merged(self) -> "Pieces":
        """Merge the windows into as few runs as possible, ignoring anchors."""
        row_indices, starts, ends = merge_spans(
            self.row, self.first, self.first + self.windows
        )
        return Pieces(self.rows, self.texts, row_indices, starts, ends - starts, starts)


def group_windows_by_anchor(
    rows: pa.RecordBatch | pa.Table, shape: WindowShape
) -> Pieces:
    """Group all windows of each row's `text` by their anchor."""
    texts = Texts.of(rows["text"])
    octets = texts.octets().view("<u8")
    n_candidates = shape.length - shape.anchor_bytes + 1
    anchors = np.zeros(len(texts.data) + 1, np.uint32)
    n_windows = len(texts.data) - shape.length + 1
    for start in range(0, n_windows, CACHED_POSITIONS):
        end = min(start + CACHED_POSITIONS, n_windows) + n_candidates - 1
        minima = (octets[start:end] * GOLDEN_GAMMA) >> 32 << 32 | np.arange(
            start, end, dtype=np.uint64
        )
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        anchors[start : start + len(minima)] = minima.astype(np.uint32)

    stops = np.maximum(texts.bounds[1:] - shape.length + 1, texts.bounds[:-1])
    is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    is_boundary[texts.bounds] = is_boundary[stops] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1]
    row_idx = np.searchsorted(texts.bounds, starts, "right") - 1
    return Pieces(
        rows, texts, row_idx, starts, np.diff(bounds), anchors[starts].astype(np.int64)
    ).only(starts < stops[row_idx])


def _anchor_hashes(pieces: Pieces, shape: WindowShape) -> np.ndarray:
    octets = pieces.texts.octets()
    hashes = np.zeros(len(pieces.anchor), np.uint64)
    for offset in range(0, shape.anchor_bytes, 8):
        hashes = mix64(
            hashes + octets[pieces.anchor + min(offset, shape.anchor_bytes - 8)]
        )
    return hashes.view(np.int64)


def list_anchors(
    batches: Iterator[pa.RecordBatch], shape: WindowShape
) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct anchor in each batch, so that frequent anchors do not cause skew.

    Windows whose anchor repeats within the batch are already duplicate candidates, and are emitted with a null anchor.
    """
    for batch in split_batches(batches, SCAN_BATCH_BYTES):
        pieces = group_windows_by_anchor(batch, shape)
        hashes, first_indices, inverse, counts = np.unique_all(
            _anchor_hashes(pieces, shape)
        )
        yield pieces.only(first_indices).to_batch(anchor=hashes)
        candidates = pieces.only(counts[inverse] > 1).merged()
        yield candidates.to_batch(anchor=pa.nulls(len(candidates.row), pa.int64()))


def _is_duplicate(pieces: Pieces, shape: WindowShape) -> np.ndarray:
    """Sort pieces by their bytes and return a mask of those that duplicate an earlier piece."""
    ranks = rank_strings(
        pieces.texts.octets(), pieces.first, pieces.windows + shape.length - 1
    )
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    positions = np.stack(pieces.only(tied).places())
    order = np.lexsort([*positions[::-1], ranks[tied]])
    tied, positions = tied[order], positions[:, order]
    first_indices = np.searchsorted(ranks[tied], ranks[tied])
    is_duplicate = np.zeros(len(ranks), bool)
    is_duplicate[tied] = (positions != positions[:, first_indices]).any(axis=0)
    return is_duplicate


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def order_keys(windows: Pieces, shape: WindowShape) -> np.ndarray:
    """Build the sort keys used to range-partition individual windows.

    A key concatenates the bytes from the anchor onwards and the bytes before it, each zero-padded, followed by
    the window's position, so that splitters can also divide many duplicates of one window. Keys ascend within
    a piece, so each splitter splits a piece at most once.
    """
    lead = windows.anchor - windows.first
    data = windows.texts.data
    suffix_idx = np.arange(shape.length)
    prefix_idx = np.arange(shape.length - shape.anchor_bytes)
    suffix = data.take(windows.anchor[:, None] + suffix_idx, mode="clip") * (
        suffix_idx < shape.length - lead[:, None]
    )
    prefix = data.take(windows.first[:, None] + prefix_idx, mode="clip") * (
        prefix_idx < lead[:, None]
    )
    tiebreakers = np.stack([-lead, *windows.places()], axis=1).view(
        np.uint64
    ) ^ np.uint64(2**63)
    return _as_strings(
        np.hstack([suffix, prefix, tiebreakers.astype(">u8").view(np.uint8)])
    )


def _serialize_pieces(
    pieces: Pieces, buckets: np.ndarray, shape: WindowShape
) -> pa.RecordBatch:
    text = pieces.texts.excerpts(
        pieces.first, pieces.windows + shape.length - 1
    ).to_arrow()
    lead = (pieces.anchor - pieces.first).astype(np.int32)
    return pieces.to_batch(lead=lead, text=text, bucket=buckets)


def key_samples(
    batches: Iterator[pa.RecordBatch], shape: WindowShape
) -> Iterator[pa.RecordBatch]:
    """Convert sampled windows to pieces with an `order_key` column."""
    for batch in split_batches(batches, SORT_BATCH_BYTES):
        windows = group_windows_by_anchor(batch, shape)
        keys = order_keys(windows, shape)
        binary_keys = pa.array(keys.view(f"V{keys.itemsize}").tolist(), pa.binary())
        yield _serialize_pieces(
            windows, batch["bucket"].to_numpy(), shape
        ).append_column("order_key", binary_keys)


def choose_splitters(sample: pa.Table, n_partitions: int) -> pa.Table:
    """Select evenly spaced splitters from one bucket's sample. `part` is the index of the partition above each."""
    indices = np.unique(np.arange(1, n_partitions) * len(sample) // n_partitions)[
        : len(sample)
    ]
    return (
        sample.sort_by("order_key")
        .take(indices)
        .append_column("part", pa.array(np.arange(len(indices)) + 1))
    )


def route_pieces(
    batches: Iterable[pa.RecordBatch],
    shape: WindowShape,
    keys: list[bytes],
    first_bucket: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Assign each window to a bucket: `first_bucket` plus the number of splitter `keys` below its sort key.

    The anchor determines the bucket of a whole piece, unless it is a prefix of a splitter. Duplicates of another
    piece in the same batch need no routing and are emitted with a null bucket.
    """
    splitters = np.array(keys, bytes)
    prefixes = splitters.astype(f"S{shape.anchor_bytes}")
    for batch in split_batches(batches, SORT_BATCH_BYTES):
        pieces = group_windows_by_anchor(batch, shape)
        is_duplicate = _is_duplicate(pieces, shape)
        duplicates, pieces = pieces.only(is_duplicate).merged(), pieces.only(
            ~is_duplicate
        )
        null_columns = {"lead": pa.int32(), "text": pa.binary(), "bucket": pa.int64()}
        yield duplicates.to_batch(
            **{
                name: pa.nulls(len(duplicates.row), dtype)
                for name, dtype in null_columns.items()
            }
        )
        for chunk in chunk_slices(pieces.windows, SORT_BATCH_BYTES):
            for routed, buckets in _route_to_buckets(
                pieces.only(chunk), shape, splitters, prefixes
            ):
                yield _serialize_pieces(routed, first_bucket + buckets, shape)


def _route_to_buckets(
    pieces: Pieces, shape: WindowShape, splitters: np.ndarray, prefixes: np.ndarray
) -> Iterator[tuple]:
    anchors = _as_strings(
        pieces.texts.data[pieces.anchor[:, None] + np.arange(shape.anchor_bytes)]
    )
    buckets = np.searchsorted(prefixes, anchors)
    matches_splitter = buckets < np.searchsorted(prefixes, anchors, "right")
    yield pieces.only(~matches_splitter), buckets[~matches_splitter]

    pieces = pieces.only(matches_splitter)
    for chunk in chunk_slices(pieces.windows, KEY_BATCH_SIZE):
        windows = pieces.only(chunk).singly()
        buckets = np.searchsorted(splitters, order_keys(windows, shape))
        run_starts = np.flatnonzero(
            np.diff(buckets, prepend=-1) | np.diff(windows.anchor, prepend=-1)
        )
        yield windows.only(run_starts)._replace(
            windows=np.diff(run_starts, append=len(buckets))
        ), buckets[run_starts]


def find_repeated_windows(bucket: pa.Table, shape: WindowShape) -> pa.Table:
    """Return runs of windows that duplicate an earlier one in the bucket. Rows with a null bucket are known duplicates."""
    if bucket["bucket"].null_count:
        return bucket.select([*KEY, "begin", "windows"])
    rows = bucket.combine_chunks()
    texts = Texts.of(rows["text"])
    starts = texts.bounds[:-1]
    window_counts = rows["windows"].to_numpy()
    pieces = Pieces(
        rows,
        texts,
        np.arange(len(rows)),
        starts,
        window_counts,
        starts + rows["lead"].to_numpy(),
    )

    is_duplicate = _is_duplicate(pieces, shape)
    distinct_pieces = pieces.only(~is_duplicate)
    _, _, inverse, counts = np.unique_all(_anchor_hashes(distinct_pieces, shape))
    candidates = distinct_pieces.only(counts[inverse] > 1).singly()
    duplicates = (
        pieces.only(is_duplicate),
        candidates.only(_is_duplicate(candidates, shape)).merged(),
    )
    return pa.Table.from_batches([runs.to_batch() for runs in duplicates])
