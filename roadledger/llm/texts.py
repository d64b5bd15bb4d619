"""Text batches stored as a single UTF-8 byte array, and their tokens, for vectorised processing on executors."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadledger.llm.arrays import sizes_to_offsets, chunk_slices, concat_ranges
from roadledger.llm.expressions import WHITE_SPACE

LETTERS_AND_DIGITS = (string.ascii_letters + string.digits).encode() + bytes(
    range(128, 256)
)

# Tokenisation tables that map each byte to a class. A token is a run of one class, and class 0 marks delimiters.
SPACED_WORDS = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
PLAIN_WORDS = bytes(byte in LETTERS_AND_DIGITS for byte in range(256))
WORDS_AND_MARKS = bytes(
    spaced + plain for spaced, plain in zip(SPACED_WORDS, PLAIN_WORDS, strict=True)
)


class Texts(NamedTuple):
    """A batch of texts in one byte buffer, where text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty strings."""
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def part(self, selection: slice) -> "Texts":
        """Return a contiguous slice of the texts."""
        bounds = self.bounds[selection.start : selection.stop + 1]
        return Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def excerpts(self, starts: np.ndarray, sizes: np.ndarray) -> "Texts":
        """Extract the given byte ranges as separate texts."""
        return Texts(self.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))

    def octets(self) -> np.ndarray:
        """Return the eight bytes at each offset, including the end offset, as zero-padded big-endian integers."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, ">u8", padded, strides=1)

    def token_masks(self, class_table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the bytes that are inside a token and of those that start one."""
        class_ids = np.frombuffer(self.data.tobytes().translate(class_table), np.uint8)
        is_boundary = np.ones(len(class_ids) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[self.bounds] = True
        in_token = class_ids != 0
        return in_token, is_boundary[:-1] & in_token


class Tokens(NamedTuple):
    """Dictionary-encoded tokens. Text i has `codes[bounds[i]:bounds[i + 1]]`, which index the distinct `terms`."""

    codes: np.ndarray
    bounds: np.ndarray
    terms: pa.Array

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


def tokenize(texts: Texts, class_table: bytes) -> Tokens:
    """Split texts into tokens, lowercasing ASCII letters."""
    in_token, is_start = texts.token_masks(class_table)
    data = texts.lower().data[in_token]
    encoded = (
        Texts(data, np.append(np.flatnonzero(is_start[in_token]), len(data)))
        .to_arrow()
        .dictionary_encode()
    )
    return Tokens(
        encoded.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_start), texts.bounds),
        encoded.dictionary,
    )


def text_chunk_slices(column: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return slices covering about `target_bytes` of whole texts each, to bound a task's working memory."""
    return chunk_slices(
        pc.binary_length(column).fill_null(0).to_numpy() + 1, target_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `target_bytes` in their `text` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_chunk_slices(batch["text"], target_bytes)
    )
