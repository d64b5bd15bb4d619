"""A positional inverted index with exact phrase and proximity search.

The index is partitioned by document: each row is a self-contained *segment* with the postings for a few
megabytes of text. Frequent terms are therefore spread across all segments, and neither indexing nor searching
shuffles postings. Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadledger.llm.arrays import (
    sizes_to_offsets,
    merge_spans,
    repeat_indices,
    compress_ints,
    chunk_slices,
    concat_ranges,
    unpack,
)
from roadledger.llm.documents import KEY, KEY_SCHEMA, select_with_key
from roadledger.llm.texts import PLAIN_WORDS, Texts, split_batches, tokenize

SEGMENT_BYTES = 2**22
CANDIDATES_AT_ONCE = 2**19
SEGMENT_SCHEMA = (
    "documents array<struct<id: long, digest: long, n_words: long>>, "
    "terms binary, term_sizes binary, frequencies binary, gaps binary"
)
MATCH_SCHEMA = f"{KEY_SCHEMA}, item_id string, begin int, end int"
NO_TERM = -1


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, SEGMENT_BYTES):
        tokens = tokenize(Texts.of(batch["text"]), PLAIN_WORDS)
        frequencies = np.bincount(tokens.codes)
        terms = Texts.of(tokens.terms)
        positions = np.sort(
            tokens.codes.astype(np.int64) << 32 | np.arange(len(tokens.codes))
        ).astype(np.int32)
        gaps = np.diff(positions, prepend=0)
        posting_starts = sizes_to_offsets(frequencies)[:-1]
        gaps[posting_starts] = positions[posting_starts]
        documents = pa.StructArray.from_arrays(
            [batch["id"], batch["digest"], tokens.sizes], [*KEY, "n_words"]
        )
        yield pa.record_batch(
            {
                "documents": pa.ListArray.from_arrays([0, len(documents)], documents),
                "terms": [terms.data.tobytes()],
                "term_sizes": [compress_ints(terms.sizes)],
                "frequencies": [compress_ints(frequencies)],
                "gaps": [compress_ints(gaps)],
            }
        )


def build_index(docs: DataFrame) -> DataFrame:
    """Build index segments covering every word of every document. Save them as a regular table for reuse."""
    return (
        select_with_key(docs)
        .withColumn("text", col("text").cast("binary"))
        .mapInArrow(_index_segments, SEGMENT_SCHEMA)
    )


class Phrases(NamedTuple):
    """Encoded query phrases.

    Phrase i belongs to `item_ids[items[i]]`. Row i of `words` holds its indices into `terms`, padded with `NO_TERM`.
    """

    words: np.ndarray
    items: np.ndarray
    terms: pa.Array
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, length: int) -> "Phrases":
        """Extract all `length`-word n-grams from each item's `text`. A shorter, non-empty item is one phrase."""
        tokens = tokenize(Texts.of(items["text"]), PLAIN_WORDS)
        counts = np.maximum(tokens.sizes - length + 1, np.minimum(tokens.sizes, 1))
        item = repeat_indices(counts)
        positions = concat_ranges(tokens.bounds[:-1], counts)[:, None] + np.arange(
            length
        )
        positions[positions >= tokens.bounds[item + 1, None]] = -1
        rows = np.unique(
            np.column_stack([item, np.append(tokens.codes, NO_TERM)[positions]]).astype(
                np.int32
            ),
            axis=0,
        )
        return cls(
            rows[:, 1:], rows[:, 0], tokens.terms, items["item_id"].combine_chunks()
        )


class _Postings:
    """Posting lists for the query terms within one segment."""

    def __init__(self, segment: dict[str, bytes], query_terms: pa.Array) -> None:
        terms = Texts(
            np.frombuffer(segment["terms"], np.uint8),
            sizes_to_offsets(unpack(segment["term_sizes"])),
        )
        local_ids = pc.index_in(query_terms, terms.to_arrow()).fill_null(-1).to_numpy()
        all_frequencies = unpack(segment["frequencies"])
        self.frequencies = np.append(all_frequencies, 0)[local_ids]
        self.bounds = sizes_to_offsets(self.frequencies)
        gap_sums = sizes_to_offsets(
            unpack(segment["gaps"])[
                concat_ranges(
                    sizes_to_offsets(all_frequencies)[local_ids], self.frequencies
                )
            ]
        )
        term = repeat_indices(self.frequencies)
        self.positions = gap_sums[1:] - gap_sums[self.bounds[term]]
        self.keys = np.append(term << 32 | self.positions, np.iinfo(np.int64).max)

    def next_from(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after `position`, or a value past all positions if none exists."""
        key_prefix = term.astype(np.int64) << 32
        return self.keys[np.searchsorted(self.keys, key_prefix + position)] - key_prefix


def _find_matches(
    postings: _Postings, words: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the phrase index and half-open position span of each match, in chunks.

    Candidate starts are the postings of a phrase's rarest term minus its offset in the phrase. The other
    posting lists, rarest first, filter out candidates that have no occurrence at the corresponding offset.
    """
    frequency = np.append(postings.frequencies, np.iinfo(np.int64).max)[words]
    candidate_phrases = np.flatnonzero(frequency.min(axis=1) > 0)
    words = words[candidate_phrases]
    by_rarity = np.argsort(frequency[candidate_phrases], axis=1)
    rarest = words[np.arange(len(words)), by_rarity[:, 0]]
    for chunk in chunk_slices(
        postings.frequencies[rarest] * (slop + 1), CANDIDATES_AT_ONCE
    ):
        counts = postings.frequencies[rarest[chunk]]
        phrase = repeat_indices(counts) + chunk.start
        max_start = (
            postings.positions[concat_ranges(postings.bounds[rarest[chunk]], counts)]
            - by_rarity[phrase, 0]
        )
        starts = max_start[:, None] - np.arange(slop + 1)
        phrase, start = np.divmod(
            np.unique((phrase[:, None] << 32 | starts)[starts >= 0]), 2**32
        )

        for offsets in by_rarity.T[1:]:
            term = words[phrase, offsets[phrase]]
            expected_pos = start + offsets[phrase]
            is_match = (term == NO_TERM) | (
                postings.next_from(term, expected_pos) <= expected_pos + slop
            )
            phrase, start = phrase[is_match], start[is_match]

        # Scan the remaining candidates left to right to enforce word order and find their end positions.
        end = start
        for offset, terms in enumerate(words.T):
            end = np.where(
                terms[phrase] == NO_TERM,
                end,
                postings.next_from(terms[phrase], end).clip(max=2**32) + 1,
            )
            within_slop = end - start <= (offset + 1 + slop if offset else 1)
            phrase = phrase[within_slop]
            start = start[within_slop]
            end = end[within_slop]
        yield candidate_phrases[phrase], start, end


def search_segments(
    batches: Iterator[pa.RecordBatch], phrases: Phrases, slop: int
) -> Iterator[pa.RecordBatch]:
    """Yield the merged word spans matched by each item's phrases in each document, as `MATCH_SCHEMA`.

    A match contains the phrase's words in order, with at most `slop` intervening words in total.
    """
    for segment in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        documents = segment["documents"].flatten()
        bounds = sizes_to_offsets(documents.field("n_words").to_numpy())
        postings = _Postings(
            segment.drop_columns("documents").to_pylist()[0], phrases.terms
        )
        for phrase, start, end in _find_matches(postings, phrases.words, slop):
            doc = np.searchsorted(bounds, start, "right") - 1
            within_doc = end <= bounds[doc + 1]
            pairs, pair_ids = np.unique(
                (doc << 32 | phrases.items[phrase])[within_doc], return_inverse=True
            )
            pair_ids, begin, end = merge_spans(
                pair_ids,
                (start - bounds[doc])[within_doc],
                (end - bounds[doc])[within_doc],
            )
            doc, item = np.divmod(pairs[pair_ids], 2**32)
            columns = [
                *(documents.field(name).take(doc) for name in KEY),
                phrases.item_ids.take(item),
                begin,
                end,
            ]
            yield pa.record_batch(columns, names=[*KEY, "item_id", "begin", "end"])
