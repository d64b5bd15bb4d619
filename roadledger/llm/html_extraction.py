"""Extract the main text of web pages by labelling their leaf blocks with a BiLSTM (after Leonhardt et al., 2020)."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, struct

from roadledger.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    repeat_indices,
    segment_sums,
)
from roadledger.llm.bilstm import Weights, fit_labeller, log_odds
from roadledger.llm.documents import bounded_sample, with_struct_fields
from roadledger.llm.html_blocks import PATH_BITS, Block, BlockParser
from roadledger.llm.html_examples import LayoutGenerator, infer_labels_from_markup
from roadledger.llm.texts import SPACED_WORDS, Texts, text_chunk_slices

WORD_HASH_BUCKETS = 32
EXTRACTION_BATCH_BYTES = 2**21
TRAINING_PAGE_BYTES = 2**18
TRAINING_STEPS = 64


def _hashed_word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and fraction of words per hash bucket, hashing each word's first eight bytes."""
    in_word, is_start = texts.token_masks(SPACED_WORDS)
    starts = np.flatnonzero(is_start)
    ends = np.flatnonzero(in_word & np.append((is_start | ~in_word)[1:], True)) + 1
    prefixes = texts.lower().octets()[starts] >> (
        8 * np.maximum(8 - (ends - starts), 0)
    ).astype(np.uint64)
    counts = np.diff(np.searchsorted(starts, texts.bounds))
    flat_indices = (
        repeat_indices(counts) * WORD_HASH_BUCKETS
        + (prefixes * GOLDEN_GAMMA >> 40).astype(np.int64) % WORD_HASH_BUCKETS
    )
    return (
        counts,
        np.bincount(flat_indices, minlength=len(counts) * WORD_HASH_BUCKETS).reshape(
            -1, WORD_HASH_BUCKETS
        )
        / counts[:, None],
    )


def _block_features(pages: Sequence[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature row per block (tag path, hashed words, scalar features) and the block count per page."""
    blocks = [block for page in pages for block in page]
    block_counts = np.array([len(page) for page in pages])
    path_bytes = (PATH_BITS + 7) // 8
    packed_paths = np.frombuffer(
        b"".join(block.path.to_bytes(path_bytes, "little") for block in blocks),
        np.uint8,
    )
    path_features = np.unpackbits(
        packed_paths.reshape(-1, path_bytes), axis=1, count=PATH_BITS, bitorder="little"
    )
    word_counts, word_features = _hashed_word_features(
        Texts.of(pa.array([block.text for block in blocks], pa.string()))
    )
    block_stats = [
        (
            len(b.text),
            b.parent.chars,
            b.linked_share,
            b.closed,
            b.opened,
            b.text[-1] in ".!?",
        )
        for b in blocks
    ]
    chars, parent_chars, link_density, closed, opened, is_sentence = (
        np.array(block_stats, np.float32).reshape(-1, 6).T
    )
    parent_fraction = np.minimum(
        parent_chars
        / np.repeat(segment_sums(chars, sizes_to_offsets(block_counts)), block_counts),
        1,
    )
    scaled_counts = (
        np.log(np.minimum(word_counts, 200)) / 3,
        np.minimum(closed, 4) / 2,
        np.minimum(opened, 4) / 2,
    )
    columns = [
        path_features,
        word_features,
        np.column_stack([*scaled_counts, link_density, is_sentence, parent_fraction]),
    ]
    return np.hstack(columns, dtype=np.float32), block_counts


def _parse_pages(column: pa.Array | pa.ChunkedArray) -> list[list[Block]]:
    parser = BlockParser()
    return [
        parser.read((html or b"").decode(errors="replace"))
        for html in column.to_pylist()
    ]


def train_block_labeller(
    pages: DataFrame, max_pages: int = 200, layouts: int = 3000, seed: int = 0
) -> Weights:
    """Train on at most `max_pages` sampled pages of up to 256 kB, plus `layouts` synthetic pages built from their text.

    See `html_examples` for how labels are derived. If no pages are usable, training uses only synthetic
    pages of placeholder text.
    """
    small_pages = pages.select(col("html").cast("binary")).filter(
        length("html") <= TRAINING_PAGE_BYTES
    )
    sample = _parse_pages(
        bounded_sample(small_pages, max_pages, pages.count(), seed, "html").toArrow()[
            "html"
        ]
    )
    real_examples = [(page, infer_labels_from_markup(page)) for page in sample]
    candidates = (
        block
        for page, labels in real_examples
        for block, label in zip(page, labels, strict=True)
        if label != 0
    )
    generator = LayoutGenerator(
        [block.text for block in candidates if block.linked_share < 0.5], seed
    )
    examples = []
    for page, labels in chain(
        real_examples, (generator.example() for _ in range(layouts))
    ):
        features, targets = _block_features([page])[0], np.array(labels, np.float32)
        windows = (
            slice(begin, begin + TRAINING_STEPS)
            for begin in range(0, len(page), TRAINING_STEPS)
        )
        examples += [(features[window], targets[window]) for window in windows]
    return fit_labeller(examples)


def _extract_main_text_batch(column: pa.Array, labeller: Weights) -> pa.Array:
    pages = _parse_pages(column)
    is_main = iter((log_odds(labeller, *_block_features(pages)) > 0).tolist())
    return pa.array(
        ["\n".join([block.text for block in page if next(is_main)]) for page in pages],
        pa.string(),
    )


def extract_main_text(pages: DataFrame, labeller: Weights) -> DataFrame:
    """Add a `text` column with the blocks of each row's full `html` that are labelled as main content, one per line.

    Character references are decoded, and whitespace within a block is collapsed. HTML comments, scripts and
    styles are always dropped. A null or empty page, or one without main content, yields an empty string.
    """

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _extract_main_text_batch(html[batch], labeller)
                for batch in text_chunk_slices(html, EXTRACTION_BATCH_BYTES)
            ]
        )

    return with_struct_fields(
        pages, struct(extract(col("html").cast("binary")).alias("text")), "text"
    )
