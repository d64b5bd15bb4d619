"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

The corpus is tokenised once into blocks. A first `count_exchange` pass builds the vocabulary and a second counts
the n-grams over it. The full models are never materialised: each block receives only the counts for its tokens.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id
from xxhash import xxh64_intdigest

from roadledger.functions.numbers import sum_or_zero
from roadledger.llm.arrays import (
    sizes_to_offsets,
    repeat_indices,
    compress_ints,
    mix64,
    segment_sums,
    unpack,
)
from roadledger.llm.count_exchange import (
    ANSWER_COLUMNS,
    COUNT_COLUMNS,
    REQUEST_SCHEMA,
    STAT_COLUMNS,
    Exchange,
    read_counts,
)
from roadledger.llm.documents import KEY, KEY_SCHEMA, join_results, select_with_key
from roadledger.llm.texts import WORDS_AND_MARKS, Texts, split_batches, tokenize
from roadledger.session import get_shuffle_partitions
from roadledger.sources.scratch import materialize_with_metrics

BLOCK_BYTES = 5 * 2**20
BLOCK_SCHEMA = (
    "documents array<struct<id: long, digest: long, is_target: boolean, size: long>>, "
    "n_terms long, terms binary, codes binary"
)
RESULT_COLUMNS = ("n_tokens", "target_loss", "background_loss")
UNKNOWN, END = np.uint64(1), np.uint64(2)


class _ModelParams(NamedTuple):
    """Shared parameters of the two models, and per-model totals as pairs in `COUNT_COLUMNS` order."""

    order: int
    min_count: int
    prior: float
    vocabulary: int
    texts: np.ndarray
    tokens: np.ndarray
    unknowns: np.ndarray


def _make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BLOCK_BYTES):
        tokens = tokenize(Texts.of(batch["text"]), WORDS_AND_MARKS)
        term_hashes = np.fromiter(
            map(xxh64_intdigest, tokens.terms.to_pylist()), np.uint64
        ).view(np.int64)
        # Assign codes by descending term frequency, then ascending hash, for the best compression.
        sort_order = np.lexsort([term_hashes, -np.bincount(tokens.codes)])
        names = [*KEY, "is_target"]
        documents = pa.StructArray.from_arrays(
            [*batch.select(names).columns, tokens.sizes], [*names, "size"]
        )
        yield pa.record_batch(
            {
                "documents": pa.ListArray.from_arrays([0, len(documents)], documents),
                "n_terms": [len(term_hashes)],
                "terms": [compress_ints(np.diff(term_hashes[sort_order], prepend=0))],
                "codes": [compress_ints(np.argsort(sort_order)[tokens.codes])],
            }
        )


class _Block:
    """A decoded block, with an end token appended to each document."""

    def __init__(self, row: pa.Table) -> None:
        self.number = row["block"][0].as_py()
        self.documents = row["documents"].combine_chunks().flatten()
        self.terms = np.cumsum(unpack(row["terms"][0].as_py())).view(np.uint64)
        sizes = self.documents.field("size").to_numpy()
        self.codes = np.insert(
            unpack(row["codes"][0].as_py()), np.cumsum(sizes), len(self.terms)
        ).astype(np.int32)
        self.bounds = sizes_to_offsets(sizes + 1)
        self.text = repeat_indices(sizes + 1).astype(np.int32)
        is_target = self.documents.field("is_target").to_numpy(zero_copy_only=False)
        self.counts_in = [is_target, np.ones_like(is_target)]

    def tally(self, ids: np.ndarray) -> list[np.ndarray]:
        """Return target and background counts per n-gram, given rows of the n-gram IDs ending at each token."""
        return [
            np.bincount(ids[:, mask[self.text]].ravel(), minlength=ids.max() + 1)
            for mask in self.counts_in
        ]

    def ask_for_terms(self, exchange: Exchange) -> pa.RecordBatch:
        order = np.argsort(self.terms)
        return exchange.ask(
            self.number,
            self.terms[order],
            [counts[order] for counts in self.tally(self.codes[None])],
        )

    def in_vocabulary(
        self, responses: pa.Table, params: _ModelParams
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token codes, with rare terms mapped to the unknown token, and each code's hash and two counts."""
        counts = read_counts(responses.sort_by("bucket"))[
            :, np.argsort(np.argsort(self.terms))
        ]
        is_rare = np.append(counts[0] < params.min_count, False)
        codes = np.where(is_rare[self.codes], len(self.terms) + 1, self.codes)
        return (
            codes,
            np.append(self.terms, [END, UNKNOWN]),
            np.column_stack([counts, params.texts, params.unknowns]),
        )

    def n_grams(self, symbols: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct n-gram keys for n from 2 to `order` and, per n, the n-gram ID ending at each token."""
        keys = [symbols]
        for length in range(2, order + 1):
            history = np.roll(keys[-1], 1)
            history[self.bounds[:-1]] = END
            keys.append(mix64(mix64(history + np.uint64(length << 8)) + symbols))
        distinct_keys, ids = np.unique(np.concatenate(keys[1:]), return_inverse=True)
        return distinct_keys, ids.astype(np.int32).reshape(order - 1, -1)

    def within_own_text(self, ids: np.ndarray) -> np.ndarray:
        """Return the within-document frequency of the n-gram ending at each token."""
        doc_ngram_keys = self.text.astype(np.int64) << 32 | ids
        _, inverse, counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        return counts.astype(np.int32)[inverse]


def _score_block(row: pa.Table, responses: pa.Table, params: _ModelParams) -> pa.Table:
    block = _Block(row)
    is_term_response = responses["about_terms"].to_numpy()
    codes, symbols, term_counts = block.in_vocabulary(
        responses.filter(is_term_response), params
    )
    ngram_counts = read_counts(responses.filter(~is_term_response).sort_by("bucket"))
    levels = [
        (codes, term_counts),
        *(
            (ids, ngram_counts)
            for ids in block.n_grams(symbols[codes], params.order)[1]
        ),
    ]
    in_doc_counts = [block.within_own_text(ids) for ids, _ in levels]
    sizes = np.diff(block.bounds)

    def compute_loss(model: int) -> np.ndarray:
        in_model = block.counts_in[model]
        scale = params.tokens[0] / max(params.tokens[model], 1)
        leave_one_out_counts = (
            (counts[model][ids] - in_doc_count * in_model[block.text]) * scale
            for (ids, counts), in_doc_count in zip(levels, in_doc_counts, strict=True)
        )
        prev_counts = next(leave_one_out_counts)
        probs = (prev_counts + 1) / (
            (params.tokens[model] - sizes * in_model) * scale + params.vocabulary
        )[block.text]
        for order_counts in leave_one_out_counts:
            history_counts = np.roll(prev_counts, 1)
            history_counts[block.bounds[:-1]] = (params.texts[model] - in_model) * scale
            probs = (order_counts + params.prior * probs) / (
                history_counts + params.prior
            )
            prev_counts = order_counts
        return -segment_sums(np.log2(probs), block.bounds) / sizes

    return pa.table(
        [*map(block.documents.field, KEY), sizes, compute_loss(0), compute_loss(1)],
        [*KEY, *RESULT_COLUMNS],
    )


def cross_entropy_difference(
    docs: DataFrame, order: int = 2, min_count: int = 2, prior: float = 200.0
) -> DataFrame:
    """Add `n_tokens`, `target_loss`, `background_loss` and their difference `score`, in bits per token.

    The target model is trained on rows where the boolean `is_target` is true, and the background model on all
    rows, including duplicates. A lower score means the document is more similar to the target.

    Tokens are words and runs of ASCII punctuation, with A-Z lowercased, followed by an end token. An empty or
    null text has only the end token. Both models share one vocabulary: tokens that occur at least `min_count`
    times in the target, the end token, and an unknown token for the rest. Background counts are scaled to the
    target's size. Unigrams use add-one smoothing, and each higher order uses the order below as a Dirichlet prior
    of weight `prior`. A document's own counts are excluded from both models (leave-one-out), so being in the
    training data gives it no advantage. If there are no target rows, all scores are 0.
    """
    if order < 2:
        raise ValueError("The order must be at least 2.")
    input_columns = {
        "text": col("text").cast("binary"),
        "is_target": coalesce("is_target", lit(False)),
    }
    encoded = (
        select_with_key(docs, "is_target")
        .withColumns(input_columns)
        .mapInArrow(_make_blocks, BLOCK_SCHEMA)
    )
    metrics = {"terms": sum_or_zero("n_terms")}
    for name, docs_sql in zip(
        COUNT_COLUMNS,
        ("filter(documents, text -> text.is_target)", "documents"),
        strict=True,
    ):
        metrics[f"texts_{name}"] = sum_or_zero(expr(f"size({docs_sql})"))
        metrics[f"tokens_{name}"] = sum_or_zero(
            expr(f"aggregate({docs_sql}, 0L, (sum, text) -> sum + text.size + 1)")
        )
    blocks, sizes = materialize_with_metrics(
        encoded.withColumn("block", monotonically_increasing_id()), **metrics
    )

    num_partitions = get_shuffle_partitions(docs.sparkSession)
    term_exchange = Exchange.sized(sizes["terms"], num_partitions)
    ngram_exchange = Exchange.sized(
        sizes["tokens_background"] * (order - 1), num_partitions
    )

    def request_term_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            yield from (
                _Block(table.slice(i, 1)).ask_for_terms(term_exchange)
                for i in range(len(table))
            )

    term_metrics = {name: sum_or_zero(name) for name in STAT_COLUMNS}
    term_requests = blocks.mapInArrow(request_term_counts, REQUEST_SCHEMA)
    terms, stats = materialize_with_metrics(
        term_exchange.answer(term_requests, min_count), **term_metrics
    )
    totals = (
        np.array([(sizes | stats)[f"{stat}_{name}"] for name in COUNT_COLUMNS])
        for stat in ("texts", "tokens", "rare")
    )
    params = _ModelParams(order, min_count, prior, stats["common_keys"] + 2, *totals)

    def request_ngram_counts(row: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(row)
        codes, symbols, _ = block.in_vocabulary(responses, params)
        keys, ids = block.n_grams(symbols[codes], order)
        return pa.table(ngram_exchange.ask(block.number, keys, block.tally(ids)))

    def score(row: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(row, responses, params)

    def tag(responses: DataFrame, is_term_response: bool) -> DataFrame:
        return responses.select(
            *ANSWER_COLUMNS, lit(is_term_response).alias("about_terms")
        )

    by_block = blocks.groupBy("block")
    requests = by_block.cogroup(tag(terms, True).groupBy("block")).applyInArrow(
        request_ngram_counts, REQUEST_SCHEMA
    )
    all_responses = (
        tag(terms, True)
        .union(tag(ngram_exchange.answer(requests), False))
        .groupBy("block")
    )
    schema = f"{KEY_SCHEMA}, n_tokens long, target_loss double, background_loss double"
    losses = by_block.cogroup(all_responses).applyInArrow(score, schema)
    deduplicated = losses.groupBy(*KEY).agg(
        *(F.min(name).alias(name) for name in RESULT_COLUMNS)
    )
    return join_results(
        docs,
        deduplicated.withColumn("score", expr("target_loss - background_loss")),
        "is_target",
    )
