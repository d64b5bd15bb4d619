import math
import re
from collections import Counter

import pytest

from roadledger.llm import count_exchange, lm_scoring
from roadledger.llm.lm_scoring import cross_entropy_difference
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    generate_text,
)

TOKEN = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+")


def compute_reference_losses(rows, order, prior=200.0):
    """Return each row's token count, target loss and background loss, using in-memory n-gram and context counts."""
    tokenized_docs = [
        TOKEN.findall((text or "").encode().lower()) for _, text, _ in rows
    ]
    target_counts = Counter(
        token
        for tokens, row in zip(tokenized_docs, rows, strict=True)
        if row[2]
        for token in tokens
    )
    tokenized_docs = [
        [token if target_counts[token] >= 2 else "unknown" for token in tokens]
        + ["end"]
        for tokens in tokenized_docs
    ]
    vocab_size = 2 + sum(count >= 2 for count in target_counts.values())

    def extract_ngrams(tokens):
        padded = ["start"] * order + tokens
        return [
            [tuple(padded[end - n : end + 1]) for n in range(order)]
            for end in range(order, len(padded))
        ]

    def count_ngrams(corpus):
        ngrams = [
            ngram
            for tokens in corpus
            for token_ngrams in extract_ngrams(tokens)
            for ngram in token_ngrams
        ]
        return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)

    models = count_ngrams(
        tokens for tokens, row in zip(tokenized_docs, rows, strict=True) if row[2]
    ), count_ngrams(tokenized_docs)

    def compute_loss(tokens, model, in_training_set):
        (ngram_counts, context_counts), (doc_ngram_counts, doc_context_counts) = (
            model,
            count_ngrams([tokens] * bool(in_training_set)),
        )
        scale = models[0][1][()] / context_counts[()]
        bits = 0
        for token_ngrams in extract_ngrams(tokens):
            prob, weight = 1 / vocab_size, vocab_size
            for ngram in token_ngrams:
                context_count = (
                    context_counts[ngram[:-1]] - doc_context_counts[ngram[:-1]]
                ) * scale
                prob = (
                    (ngram_counts[ngram] - doc_ngram_counts[ngram]) * scale
                    + weight * prob
                ) / (context_count + weight)
                weight = prior
            bits -= math.log2(prob)
        return bits / len(tokens)

    rows_with_tokens = zip(rows, tokenized_docs, strict=True)
    return {
        row: (
            len(tokens),
            compute_loss(tokens, models[0], row[2]),
            compute_loss(tokens, models[1], True),
        )
        for row, tokens in rows_with_tokens
    }


@pytest.mark.parametrize(
    ("order", "fan_out"),
    [(2, 2048), (3, 2)],
    ids=["pairs, directly", "triples, by relays"],
)
def test_losses_match_reference_implementation(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(count_exchange, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 3000)
    rows = [
        (n, generate_text(n, 200).capitalize() + ", or not?!", n < 20)
        for n in range(25)
    ]
    rows += [(n, generate_text(n, 200, "de"), False) for n in range(25, 50)]
    rows += [
        (doc_id, text, doc_id in (9001, 9005) or None)
        for doc_id, text in make_edge_case_rows()
    ]
    expected = compute_reference_losses(rows, order)
    actual = collect_and_check_passthrough(
        cross_entropy_difference(documents(spark, rows, "is_target boolean"), order)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.n_tokens, row.target_loss, row.background_loss) == pytest.approx(
            expected[row[:3]]
        )
        assert row.score == row.target_loss - row.background_loss
    assert max(row.score for row in actual[:25]) < min(
        row.score for row in actual[25:50]
    )


def test_scores_are_zero_without_target_documents(spark):
    docs = documents(
        spark, [(1, "some words", False), (2, None, None)], "is_target boolean"
    )
    assert [
        row.score
        for row in collect_and_check_passthrough(cross_entropy_difference(docs))
    ] == [0, 0]


def test_handles_empty_input(spark):
    assert (
        cross_entropy_difference(documents(spark, [], "is_target boolean"))
        .select("score")
        .collect()
        == []
    )
