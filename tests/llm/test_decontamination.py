import re
from random import Random

import pytest

from roadledger.llm import phrase_index
from roadledger.llm.decontamination import find_passages, flag_contamination
from roadledger.llm.reports import contamination
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)

ITEM_COLUMNS = "item_id long, text string"


def words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, window_size, slop):
    doc_tokens = words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_tokens in (
        (item_id, words(item_text)) for item_id, item_text in items
    ):
        for phrase in (
            item_tokens[start : start + window_size]
            for start in range(
                max(len(item_tokens) - window_size + 1, bool(item_tokens))
            )
        ):
            for start in (
                pos for pos, token in enumerate(doc_tokens) if token == phrase[0]
            ):
                positions = iter(
                    range(start, min(start + len(phrase) + slop, len(doc_tokens)))
                )
                matched_positions = [
                    next((pos for pos in positions if doc_tokens[pos] == token), None)
                    for token in phrase
                ]
                if matched_positions[-1] is not None:
                    hit_positions.update(range(start, matched_positions[-1] + 1))
                    matched_item_ids.add(item_id)
    return len(doc_tokens), hit_positions, sorted(map(str, matched_item_ids - {None}))


def assert_matches_brute_force(spark, rows, items, window_size, slop):
    results = collect_and_check_passthrough(
        flag_contamination(
            documents(spark, rows), table(spark, items, ITEM_COLUMNS), window_size, slop
        )
    )
    assert len(results) == len(rows)
    for row in results:
        hit_positions = {
            pos for start, end in row.hit_spans for pos in range(start, end)
        }
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_contamination(
            row.text, items, window_size, slop
        )
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )
    return results


def test_detects_injected_passages_ignoring_case_and_punctuation(spark):
    item_tokens = generate_text("item", 30).split()
    items = [
        (10, " ".join(item_tokens)),
        (9, " ".join(item_tokens[5:20])),
        (9, "Short, item"),
        (None, "nameless item"),
    ]
    items += [
        (3, ""),
        (4, None),
        (5, "?!"),
        items[0],
        (6, generate_text("repeated", 10)),
    ]
    texts = [
        "before " + "; ".join(item_tokens).upper() + " after",
        " ".join(item_tokens[:9]),
        " ".join(item_tokens[:10]),
    ]
    texts += [
        "a short-item. A SHORT ITEM",
        "ends short",
        "item begins",
        "the nameless item",
    ]
    results = assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()], items, 10, 0
    )
    assert [row.n_hit for row in results[:7]] == [30, 0, 10, 4, 0, 0, 2]
    assert results[0].item_ids == ["10", "9"]


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(spark, monkeypatch, slop):
    monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", 300)
    monkeypatch.setattr(phrase_index, "CANDIDATES_AT_ONCE", 50)
    texts = [
        " ".join(Random(n).choices("abcde", [9, 5, 3, 1, 1], k=n % 40))
        for n in range(132)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts[:120])), list(enumerate(texts[123:])), 5, slop
    )


def test_finds_same_passages_when_items_are_split_into_blocks(spark):
    items = [(n, generate_text(n, 12)) for n in range(8)]
    index = phrase_index.build_index(documents(spark, items))
    passages_df = find_passages(
        index, table(spark, items, ITEM_COLUMNS), block_bytes=250
    ).drop("digest")
    assert sorted(passages_df.collect()) == [(n, str(n), 0, 12) for n in range(8)]


def test_report_matches_sql_definition(spark, data_dir):
    assert_matches_sql(contamination(spark, data_dir), "benchmark_hits", data_dir)


def test_handles_empty_corpus_or_benchmark(spark):
    assert_matches_brute_force(spark, [], [(1, "some words")], 10, 0)
    assert_matches_brute_force(spark, [(1, "some words")], [], 10, 0)
