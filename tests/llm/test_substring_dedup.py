from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm import substring_dedup
from roadledger.llm.multikey import rank_strings
from roadledger.llm.substring_dedup import (
    remove_repeated_passages,
    remove_repeated_substrings,
)
from roadledger.llm.tables import read_corpus_table
from roadledger.llm.texts import Texts
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    generate_text,
)


def assert_matches_brute_force(spark, rows, min_bytes=100, anchor_bytes=24):
    seen, expected = set(), {}
    for row in dict.fromkeys(rows):
        text_bytes = (row[1] or "").encode()
        removal_mask = bytearray(len(text_bytes))
        for start in range(len(text_bytes) - min_bytes + 1):
            if text_bytes[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"\x01" * min_bytes
            seen.add(text_bytes[start : start + min_bytes])
        expected[row] = text_bytes, removal_mask

    actual = collect_and_check_passthrough(
        remove_repeated_substrings(documents(spark, rows), min_bytes, anchor_bytes)
    )
    assert len(actual) == len(rows)
    for row in actual:
        text_bytes, removal_mask = expected[row[:2]]
        assert [
            offset for begin, end in row.removed for offset in range(begin, end)
        ] == [offset for offset, is_removed in enumerate(removal_mask) if is_removed]
        assert all(
            prev_span.end < next_span.begin
            for prev_span, next_span in pairwise(row.removed)
        )
        assert row.kept == bytes(
            byte
            for byte, is_removed in zip(text_bytes, removal_mask, strict=True)
            if not is_removed
        )
    return actual


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\x00", b"\xff", b"a", b"aaaaaaa"]), max_size=6).map(
            b"".join
        )
    )
)
def test_multikey_quicksort_ranks_match_builtin_sort(strings):
    texts = Texts.of(pa.array(strings, pa.binary()))
    ranks = rank_strings(texts.octets(), texts.bounds[:-1], texts.sizes)
    assert ranks.tolist() == [sorted(strings).index(string) for string in strings]


def test_substring_removal_boundary_cases(spark):
    passage = generate_text("passage", 60)
    texts = [
        passage,
        f"<{passage[:99]}>",
        f"<{passage[100:200]}>",
        passage[:60],
        passage[60:120],
        "a" * 100,
        "b" * 101,
    ]
    texts += [
        "é" + passage[::-1] + "é",
        "©" + passage[::-1] + "è",
        "xy" * 5000,
        passage,
    ]
    actual = assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()]
    )
    assert [row.removed for row in actual[:7]] == [
        [],
        [],
        [(1, 101)],
        [],
        [],
        [],
        [(1, 101)],
    ]
    assert [row.kept for row in actual[8:11]] == [b"\xc2\xa8", b"xy", b""]


@pytest.mark.parametrize("max_buckets", [5, 1000])
def test_deduplicates_frequent_substrings_across_buckets(
    spark, monkeypatch, max_buckets
):
    monkeypatch.setattr(substring_dedup, "SUFFIXES_PER_SORT", 200)
    monkeypatch.setattr(substring_dedup, "MAX_BUCKETS", max_buckets)
    fragments = ["a frequent passage ", "ab", "b", "\x00", "é"]
    texts = ["".join(Random(n).choices(fragments, k=n % 25)) for n in range(300)]
    assert_matches_brute_force(
        spark, list(enumerate(texts + texts[24:25] * 150)), 20, 8
    )


def test_matches_brute_force_on_sample_documents(spark, small_dir):
    rows = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )
    assert any(
        row.removed
        for row in assert_matches_brute_force(spark, [tuple(row) for row in rows])
    )


@pytest.mark.parametrize("rows", [[], [(1, "nothing repeats")]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_passage_removal_respects_utf8_character_boundaries(spark):
    passage = generate_text("passage", 40)
    long_text = generate_text("long", 60)
    # The characters surrounding the two copies differ, but their UTF-8 bytes adjacent to the passage match.
    rows = [
        (1, f"é{passage}😀"),
        (2, f"ĩ{passage}😁"),
        (3, long_text),
        (3, long_text),
        (4, long_text),
        (5, None),
        (6, ""),
    ]
    actual = collect_and_check_passthrough(
        remove_repeated_passages(documents(spark, rows))
    )
    assert [row.text for row in actual] == [
        rows[0][1],
        "ĩ😁",
        long_text,
        long_text,
        "",
        None,
        "",
    ]
    assert actual[1].removed == [(1, len(passage.encode()) + 5)]
