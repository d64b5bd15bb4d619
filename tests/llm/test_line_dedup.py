from collections import defaultdict
from os.path import commonprefix
from random import Random

import pytest
from pyspark.sql.functions import col, struct, xxhash64

from roadledger.llm import suffix_arrays
from roadledger.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)


def create_symbols_df(spark, rows):
    symbols_df = table(spark, rows, "id long, digest long, position int, symbol long")
    return symbols_df.withColumn(
        "symbol", struct(xxhash64("symbol").alias("high"), col("symbol").alias("low"))
    )


@pytest.mark.parametrize(
    "block", [16, suffix_arrays.BLOCK_SUFFIXES], ids=["crowded ties", "small ties"]
)
def test_longest_previous_matches_agree_with_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(suffix_arrays, "BLOCK_SUFFIXES", block)
    monkeypatch.setattr(suffix_arrays, "BLOCKS_PER_MERGE", 5)
    rng = Random(0)
    sequences = [
        rng.choices(range(3), [5, 2, 1], k=rng.randrange(30)) for _ in range(40)
    ]
    sequences += [
        [0] * 21,
        [0, 1] * 9,
        sequences[3],
        sequences[5][4:] + [77] + sequences[5],
        [88],
    ]
    rows = [
        (n, 0, position, symbol)
        for n, symbols in enumerate(sequences)
        for position, symbol in enumerate(symbols)
    ]
    expected = set()
    previous_suffixes = defaultdict(list)
    for n, _, position, symbol in rows:
        suffix = sequences[n][position:]
        if previous_suffixes[symbol]:
            expected.add(
                (
                    n,
                    0,
                    position,
                    max(
                        len(commonprefix([suffix, other]))
                        for other in previous_suffixes[symbol]
                    ),
                )
            )
        previous_suffixes[symbol].append(suffix)

    assert sorted(
        suffix_arrays.find_longest_previous_matches(
            create_symbols_df(spark, rows)
        ).collect()
    ) == sorted(expected)


def test_skewed_rank_group_is_not_sorted_in_a_single_task(spark, monkeypatch):
    window_partition_sizes = []
    split_by_window = suffix_arrays._split_by_window

    def split_by_window_spy(paired_df):
        window_partition_sizes.extend(
            row["count"]
            for row in paired_df.filter("tied").groupBy("rank").count().collect()
        )
        return split_by_window(paired_df)

    monkeypatch.setattr(suffix_arrays, "_split_by_window", split_by_window_spy)
    rows = [
        (n, 0, position, symbol)
        for n in range(2000)
        for position, symbol in enumerate([-1, n % 100, 100 + n])
    ]
    expected = [(n, 0, 0, 1 if n < 100 else 2) for n in range(1, 2000)] + [
        (n, 0, 1, 1) for n in range(100, 2000)
    ]
    assert sorted(
        suffix_arrays.find_longest_previous_matches(
            create_symbols_df(spark, rows)
        ).collect()
    ) == sorted(expected)
    assert max(window_partition_sizes) == 20


@pytest.mark.parametrize(
    "options", [{}, {"min_bytes": 20}], ids=["every run", "short runs spared"]
)
def test_removes_repeated_runs_unless_below_min_bytes(spark, options):
    a, b, c, d = (generate_text(n, 10) for n in range(4))
    menu = "Home\nProducts\nAbout us\nContact"
    short_runs_expected = (f"Yes.\n{d}\nHome\nProducts", 1) if options else (d, 4)
    cases = [
        (f"{menu}\n{a}\nYes.\n{b}", f"{menu}\n{a}\nYes.\n{b}", 0),
        (f"{c}\n\n{menu}\nNew", f"{c}\n\nNew", 4),
        (f"Yes.\n{d}\nHome\nProducts\n{d}", *short_runs_expected),
        (f"Own\n  {a}\r\n\nYes.\nOwn end", "Own\nOwn end", 2),
        (f"{c}\n\n{menu}\nNew", "", 6),
    ]
    rows = [(n, text) for n, (text, _, _) in enumerate(cases)] + make_edge_case_rows()
    actual = collect_and_check_passthrough(
        remove_repeated_lines(documents(spark, rows), **options)
    )
    assert [(row.text, row.n_removed_lines) for row in actual[:5]] == [
        case[1:] for case in cases
    ]
    assert (actual[2].n_lines, actual[2].repeated_runs) == (5, [(0, 1), (2, 4), (4, 5)])
    assert sorted(map(repr, (row[:2] for row in actual[5:]))) == sorted(
        map(repr, make_edge_case_rows())
    )


def test_keeps_only_first_occurrence_of_short_lines(spark):
    bodies = [generate_text(n, 10) for n in range(30)]
    texts = [f"Advertisement\n{body}\nShare this page" for body in bodies] + [
        "x\nOwn\nx"
    ]
    actual = collect_and_check_passthrough(
        remove_repeated_lines(documents(spark, enumerate(texts)))
    )
    expected = [(texts[0], 0), *((body, 2) for body in bodies[1:]), ("x\nOwn", 1)]
    assert [(row.text, row.n_removed_lines) for row in actual] == expected


def test_keeps_repeated_runs_below_minimum_line_count(spark):
    docs = documents(spark, [(1, "a\nb"), (2, "a\nx"), (None, "y\na\nb")])
    assert [
        row.text
        for row in collect_and_check_passthrough(remove_repeated_lines(docs, 2, 1))
    ] == ["a\nb", "a\nx", "y"]


def test_handles_empty_input(spark):
    assert (
        remove_repeated_lines(documents(spark, [])).select("n_removed_lines").collect()
        == []
    )
