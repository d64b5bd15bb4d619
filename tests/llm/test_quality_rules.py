from collections import Counter
from random import Random

import numpy as np
import pytest

from roadledger.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from roadledger.llm.quantile_sketches import (
    RELATIVE_ERROR,
    merge_sketches,
    estimate_quantiles,
    build_sketch,
)
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)

COLUMNS = "lang string, source string"


def compute_reference_counts(text):
    text_bytes = (text or "").encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.split()]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(byte in b"#*$%&|<>" for byte in text_bytes)
    return (
        len(words),
        len(b"".join(words).decode()),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_uppercase_text(seed):
    return generate_text(seed, 80).upper()


def make_symbol_heavy_text(seed):
    return generate_text(seed, 80).replace(" ", "* ")


@pytest.fixture(scope="module")
def judged(spark):
    # The uppercase and symbol-heavy texts are intentionally low quality.
    rows = [(n, generate_text(n, 60 + n), "en", "news") for n in range(40)]
    rows += [(n, make_symbol_heavy_text(n), "en", "wiki") for n in range(100, 131)]
    rows += [(n, generate_text(n, 70), "en", "blog") for n in range(140, 200)]
    rows += [
        (200, make_symbol_heavy_text(200), "en", "news"),
        (201, make_uppercase_text(201), "en", "wiki"),
    ]
    rows += [
        (202, make_uppercase_text(202), "en", "rare"),
        (203, make_uppercase_text(203), None, None),
        (204, generate_text(204, 80), "xx", None),
    ]
    repetitive_prefix = "a b c d e " * 5
    boundary_texts = [
        generate_text(1, 49),
        generate_text(2, 50),
        repetitive_prefix + generate_text(3, 25),
        repetitive_prefix + "a " + generate_text(4, 24),
    ]
    boundary_texts += ["a a a", "a a a a", "x\n \nx\n "]
    rows += [(300 + n, text, "en", "edge") for n, text in enumerate(boundary_texts)]
    rows += [
        (
            400 + n,
            " ".join(Random(n).choices(["a", "b", "C\n", "#"], k=n)),
            "en",
            "edge",
        )
        for n in range(20)
    ]
    rows += [(doc_id, text, None, "odd") for doc_id, text in make_edge_case_rows()]
    result_df = apply_quality_rules(documents(spark, rows, COLUMNS))
    assert "Python" not in get_physical_plan(result_df)
    actual = collect_and_check_passthrough(result_df)
    assert len(actual) == len(rows)
    return actual


def test_counts_and_base_filter_match_reference_implementation(judged):
    for row in judged:
        assert tuple(row[name] for name in COUNT_COLUMNS) == compute_reference_counts(
            row.text
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert [row.base_failed for row in judged if 300 <= (row.doc_id or 0) <= 303] == [
        True,
        False,
        False,
        True,
    ]


def test_thresholds_are_computed_per_source(judged):
    results_by_id = {row.doc_id: row for row in judged}
    assert all(row.kept for row in judged if row.doc_id is None or row.doc_id < 200)
    assert (
        results_by_id[200].failed_rules == ["symbols", "non_letters"]
        and not results_by_id[200].kept
    )
    assert results_by_id[201].failed_rules == ["capitals"]


def test_duplicate_line_threshold_adapts_to_source(spark):
    def make_text_with_duplicate_lines(seed, num_duplicates):
        lines = [
            generate_text((seed, line_index), 10)
            for line_index in range(19 - num_duplicates)
        ]
        return "\n".join(lines + ["oh"] * (num_duplicates + 1))

    # Q1 and Q3 are zero for both sources, so only the tail quantiles distinguish them.
    rows = [(n, make_text_with_duplicate_lines(n, 0), "en", "news") for n in range(60)]
    rows += [
        (n, make_text_with_duplicate_lines(n, 0 if n % 6 else 4), "en", "songs")
        for n in range(60, 120)
    ]
    rows += [
        (200, make_text_with_duplicate_lines(200, 9), "en", "news"),
        (201, make_text_with_duplicate_lines(201, 9), "en", "songs"),
    ]
    rows += [(202, make_text_with_duplicate_lines(202, 1), "en", "news")]
    actual = collect_and_check_passthrough(
        apply_quality_rules(documents(spark, rows, COLUMNS))
    )
    assert [row.doc_id for row in actual if "duplicate_lines" in row.failed_rules] == [
        200
    ]
    assert [row.doc_id for row in actual if not row.kept] == [200]


def test_small_groups_fall_back_to_language_or_corpus_thresholds(judged):
    assert [row.kept for row in judged if row.doc_id in (202, 203, 204)] == [
        False,
        False,
        True,
    ]


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 2, 2000), np.zeros(400))
    input_rows = [(n % 7, 0, value) for n, value in enumerate(values.tolist())]
    values_df = table(spark, input_rows, "part int, whole int, value double")
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = estimate_quantiles(
        merge_sketches(build_sketch(values_df, ["part", "whole"], "value"), ["whole"]),
        ["whole"],
        probabilities,
    ).first()
    for name, probability in probabilities.items():
        assert estimates[name] == pytest.approx(
            np.quantile(values, probability, method="inverted_cdf"), rel=RELATIVE_ERROR
        )


def test_handles_empty_input(spark):
    assert (
        apply_quality_rules(documents(spark, [], COLUMNS)).select("kept").collect()
        == []
    )
