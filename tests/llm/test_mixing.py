from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger.llm import mixing
from roadledger.llm.apportionment import allocate_capped_shares, sainte_lague
from roadledger.llm.mixing import (
    with_mix_usage,
    build_mixed_corpus,
    plan_mix,
    assign_cyclic_weights,
)
from tests.llm.corpora import (
    collect_by_document,
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    generate_text,
)

SOURCES = ["big"] * 60 + ["Mid"] * 25 + ["é"] * 10 + [None] * 4
ROWS = [(n, generate_text(n, 20 + 7 * n), source) for n, source in enumerate(SOURCES)]
ROWS += [(200, "", "blank")] + [
    (doc_id, text, "odd") for doc_id, text in make_edge_case_rows()
]


def words(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS, "source string")


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, assign_cyclic_weights(docs, [1, 2, 3]), blocks_per_shard=100)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 40)), max_size=6),
    st.integers(0, 120),
)
def test_sainte_lague_matches_sequential_allocation(parties, total_seats):
    seats = [0] * len(parties)
    for _ in range(total_seats):
        eligible_parties = [
            party
            for party, (votes, cap) in enumerate(parties)
            if votes and seats[party] < cap
        ]
        if eligible_parties:
            seats[
                max(
                    eligible_parties,
                    key=lambda party: Fraction(parties[party][0], 2 * seats[party] + 1),
                )
            ] += 1
    assert (
        sainte_lague(
            total_seats,
            [Fraction(votes) for votes, _ in parties],
            [cap for _, cap in parties],
        )
        == seats
    )


def test_redistributes_excess_until_no_cap_is_exceeded():
    assert allocate_capped_shares(
        Fraction(100), [*map(Fraction, (1, 2, 3, 0))], [300, 45, 9, 50]
    ) == [46, 45, 9, 0]
    assert allocate_capped_shares(
        Fraction(100), [Fraction(1), Fraction(1)], [3, 0]
    ) == [3, 0]


def test_assigns_cyclic_weights_in_code_point_order(docs):
    assert assign_cyclic_weights(docs, [1, 2, 3]) == {
        "Mid": 1,
        "big": 2,
        "blank": 3,
        "odd": 1,
        "é": 2,
        None: 3,
    }


def test_sources_meet_their_targets_within_three_epochs(docs, mix):
    actual = collect_and_check_passthrough(with_mix_usage(docs, mix))
    assert len(actual) == len(ROWS)
    assert all(
        row.size == len(words(row.text)) and 0 <= row.taken <= 3 * row.size
        for row in actual
    )
    source_sizes = Counter()
    sampled_words = Counter()
    targets = {row.source: row.target for row in actual}
    for source, size, doc_sampled_words in collect_by_document(
        actual, "source", "size", "taken"
    ).values():
        source_sizes[source] += size
        sampled_words[source] += doc_sampled_words
    assert all(row.source_size == source_sizes[row.source] for row in actual)
    unit_share = (source_sizes.total() - 3 * source_sizes[None]) / 6
    expected = {
        "Mid": unit_share,
        "big": 2 * unit_share,
        "blank": 0,
        "odd": unit_share,
        "é": 2 * unit_share,
        None: 3 * source_sizes[None],
    }
    assert targets == pytest.approx(expected)
    assert all(
        abs(sampled_words[source] - target) <= mix.block_words
        for source, target in targets.items()
    )


def test_shards_get_proportional_quotas_of_equal_sized_blocks(docs, mix):
    quotas = {(row.shard, row.source): row.blocks for row in mix.quotas.collect()}
    chunks = collect_and_check_passthrough(build_mixed_corpus(docs, mix))
    block_sizes = Counter()
    for chunk in chunks:
        block_sizes[chunk.shard, chunk.source, chunk.slot] += chunk.taken
    assert Counter(block[:2] for block in block_sizes) == quotas
    assert len({(shard, slot) for shard, _, slot in block_sizes}) == len(block_sizes)
    assert sum(size != mix.block_words for size in block_sizes.values()) <= 1
    big_source_fraction = sum(
        blocks for (_, source), blocks in quotas.items() if source == "big"
    ) / len(block_sizes)
    assert all(
        abs(quotas[shard, "big"] - 100 * big_source_fraction) < 2
        for shard in range(len(block_sizes) // 100)
    )

    tokenized_docs = [(doc_id, words(text)) for doc_id, text, _ in ROWS]
    for chunk in chunks:
        word_slice = slice(chunk.first_word, chunk.first_word + chunk.taken)
        assert words(chunk.text) in [
            doc_words[word_slice]
            for doc_id, doc_words in tokenized_docs
            if doc_id == chunk.doc_id
        ]


def test_small_sources_meet_their_targets_when_block_size_cannot_shrink(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_SHRUNK_BLOCKS", 16)
    sizes_by_source = {
        "big": [500] * 40,
        "exhausted": [10],
        "light": [90, 90],
        "once": [70, 80, 90],
        "twice": [30, 40],
    }
    targets = {"big": 20083, "exhausted": 30, "light": 7, "once": 240, "twice": 140}
    doc_specs = [
        (source, size)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    docs = documents(
        spark,
        [
            (n, generate_text(n, size), source)
            for n, (source, size) in enumerate(doc_specs)
        ],
        "source string",
    )
    mix = plan_mix(docs, targets, block_words=100, blocks_per_shard=50)
    words_by_source = Counter()
    words_by_doc = Counter()
    block_sizes = Counter()
    for chunk in collect_and_check_passthrough(build_mixed_corpus(docs, mix)):
        assert len(words(chunk.text)) == chunk.taken
        words_by_source[chunk.source] += chunk.taken
        words_by_doc[chunk.doc_id] += chunk.taken
        block_sizes[chunk.shard, chunk.slot] += chunk.taken
    assert words_by_source == {**targets, "big": 20100}
    assert [words_by_doc[n] for n in range(43, 48)] == [70, 80, 90, 60, 80]
    assert sorted(size for size in block_sizes.values() if size != 100) == [
        7,
        30,
        40,
        40,
    ]
    assert sorted(block_sizes) == [
        divmod(block_index, 50) for block_index in range(len(block_sizes))
    ]


def test_mix_depends_on_seed_but_not_row_order(spark, docs, mix):
    reordered_df = documents(spark, ROWS[::-1], "source string").repartition(3)
    weights = assign_cyclic_weights(docs, [1, 2, 3])
    same_seed_chunks, other_seed_chunks = (
        plan_mix(
            reordered_df, weights, blocks_per_shard=100, seed=seed
        ).pieces.collect()
        for seed in (0, 1)
    )
    assert (
        sorted(mix.pieces.collect())
        == sorted(same_seed_chunks)
        != sorted(other_seed_chunks)
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_corpus_without_words(spark, rows):
    docs = documents(spark, rows, "source string")
    assert [
        row.taken for row in with_mix_usage(docs, plan_mix(docs, {None: 1})).collect()
    ] == [0] * len(rows)
