import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from roadledger.llm import reports
from roadledger.llm.tables import COLUMNS
from roadledger.sources.scratch import materialize
from roadledger.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.stopping import losing_shuffle_files

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 15)


def create_data_dir(spark, data_dir, rows):
    table(spark, rows, DOCUMENT_COLUMNS).write.parquet(
        table_path(data_dir, "documents")
    )
    table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        table_path(data_dir, "benchmark")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: generate_text(n, 80, "en" if n % 2 else "fr") for n in range(40)}
    long_text = generate_text("long", 4000)
    footer = generate_text("footer", 8)
    dirty_texts = {
        100: "12 34",
        101: clean_texts[1],
        102: long_text,
        103: long_text + " more",
        104: f"{generate_text(104, 50)} {BENCHMARK_ITEM}",
    }
    dirty_texts |= {n: f"{generate_text(n, 50)}\n{footer}" for n in (105, 106)} | {
        107: generate_text(107, 80, "ja")
    }
    rows = [
        (n, text, "en" if n % 2 else "fr", f"source {n % 3}", len(text))
        for n, text in clean_texts.items()
    ]
    rows += [
        (n, text, None, None, None)
        for n, text in [*dirty_texts.items(), *make_edge_case_rows()]
        if n != 9003
    ]
    data_dir = create_data_dir(spark, tmp_path, rows)

    docs, remaining_ids = table(spark, rows, DOCUMENT_COLUMNS), {row[0] for row in rows}
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, with_conflicting_columns(docs), data_dir))
        assert tuple(docs.columns) == COLUMNS["documents"]
        output_by_id = {row.doc_id: row for row in docs.collect()}
        dropped_ids_by_stage[name], remaining_ids = remaining_ids - set(
            output_by_id
        ), set(output_by_id)
    assert list(dropped_ids_by_stage.values()) == [
        {100, 107, 9000, 9001, 9002},
        {101},
        {103},
        {104},
    ]
    assert all(output_by_id[n].text == text for n, text in clean_texts.items())
    assert (output_by_id[105].text, output_by_id[106][1:]) == (
        dirty_texts[105],
        (generate_text(106, 50), "en", None, len(generate_text(106, 50))),
    )
    assert docs.filter("doc_id = 9005").count() == 1

    mix_rows = corpus_pipeline.STAGES[-1][1](
        spark, with_conflicting_columns(docs), data_dir
    ).collect()
    assert {row.doc_id for row in mix_rows} <= remaining_ids
    word_counts = [
        sum(len(row.text.split()) for row in corpus_rows)
        for corpus_rows in (mix_rows, docs.collect())
    ]
    assert abs(word_counts[0] - word_counts[1]) < 0.01 * word_counts[1]


def test_deduplicates_short_footer(spark, tmp_path):
    bodies = [generate_text(n, 10) for n in range(10)]
    footer = "Share this page"
    texts = [f"{body}\n{footer}" for body in bodies] + [footer]
    docs = table(
        spark,
        [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)],
        DOCUMENT_COLUMNS,
    )
    deduplicated_rows = sorted(
        corpus_pipeline.delete_repeated_lines(spark, docs, str(tmp_path)).collect()
    )
    assert [row.text for row in deduplicated_rows] == [texts[0], *bodies[1:]]


def test_build_mix_partitions_by_shard_and_records_stage_metrics(spark, tmp_path):
    rows = [
        (n, generate_text(n % 20, 80), "en", f"source {n % 3}", None) for n in range(22)
    ]
    output_dir = str(tmp_path / "mix")
    work_dir = str(tmp_path / "work")
    corpus_pipeline.build_mix(
        spark, create_data_dir(spark, tmp_path, rows), output_dir, work_dir
    )
    stage_metrics = sorted(corpus_pipeline.progress(spark, work_dir).collect())
    assert [stage.rows_in for stage in stage_metrics] == [22, 22, 20, 20, 20]
    (shard_path,) = tmp_path.glob("mix/shard=*/*.parquet")
    slots = pq.read_table(shard_path)["slot"].to_pylist()
    assert slots == sorted(slots) and len(slots) == stage_metrics[-1].rows_out


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, create_data_dir(spark, tmp_path, []))
        .select("text", "shard")
        .collect()
        == []
    )


@pytest.mark.parametrize(
    "report", [reports.target_likeness, reports.deduplicated_bytes]
)
def test_shuffle_file_loss_does_not_change_results(spark, small_dir, report):
    with losing_shuffle_files(spark, times=6) as loss_events:
        recovered_result = report(spark, small_dir).toArrow()
    assert loss_events
    assert_same_rows(recovered_result, report(spark, small_dir))
