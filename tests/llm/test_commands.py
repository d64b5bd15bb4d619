"""End-to-end tests for corpus jobs, saved models and resumable stages. All text is synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from roadledger.cli import build_parser, main
from roadledger.llm import reports
from roadledger.llm.__main__ import JOBS, REPORTS
from roadledger.llm.stages import finished_stages, run_stages
from roadledger.llm.tables import COLUMNS, read_corpus_table
from roadledger.sources import files
from roadledger.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_text, table
from tests.stopping import stopped_at

FIRST = generate_text("first", 80)
SECOND = generate_text("second", 80)


def run_command(*args):
    main(list(map(str, args)), build_parser(JOBS, REPORTS))


def write_documents(spark, data_dir, texts):
    rows = [(doc_id, text, "en", "web", -1) for doc_id, text in enumerate(texts)]
    docs_df = table(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs_df.write.mode("append").parquet(table_path(data_dir, "documents"))


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("filter-by-rules", {0: FIRST, 1: FIRST, 2: SECOND}),
        ("drop-near-copies", {0: FIRST, 2: SECOND, 3: None}),
        ("cut-repeated-lines", {0: FIRST, 1: "", 2: SECOND, 3: None}),
        ("cut-repeated-passages", {0: FIRST, 1: "", 2: SECOND, 3: None}),
    ],
)
def test_jobs_write_expected_documents(spark, tmp_path, job, expected):
    write_documents(spark, tmp_path, [FIRST, FIRST, SECOND, None])
    run_command("run", job, "--data-dir", tmp_path, "--target", tmp_path / "out")
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert tuple(output_df.columns) == COLUMNS["documents"]
    lengths = {
        doc_id: len(text) for doc_id, text in expected.items() if text is not None
    }
    assert sorted(output_df.collect()) == [
        (doc_id, text, "en", "web", lengths.get(doc_id))
        for doc_id, text in expected.items()
    ]


def test_saved_index_returns_exact_and_proximity_matches(spark, tmp_path):
    write_documents(spark, tmp_path, ["so A b, c d", "a b and c", "c b a"])
    run_command(
        "run", "index-documents", "--data-dir", tmp_path, "--target", tmp_path / "index"
    )
    benchmark_dir = tmp_path / "later"
    table(spark, [(7, "a b c d")], "item_id long, text string").write.parquet(
        table_path(benchmark_dir, "benchmark")
    )

    def find_matches(slop):
        return sorted(
            reports.benchmark_matches(
                spark, str(benchmark_dir), str(tmp_path / "index"), 3, slop
            ).collect()
        )

    assert find_matches(0) == [(0, "7", 1, 5)]
    assert find_matches(1) == [(0, "7", 1, 5), (1, "7", 0, 4)]


@pytest.mark.parametrize(
    ("report", "name"),
    [
        (reports.languages, "documents"),
        (reports.quality_scores, "documents"),
        (reports.page_texts, "pages"),
    ],
)
def test_saved_model_reproduces_predictions_on_unlabeled_rows(
    spark, small_dir, tmp_path, report, name
):
    model_dir = str(tmp_path / "models")
    is_odd = col(COLUMNS[name][0]) % 2 == 1
    unlabeled_df = (
        read_corpus_table(spark, small_dir, name)
        .filter(is_odd)
        .withColumn("lang", lit(None).cast("string"))
    )
    unlabeled_df.write.parquet(table_path(tmp_path, name))
    with pytest.raises(ValueError, match="no trained model"):
        report(spark, str(tmp_path), model_dir, score_only=True)
    report(spark, small_dir, model_dir)
    assert_same_rows(
        report(spark, str(tmp_path), model_dir, score_only=True),
        report(spark, small_dir).filter(is_odd),
    )


def test_interrupted_run_resumes_and_new_input_triggers_full_rerun(spark, tmp_path):
    executed_stages = []
    work_dir = str(tmp_path / "work")

    def make_drop_stage(doc_id):
        def drop_document(spark, docs_df, data_dir):
            executed_stages.append(doc_id)
            return docs_df.filter(docs_df.doc_id != doc_id)

        return f"without_{doc_id}", drop_document

    stages = [make_drop_stage(0), make_drop_stage(1), make_drop_stage(2)]

    def run_and_collect_ids():
        return sorted(
            row.doc_id
            for row in run_stages(spark, stages, str(tmp_path), work_dir).collect()
        )

    def get_stage_row_counts():
        return [
            (row.rows_in, row.rows_out)
            for row in sorted(finished_stages(spark, stages, work_dir).collect())
        ]

    write_documents(spark, tmp_path, "abcd")
    assert get_stage_row_counts() == []
    with stopped_at(files, "write_marker", 2):
        run_and_collect_ids()
    assert get_stage_row_counts() == [(4, 3)]
    assert run_and_collect_ids() == run_and_collect_ids() == [3]
    assert (executed_stages, get_stage_row_counts()) == (
        [0, 1, 1, 2],
        [(4, 3), (3, 2), (2, 1)],
    )

    write_documents(spark, tmp_path, "efghi")
    with stopped_at(files, "write_marker", 2):
        run_and_collect_ids()
    assert get_stage_row_counts() == [(9, 7)]
    assert run_and_collect_ids() == [3, 3, 4]
