from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from roadledger.llm import reports
from roadledger.llm.additive_models import fit_additive_model
from roadledger.llm.documents import is_held_out
from roadledger.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from roadledger.llm.quality_classifier import score_quality, train_quality_model
from roadledger.llm.tables import read_corpus_table
from roadledger.llm.text_features import FEATURES, text_features
from roadledger.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_document,
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)

LABEL_COLUMNS = "doc_id long, quality int"


def test_classifies_by_family_then_by_language(spark):
    train_rows = [
        (n, generate_text(n, 50, lang), lang) for lang in SYLLABLES for n in range(30)
    ]
    train_rows += [
        (50, generate_text(50, 50, "fr"), None),
        (51, None, "xx"),
        (52, "123 !", "xx"),
    ]
    model = train_language_model(documents(spark, train_rows, "lang string"))
    assert [family.languages for family in model.families] == [
        ["de", "en"],
        ["es", "fr"],
        ["ja"],
    ]

    eval_rows = [
        (n, generate_text(f"new {n}", 8, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    eval_rows += [
        (100, generate_text(1, 400, "de") + " " + generate_text(2, 600, "en"), "en"),
        (101, "12 + 3 = 15", "und"),
    ]
    for row in collect_and_check_passthrough(
        identify_languages(documents(spark, eval_rows, "lang string"), model)
    ):
        assert row.lang_pred == row.lang and (
            0.5 < row.score <= 1 if row.lang != "und" else row.score == 0
        )

    edge_case_results = collect_and_check_passthrough(
        identify_languages(documents(spark, make_edge_case_rows()), model)
    )
    assert [row.lang_pred for row in edge_case_results[:3] + edge_case_results[4:]] == [
        "und"
    ] * 3 + ["en"] * 6
    assert collect_by_document(edge_case_results, "score")


def test_unknown_script_does_not_count_toward_any_language(spark):
    train_rows = [
        (n, generate_text(n, 50, lang), lang)
        for lang in ("en", "fr")
        for n in range(30)
    ]
    model = LanguageModel.from_arrays(
        train_language_model(documents(spark, train_rows, "lang string")).to_arrays()
    )
    unknown_script_texts = [
        "дождь шёл всё утро",
        "έβρεχε όλο το πρωί",
        "كانت السماء تمطر",
        "비가 내렸다",
        generate_text(0, 200, "ja"),
    ]
    texts = [
        *unknown_script_texts,
        f"{generate_text(1, 40)} {'дождь ' * 100}",
        f"«{generate_text(2, 40)}» — дождь 😀",
    ]
    *unknown, mostly_unknown, mostly_english = collect_and_check_passthrough(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    assert all(row.score == 0 and row.lang_pred in model.languages for row in unknown)
    assert mostly_unknown.lang_pred == mostly_english.lang_pred == "en"
    assert mostly_unknown.score < 0.35 and mostly_english.score > 0.9


def test_language_is_undetermined_without_labels(spark):
    model = train_language_model(documents(spark, [], "lang string"))
    assert identify_languages(documents(spark, []), model).collect() == []
    assert identify_languages(documents(spark, [(1, "words")]), model).first()[-2:] == (
        "und",
        0,
    )


def test_language_accuracy_on_held_out_set(spark, large_dir):
    labels_df = read_corpus_table(spark, large_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = reports.languages(spark, large_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99


def test_features_do_not_depend_on_batching():
    texts = ["Go go GO go!\nGo go GO go!", None, "go! 12", ""]
    features = text_features(pa.array(texts))
    assert (
        features
        == np.vstack([text_features(pa.array([text], pa.string())) for text in texts])
    ).all()
    first_row = dict(zip(FEATURES, features[0], strict=True))
    expected = {
        "words": 8,
        "capitals": 6 / 25,
        "stuttered_words": 0.5,
        "repeated_triples": 0.25,
        "repeated_lines": 0.5,
    }
    assert {name: first_row[name] for name in expected} == expected


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = ((features[:, 1] * features[:, 3] > 0) & (features[:, 0] < 0.7)).astype(
        float
    )
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:3000], labels[:3000], num_pairs)
        for num_pairs in (0, 1)
    )
    accuracy = [
        np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        for model in (main_effects_model, pairwise_model)
    ]
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy[0] < 0.65 and accuracy[1] > 0.93


def test_quality_model_trains_on_valid_labels_only(spark):
    # Every fourth text is deliberately corrupted.
    rows = [
        (n, generate_text(n, 40).replace(" ", " " if n % 4 else " ### "))
        for n in range(140)
    ] + make_edge_case_rows()
    labels = [(n, int(n % 4 > 0)) for n in range(100)] + [
        (0, 0),
        (100, None),
        (101, 7),
        (None, 1),
        (777, 0),
    ]
    docs_df = documents(spark, rows)
    results = collect_and_check_passthrough(
        score_quality(
            docs_df,
            train_quality_model(
                docs_df, table(spark, labels, LABEL_COLUMNS), max_rows=80
            ),
        )
    )
    assert [row.score > 0.5 for row in results[100:140]] == [
        n % 4 > 0 for n in range(100, 140)
    ]
    assert len(results) == len(rows) and all(0 <= row.score <= 1 for row in results)
    assert (
        collect_by_document(results, "score")[9000, None]
        == collect_by_document(results, "score")[9001, ""]
    )


def test_quality_score_is_neutral_without_labels(spark):
    model = train_quality_model(documents(spark, []), table(spark, [], LABEL_COLUMNS))
    assert score_quality(documents(spark, []), model).collect() == []
    assert score_quality(documents(spark, [(1, "words")]), model).first().score == 0.5


def test_quality_accuracy_on_held_out_set(spark, large_dir):
    scored_df = reports.quality_scores(spark, large_dir).join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    assert (
        np.mean(
            [
                row.predicted == row.quality
                for row in scored_df.filter("held_out").collect()
            ]
        )
        >= 0.99
    )


@pytest.mark.parametrize("report", [reports.languages, reports.quality_scores])
def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path, report):
    for table_name, label_col, wrong_label in (
        ("documents", "lang", lit("xx")),
        ("labels", "quality", 1 - col("quality")),
    ):
        df = read_corpus_table(spark, small_dir, table_name)
        mislabeled_df = df.withColumn(
            label_col, when(is_held_out(), wrong_label).otherwise(col(label_col))
        )
        mislabeled_df.repartition(3).write.parquet(table_path(tmp_path, table_name))
    assert_same_rows(report(spark, str(tmp_path)), report(spark, small_dir))
