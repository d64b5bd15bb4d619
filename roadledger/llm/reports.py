"""Reports that run each corpus operator with its default settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    inline,
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    sha2,
    size,
)

from roadledger.llm.additive_models import AdditiveModel
from roadledger.llm.decontamination import find_passages, flag_contamination
from roadledger.llm.documents import KEY, MISSING_ID, is_held_out
from roadledger.llm.expressions import collect_merged_spans, total_span_length
from roadledger.llm.html_extraction import extract_main_text, train_block_labeller
from roadledger.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from roadledger.llm.line_dedup import remove_repeated_lines
from roadledger.llm.lm_scoring import cross_entropy_difference
from roadledger.llm.mixing import with_mix_usage, plan_mix, assign_cyclic_weights
from roadledger.llm.model_files import Arrays, train_or_load_arrays
from roadledger.llm.quality_classifier import score_quality, train_quality_model
from roadledger.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from roadledger.llm.simhash import near_duplicate_groups
from roadledger.llm.substring_dedup import remove_repeated_substrings
from roadledger.llm.tables import read_corpus_table
from roadledger.operators.joins import broadcast_if_small

SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.3


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *columns
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base check and its language and source thresholds."""
    evaluated = apply_quality_rules(_read_documents(spark, data_dir, "lang", "source"))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", failed_rules
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate cluster."""
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between texts labelled high quality and the full corpus."""
    positive_labels = read_corpus_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~is_held_out()
    )
    targets = positive_labels.select("doc_id", lit(True).alias("is_target")).distinct()
    docs = (
        _read_documents(spark, data_dir)
        .join(broadcast_if_small(targets), "doc_id", "left")
        .fillna(False, ["is_target"])
    )
    return cross_entropy_difference(docs).drop("text")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item ids."""
    flagged = flag_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return flagged.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def benchmark_matches(
    spark: SparkSession, data_dir: str, index: str, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the word spans where documents in a stored index match each benchmark item.

    A match contains `window` words of an item in order, with at most `slop` other words between them. Spans
    are maximal and half-open, with zero-based word offsets into the document.
    """
    matches = find_passages(
        spark.read.parquet(index),
        read_corpus_table(spark, data_dir, "benchmark"),
        window,
        slop,
    )
    merged = matches.groupBy(*KEY, "item_id").agg(collect_merged_spans().alias("spans"))
    return merged.select(
        nullif("id", lit(MISSING_ID)).alias("doc_id"), "item_id", inline("spans")
    )


def page_texts(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    score_only: bool = False,
) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    labeller = train_or_load_arrays(
        spark,
        "block_labeller",
        lambda: train_block_labeller(pages),
        model_dir,
        score_only,
    )
    extracted = extract_main_text(pages, labeller)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def languages(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    score_only: bool = False,
) -> DataFrame:
    """Predict each document's language. Training excludes the 20% held-out split."""
    docs = _read_documents(spark, data_dir, "lang")

    def train() -> Arrays:
        return train_language_model(docs.filter(~is_held_out())).to_arrays()

    model = LanguageModel.from_arrays(
        train_or_load_arrays(spark, "languages", train, model_dir, score_only)
    )
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = _read_documents(spark, data_dir, "source")
    usage = with_mix_usage(
        docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    score_only: bool = False,
) -> DataFrame:
    """Predict each document's probability of being labelled high quality. Training excludes the 20% held-out split."""
    docs = _read_documents(spark, data_dir)

    def train() -> Arrays:
        return train_quality_model(
            docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
        ).to_arrays()

    model = AdditiveModel.from_arrays(
        train_or_load_arrays(spark, "quality", train, model_dir, score_only)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with repeated runs of lines removed, plus its original and removed line counts."""
    return remove_repeated_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 100-byte substrings that also occur earlier, and hash the remaining bytes."""
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
