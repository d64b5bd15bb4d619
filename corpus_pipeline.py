"""Pipeline that builds a training mix from raw documents.

Each stage in `STAGES` takes the session, the previous stage's output, and the data directory. All but the
last return the `documents` columns. See the operators' docstrings for edge-case handling.

CLI usage: `python corpus_pipeline.py run build-mix --data-dir IN --output OUT --work-dir WORK`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadledger.llm.decontamination import flag_contamination
from roadledger.llm.documents import is_held_out, with_length
from roadledger.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from roadledger.llm.line_dedup import remove_repeated_lines
from roadledger.llm.mixing import build_mixed_corpus, plan_mix, assign_cyclic_weights
from roadledger.llm.reports import SOURCE_WEIGHTS
from roadledger.llm.simhash import drop_near_duplicates
from roadledger.llm.stages import finished_stages, run_stages
from roadledger.llm.tables import COLUMNS, read_corpus_table
from roadledger.sources.scratch import create_scratch_folder

DOCUMENT_COLUMNS = COLUMNS["documents"]
# A document split evenly between two known languages still scores above this threshold.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a low language score, and set `lang` to the predicted language.

    The model is trained on the documents' own labels, so a fully unlabeled input yields no rows.
    """
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    is_identified = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return (
        predictions.filter(is_identified)
        .withColumn("lang", col("lang_pred"))
        .select(*DOCUMENT_COLUMNS)
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left empty."""
    return with_length(
        remove_repeated_lines(docs).filter("n_removed_lines < n_lines")
    ).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item."""
    flagged = flag_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return flagged.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into blocks of equal word count, with one row per document chunk and its `shard` and `slot`."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return with_length(
        build_mixed_corpus(
            docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
        )
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet to shared storage.

    If `work_dir` is set, the outputs persist after the application exits and a rerun skips completed stages.
    """
    return run_stages(
        spark, STAGES, sf_dir, work_dir or create_scratch_folder(spark, "stages")
    )


def build_mix(
    spark: SparkSession, data_dir: str, output: str, work_dir: str | None = None
) -> None:
    """Write the training mix as one file per shard, sorted in block order."""
    mix = run(spark, data_dir, work_dir).repartition("shard")
    mix.sortWithinPartitions("shard", "slot", "doc_id", "first_word").write.parquet(
        output, "overwrite", "shard"
    )


def progress(spark: SparkSession, work_dir: str) -> DataFrame:
    """Return the latest run's completed stages with their input and output row counts."""
    return finished_stages(spark, STAGES, work_dir)


if __name__ == "__main__":
    # Import lazily: the CLI loads every fleet job, which callers of `run` don't need.
    from roadledger.cli import build_parser, main

    main(parser=build_parser(jobs=[build_mix], reports=[progress]))
