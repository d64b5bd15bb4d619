"""Jobs that write filtered or deduplicated documents, with all their columns, or the document index."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.llm.documents import with_length
from roadledger.llm.line_dedup import remove_repeated_lines
from roadledger.llm.phrase_index import build_index
from roadledger.llm.quality_rules import apply_quality_rules
from roadledger.llm.simhash import drop_near_duplicates
from roadledger.llm.substring_dedup import remove_repeated_passages
from roadledger.llm.tables import COLUMNS, read_corpus_table
from roadledger.sources.targets import Target, overwrite_table


def _write_documents(docs: DataFrame, target: Target) -> DataFrame:
    return overwrite_table(with_length(docs).select(*COLUMNS["documents"]), target)


def filter_by_rules(
    spark: SparkSession, data_dir: str, target: Target, reach: float = 6.0
) -> DataFrame:
    """Write the documents that pass the base quality check and the thresholds for their language and source."""
    return _write_documents(
        apply_quality_rules(
            read_corpus_table(spark, data_dir, "documents"), reach
        ).filter("kept"),
        target,
    )


def drop_near_copies(
    spark: SparkSession, data_dir: str, target: Target, max_distance: int = 3
) -> DataFrame:
    """Write the first document of each group of near-duplicates."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _write_documents(
        drop_near_duplicates(docs, max_distance=max_distance), target
    )


def cut_repeated_lines(
    spark: SparkSession, data_dir: str, target: Target, min_lines: int = 1
) -> DataFrame:
    """Write all documents with duplicate runs of lines removed, keeping the first occurrence."""
    return _write_documents(
        remove_repeated_lines(
            read_corpus_table(spark, data_dir, "documents"), min_lines
        ),
        target,
    )


def cut_repeated_passages(
    spark: SparkSession, data_dir: str, target: Target, min_bytes: int = 100
) -> DataFrame:
    """Write all documents with duplicate passages removed, keeping the first occurrence."""
    return _write_documents(
        remove_repeated_passages(
            read_corpus_table(spark, data_dir, "documents"), min_bytes
        ),
        target,
    )


def index_documents(spark: SparkSession, data_dir: str, target: Target) -> DataFrame:
    """Write the positional index, so that future benchmarks can be checked without rescanning the texts."""
    return overwrite_table(
        build_index(read_corpus_table(spark, data_dir, "documents")), target
    )
