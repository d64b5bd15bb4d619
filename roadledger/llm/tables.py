"""Corpus tables, stored in a single directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.sources.tables import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, selecting the columns listed in `COLUMNS`."""
    return spark.read.parquet(table_path(data_dir, table_name)).select(
        *COLUMNS[table_name]
    )
