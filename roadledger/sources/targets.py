"""Output targets: file-based directories and connector-backed tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import StructType

from roadledger.sources import files
from roadledger.sources.scratch import create_scratch_folder
from roadledger.sources.tables import empty_table

FILE_FORMATS = frozenset({"avro", "csv", "json", "orc", "parquet"})
PREVIEW_ROWS = 50

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Target:
    """A Spark data source and its options.

    `Target("s3a://lake/history")` is a Parquet directory. A warehouse table or a topic has no path:
    `Target(format="bigquery", options={"table": ..., "temporaryGcsBucket": ...})`.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.is_folder and not self.path:
            raise ValueError(f"A {self.format} target needs a path.")

    def __str__(self) -> str:
        """Return a name for logging. Options are omitted because they may contain credentials."""
        return self.path or self.options.get("table", self.format)

    @property
    def is_folder(self) -> bool:
        """Whether the target uses a file-based format."""
        return self.format in FILE_FORMATS

    def writer(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrameWriter:
        """Build a writer. Only file-based targets are partitioned, as connectors manage their own layout."""
        if partition_by and self.is_folder:
            writer = rebalance_for_write(df, *partition_by).write.partitionBy(
                *partition_by
            )
        else:
            writer = df.write
        return writer.format(self.format).options(**self.options)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the columns in `schema`. Return an empty DataFrame if the directory does not exist."""
        reader = spark.read.format(self.format).options(**self.options)
        if not self.is_folder:
            return reader.load(self.path).select(*schema.names)
        if not files.exists(spark, self.path):
            return empty_table(spark, schema)
        return reader.schema(schema).load(self.path).select(*schema.names)


def resolve_target(spark: SparkSession, target: Target | None) -> Target:
    """Return `target`, defaulting to a scratch directory that lasts for the lifetime of the application."""
    return target or Target(files.join(create_scratch_folder(spark, "output"), "table"))


def rebalance_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance for a partitioned write, so small partitions get one file and large ones are split across tasks."""
    return df.hint("rebalance", *partition_by)


def overwrite_table(
    df: DataFrame, target: Target, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table and read it back."""
    writer = target.writer(df, partition_by).mode("overwrite")
    if target.is_folder:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.save(target.path)
    log.info("replaced=%s", target)
    return target.read(df.sparkSession, df.schema)


def overwrite_partitions(
    df: DataFrame, target: Target, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in `df`, using dynamic partition overwrite."""
    if not target.is_folder:
        raise ValueError(
            f"Single partitions can be replaced in a folder, but not in {target.format}."
        )
    writer = target.writer(df, partition_by).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").save(target.path)


def append_table(
    df: DataFrame, target: Target, partition_by: Sequence[str] = ()
) -> None:
    """Append rows to a table."""
    target.writer(df, partition_by).mode("append").save(target.path)


def count_rows(df: DataFrame, **conditions: Column) -> DataFrame:
    """Return one row with the total `row_count` and a count per named condition, even for empty input."""
    conditional_counts = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return df.agg(count("*").alias("row_count"), *conditional_counts)


def preview(
    df: DataFrame, n: int = PREVIEW_ROWS, order: Sequence[Column | str] = ()
) -> None:
    """Print up to `n` untruncated rows, sorted by `order` if given."""
    (df.orderBy(*order) if order else df).show(n, truncate=False)
