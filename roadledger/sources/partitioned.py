"""In-place upserts and partition overwrites for partitioned Parquet tables."""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from roadledger.operators.joins import lookup_join
from roadledger.sources import files
from roadledger.sources.tables import empty_table
from roadledger.sources.targets import Target, rebalance_for_write, overwrite_table

# Spark's placeholder for a null partition value in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table, partitioned by a date or integer column, that supports one writer at a time.

    New data is staged before any partition is overwritten, and a marker file tracks it until it is fully
    published. `open` completes an interrupted rewrite, so no rows are lost.
    Partitions are identified by the string values in their folder names.
    """

    spark: SparkSession
    path: str
    schema: StructType
    column: str

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, schema: StructType, partition_column: str
    ) -> "PartitionedTable":
        """Open the table, completing any interrupted rewrite."""
        table = cls(spark, path, schema, partition_column)
        if pending := files.read_marker(spark, table._marker):
            table._publish(**json.loads(pending))
        return table

    @property
    def _marker(self) -> str:
        return files.join(self.path, "_PENDING_REWRITE")

    def folder(self, partition: str) -> str:
        """Return the path of a partition's folder."""
        return files.join(self.path, f"{self.column}={partition}")

    def partitions(self, candidates: Collection[str] | None = None) -> list[str]:
        """List existing partitions. With `candidates`, check only those, at a cost independent of table size."""
        if candidates is None:
            return files.list_partition_values(self.spark, self.path, self.column)
        folders = {f"{self.column}={name}": name for name in sorted(candidates)}
        return [
            folders[folder]
            for folder in files.filter_existing_names(self.spark, self.path, folders)
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values in `df`."""
        partition_value = coalesce(col(self.column).cast("string"), lit(NULL_PARTITION))
        return sorted(row[0] for row in df.select(partition_value).distinct().collect())

    def fragmented(
        self, threshold_bytes: int, candidates: Collection[str] | None = None
    ) -> list[str]:
        """Return the partitions with more than one file smaller than `threshold_bytes`."""
        folders = [self.folder(name) for name in self.partitions(candidates)]
        if not folders:
            return []
        files_df = (
            self.spark.read.format("binaryFile")
            .option("basePath", self.path)
            .load(folders)
        )
        small_files_df = files_df.filter(col("length") < threshold_bytes)
        return self.partitions_of(
            small_files_df.groupBy(self.column).count().filter("count > 1")
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        existing_partitions = self.partitions(partitions)
        if not existing_partitions:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, existing_partitions)).select(
            *self.schema.names
        )

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> list[str]:
        """Upsert rows by key and return the affected partitions.

        The key must determine the partition. `updates` is read several times, so cache it.
        """
        partitions = self.partitions_of(updates)
        unchanged_df = lookup_join(
            self.read(partitions),
            updates.select(*keys),
            keys,
            "left_anti",
            nulls_match=True,
        )
        self.replace(partitions, unchanged_df.unionByName(updates))
        return partitions

    def replace(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite the given partitions with `df`, which may be derived from this table."""
        if not partitions:
            return
        df = rebalance_for_write(df.select(*self.schema.names), self.column)
        if not self.partitions(partitions):
            self._overwrite(df)
            return
        staging = f"_staging-{uuid.uuid4().hex}"
        df.write.partitionBy(self.column).parquet(files.join(self.path, staging))
        pending = {"staging": staging, "partitions": sorted(partitions)}
        files.write_marker(self.spark, self._marker, json.dumps(pending))
        self._publish(**pending)
        fs, staging_path = files.get_filesystem_and_path(
            self.spark, files.join(self.path, staging)
        )
        fs.delete(staging_path, True)

    def _overwrite(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.column).parquet(self.path)

    def _publish(self, staging: str, partitions: list[str]) -> None:
        staging_table = PartitionedTable(
            self.spark, files.join(self.path, staging), self.schema, self.column
        )
        self._overwrite(staging_table.read())
        for stale_partition in self.partitions(
            set(partitions).difference(staging_table.partitions())
        ):
            empty_df = empty_table(self.spark, self.schema).drop(self.column)
            empty_df.write.mode("overwrite").parquet(self.folder(stale_partition))
        files.write_marker(self.spark, self._marker)


def finish_interrupted_rewrite(df: DataFrame, target: Target) -> None:
    """Complete any interrupted rewrite of `event_date` partitions, so it cannot later undo a direct write of `df`."""
    if target.format == "parquet":
        PartitionedTable.open(df.sparkSession, target.path, df.schema, "event_date")


def replace_event_days(
    df: DataFrame, target: Target, days: Sequence[date] | None
) -> DataFrame:
    """Overwrite the given `event_date` partitions, or the whole table if no days are given.

    Listed days with no rows in `df` are truncated. Returns the written rows, read back from storage.
    """
    if not days:
        return overwrite_table(df, target, ["event_date"])
    if target.format != "parquet":
        raise ValueError(
            f"Single days can be replaced in a Parquet folder, but not in {target.format}."
        )
    table = PartitionedTable.open(df.sparkSession, target.path, df.schema, "event_date")
    partitions = set(map(str, days))
    table.replace(partitions, df.filter(col("event_date").isin(list(days))))
    return table.read(partitions)
