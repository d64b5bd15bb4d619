"""Keyed changelog tables that are updated by appending changed rows."""

import json
import time
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct
from pyspark.sql.types import StructType

from roadledger.operators.joins import lookup_join
from roadledger.operators.ranking import deduplicate_by_key
from roadledger.schemas import BOOLEAN, LONG, schema
from roadledger.sources import files
from roadledger.sources.partitioned import PartitionedTable
from roadledger.sources.targets import Target, append_table

# Opening a file costs about as much as reading this many bytes.
FILE_COST_BYTES = 2**20
SPARE_FILES = 16


def current_rows(spark: SparkSession, table: str) -> DataFrame:
    """Read the current rows of a changelog table maintained by a stream or refresh job."""
    if not (layout_json := files.read_marker(spark, files.join(table, "_LAYOUT"))):
        raise ValueError(f"{table} is not a table of appended changes.")
    keys, newest_by, columns = json.loads(layout_json)
    return ChangeLog(
        PartitionedTable(spark, table, StructType.fromJson(columns), keys[0]),
        keys,
        newest_by,
    ).read()


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read Parquet table: each key's highest `version` is current, and `is_removed` marks tombstones.

    A writer that derives each version from earlier ones can be safely retried after a failure at any point:
    it appends the same rows again. The partition column is part of the key. If other columns identify the
    latest row, the writer does not need to read the table at all.
    """

    table: PartitionedTable
    keys: list[str]
    newest_by: Sequence[str]

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        columns: StructType,
        partition: str,
        *keys: str,
        newest_by: Sequence[str] = ("version",),
    ) -> "ChangeLog":
        """Open or create the table at `path` for writing. Only a single writer is supported."""
        table = PartitionedTable.open(
            spark, path, schema(columns, version=LONG, is_removed=BOOLEAN), partition
        )
        changelog = cls(table, [partition, *keys], newest_by)
        layout_path = files.join(path, "_LAYOUT")
        if not files.read_marker(spark, layout_path):
            files.write_marker(
                spark,
                layout_path,
                json.dumps([changelog.keys, newest_by, table.schema.jsonValue()]),
            )
        return changelog

    def read(
        self,
        partitions: Collection[str] | None = None,
        before: int | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest row per key from the given partitions (default: all), excluding deleted keys.

        `before` is an exclusive upper bound on the version. `among` holds key column values to filter by.
        """
        df = self.table.read(partitions)
        if before is not None:
            df = df.filter(col("version") < before)
        if among is not None:
            df = lookup_join(df, among, among.columns, "left_semi", nulls_match=True)
        return self._in_force(df).drop("version", "is_removed")

    def add(self, df: DataFrame, version: int) -> None:
        """Upsert rows at the given version."""
        self._append(df.withColumn("is_removed", lit(False)), version)

    def revise(self, old_df: DataFrame, new_df: DataFrame, version: int) -> None:
        """Replace the stored rows in `old_df` with `new_df`, writing only inserted, updated and deleted keys."""
        values = struct(
            lit(True).alias("_exists"),
            *(name for name in new_df.columns if name not in self.keys),
        )
        old = old_df.select(*self.keys, values.alias("was"))
        new = new_df.select(*self.keys, values.alias("now"))
        grouped = old.unionByName(new, allowMissingColumns=True).groupBy(*self.keys)
        changed_df = grouped.agg(
            F.max("was").alias("was"), F.max("now").alias("now")
        ).filter("NOT was <=> now")
        self._append(
            changed_df.select(*self.keys, "now.*", isnull("now").alias("is_removed")),
            version,
        )

    def compact(self, partitions: Collection[str], before: int) -> None:
        """Compact the given partitions whose read cost has doubled, keeping their state prior to version `before`.

        This eventually removes superseded rows while keeping rewrite cost proportional to the data appended.
        """
        spark = self.table.spark

        def estimate_read_cost(partition: str) -> int:
            total_bytes, file_count = files.get_folder_size(
                spark, self.table.folder(partition)
            )
            return total_bytes + file_count * FILE_COST_BYTES

        def get_marker_path(partition: str) -> str:
            return files.join(self.table.folder(partition), "_COMPACTED_COST")

        def needs_compaction(partition: str) -> bool:
            last_cost = int(files.read_marker(spark, get_marker_path(partition)) or 0)
            return (
                estimate_read_cost(partition)
                > 2 * last_cost + SPARE_FILES * FILE_COST_BYTES
            )

        if to_compact := list(
            filter(needs_compaction, self.table.partitions(partitions))
        ):
            self.table.replace(
                to_compact,
                self._in_force(
                    self.table.read(to_compact).filter(col("version") < before)
                ),
            )
            for partition in to_compact:
                files.write_marker(
                    spark,
                    get_marker_path(partition),
                    str(estimate_read_cost(partition)),
                )

    def expire(self, idle_seconds: float, spare: Collection[str] = ()) -> None:
        """Truncate partitions with no writes in the last `idle_seconds`, except those listed in `spare`."""
        spark = self.table.spark
        cutoff = time.time() - idle_seconds
        folders = {
            name: self.table.folder(name)
            for name in self.table.partitions()
            if name not in spare
        }
        idle = [
            name
            for name, folder in folders.items()
            if files.get_modification_time(spark, folder) < cutoff
        ]
        if to_expire := [
            name
            for name in idle
            if not files.exists(spark, files.join(folders[name], "_EXPIRED"))
        ]:
            self.table.replace(to_expire, self.table.read([]))
            for name in to_expire:
                files.write_marker(spark, files.join(folders[name], "_EXPIRED"))

    def _in_force(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            df, self.keys, list(map(desc, self.newest_by))
        ).filter("NOT is_removed")

    def _append(self, df: DataFrame, version: int) -> None:
        versioned_df = df.withColumn("version", lit(version).cast("long")).select(
            *self.table.schema.names
        )
        append_table(versioned_df, Target(self.table.path), [self.table.column])
