"""Daily full-table snapshots, stored as `<path>/as_of=<date>/`."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadledger.sources import files
from roadledger.sources.targets import Target, overwrite_partitions


@dataclass(frozen=True)
class SnapshotStore:
    """Daily snapshots of a table.

    Each snapshot is derived from an earlier one without overwriting it, and is valid only once marked
    complete. An interrupted run therefore leaves the previous snapshot readable, and reruns are idempotent.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def _folder(self, day: date | str) -> str:
        return files.join(self.path, f"as_of={day}")

    def _marker(self, day: date | str) -> str:
        return files.join(self._folder(day), "_COMPLETE")

    def latest_day(self, before: date = date.max) -> date | None:
        """Return the date of the latest complete snapshot earlier than `before`, or None."""
        days = map(
            date.fromisoformat,
            reversed(files.list_partition_values(self.spark, self.path, "as_of")),
        )
        return next(
            (
                day
                for day in days
                if day < before and files.exists(self.spark, self._marker(day))
            ),
            None,
        )

    def read(self, day: date) -> DataFrame:
        """Read the snapshot for a day."""
        return self.spark.read.schema(self.schema).parquet(self._folder(day))

    def save(self, day: date, df: DataFrame) -> DataFrame:
        """Create or overwrite the snapshot for a day, and return its stored rows."""
        df.select(*self.schema.names).write.mode("overwrite").parquet(self._folder(day))
        files.write_marker(self.spark, self._marker(day))
        return self.read(day)

    def save_each(self, days: Sequence[date], df: DataFrame) -> None:
        """Write snapshots for several days, partitioned by `as_of`, and mark them complete in date order."""
        if len(days) == 1:
            self.save(days[0], df)
            return
        overwrite_partitions(
            df.select(*self.schema.names, "as_of"), Target(self.path), ["as_of"]
        )
        for day in sorted(days):
            files.write_marker(self.spark, self._marker(day))
