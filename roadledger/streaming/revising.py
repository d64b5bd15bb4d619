"""Sinks that upsert stored results per micro-batch, making them independent of event arrival order.

A watermark would bound the state by dropping late data, but a lagging topic partition or a single record
timestamped hours ahead makes on-time events look late. State is kept in time-partitioned tables instead. Each
batch reads only the affected keys and partitions and appends the changes. No state is held in memory.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from roadledger.functions.times import DAY, HOUR, from_epoch, time_slot, to_epoch
from roadledger.operators.joins import lookup_join
from roadledger.schemas import TIMESTAMP
from roadledger.sources.changes import ChangeLog
from roadledger.sources.scratch import materialize, materialize_with_metrics

# Kafka's default topic retention period.
RETENTION_DAYS = 7.0
BATCHES_PER_EXPIRY = 500


def with_epoch_hour(df: DataFrame, time_col: str) -> DataFrame:
    """Add the `epoch_hour` partition column, derived from `time_col`."""
    return df.withColumn("epoch_hour", time_slot(time_col, HOUR))


def _lookup_stored_rows(
    change_log: ChangeLog, batch_df: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized batch and the rows that earlier batches stored under its keys.

    One key column is a timestamp. Filtering on it lets the scan skip files from earlier batches in the same hour.
    """
    time_col = next(
        col(key)
        for key in change_log.keys
        if batch_df.schema[key].dataType == TIMESTAMP
    )
    hours = collect_set(col(change_log.table.column).cast("string"))
    batch_df, metrics = materialize_with_metrics(
        batch_df, hours=hours, since=F.min(to_epoch(time_col))
    )
    change_log.compact(metrics["hours"], batch_id)
    stored_df = change_log.read(
        metrics["hours"], batch_id, among=batch_df.select(*change_log.keys)
    )
    return batch_df, stored_df.filter(
        time_col >= from_epoch(lit(metrics["since"]).cast("long"))
    )


def upsert_partial_aggregates(
    change_log: ChangeLog,
    partials_df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Merge a batch's partial aggregates (one row per key) into the stored aggregates."""
    partials_df, stored_df = _lookup_stored_rows(change_log, partials_df, batch_id)
    change_log.add(merge(stored_df.unionByName(partials_df)), batch_id)


def deduplicate_across_batches(
    seen_log: ChangeLog, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the rows not seen in earlier batches and record them in `seen_log`. Input rows must be distinct."""
    batch_df, stored_df = _lookup_stored_rows(seen_log, batch_df, batch_id)
    new_df = materialize(
        lookup_join(batch_df, stored_df, seen_log.keys, "left_anti", nulls_match=True)
    )
    seen_log.add(new_df, batch_id)
    return new_df


@dataclass(frozen=True)
class StateTable:
    """A stream's internal state table, partitioned by hour, and its retention period.

    An hourly partition is written after its on-time events reach the broker. Once it has gone unmodified for
    the topic's retention period, no more events for that hour can be read, so its rows expire.
    """

    log: ChangeLog
    retention_days: float
    lasting: Collection[str] = ()

    def at_batch(self, batch_id: int) -> ChangeLog:
        """Return the change log, removing expired partitions every `BATCHES_PER_EXPIRY` batches."""
        if batch_id % BATCHES_PER_EXPIRY == 0:
            self.log.expire(self.retention_days * DAY + 2 * HOUR, self.lasting)
        return self.log


def compact_and_list_partitions(
    change_log: ChangeLog, min_partition: int, batch_id: int
) -> list[str]:
    """Return the stored partitions numbered `min_partition` or higher, compacting them as needed."""
    partitions = [
        name for name in change_log.table.partitions() if int(name) >= min_partition
    ]
    change_log.compact(partitions, batch_id)
    return partitions
