"""Ping archive retention: roll expired pings up into hourly summaries and retain violations as evidence."""

import json
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from roadledger.functions.numbers import sum_or_zero
from roadledger.functions.times import HOUR, slot_start, utc_date
from roadledger.plans.safety.violations import flag_events
from roadledger.plans.tracks.points import has_valid_speed
from roadledger.schemas import (
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
    schema,
)
from roadledger.sources import files
from roadledger.sources.changes import ChangeLog
from roadledger.sources.partitioned import PartitionedTable
from roadledger.sources.scratch import materialize
from roadledger.sources.tables import read_table, read_table_at
from roadledger.sources.targets import Target, append_table, overwrite_table
from roadledger.sources.zone_files import load_zones

HOUR_KEY = ["vin", "hour_ts"]
ARCHIVED_PING_SCHEMA = schema(TABLE_SCHEMAS["gps_pings"], received_date=DATE)
SUMMARY_SCHEMA = schema(
    vin=STRING,
    hour_ts=TIMESTAMP,
    pings=LONG,
    speeds=LONG,
    speed_sum=DOUBLE,
    max_speed=DOUBLE,
    event_date=DATE,
)


def file_pings_by_day(
    spark: SparkSession, data_dir: str, archive: str, days: list[date] | None = None
) -> DataFrame:
    """Append all pings in `data_dir`, or those received on `days`, to an archive partitioned by `received_date`."""
    pings = read_table(spark, data_dir, "gps_pings").withColumn(
        "received_date", utc_date("received_at")
    )
    table = PartitionedTable.open(spark, archive, ARCHIVED_PING_SCHEMA, "received_date")
    append_table(
        pings.filter(col("received_date").isin(days)) if days else pings,
        Target(archive),
        ["received_date"],
    )
    return table.read()


def _with_hour_key(pings: DataFrame) -> DataFrame:
    return pings.withColumns(
        {"vin": col("vehicle_id"), "hour_ts": slot_start("event_ts", HOUR)}
    )


def _merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("pings", "speeds", "speed_sum"))
    merged = summaries.groupBy(*HOUR_KEY, *keys).agg(
        *sums, F.max("max_speed").alias("max_speed")
    )
    return merged.withColumn("event_date", utc_date("hour_ts"))


@dataclass(frozen=True)
class _RetentionStores:
    """The ping archive and its summaries. Each run checkpoints its cutoff, its zones and every completed step."""

    pings: PartitionedTable
    hours: ChangeLog

    def _own(self, name: str) -> str:
        return files.join(self.hours.table.path, "_runs", name)

    def last_run(self) -> int:
        return max(
            map(
                int,
                files.list_partition_values(self.pings.spark, self._own(""), "begun"),
            ),
            default=0,
        )

    def begin(self, run_id: int, cutoff: date, zones: DataFrame) -> None:
        overwrite_table(zones, Target(self._own("zones")))
        files.write_marker(self.pings.spark, self._own(f"begun={run_id}"), str(cutoff))

    def finish(self, run_id: int) -> None:
        """Complete a run's remaining steps. The rollup is idempotent and is checkpointed before pings are deleted."""
        spark = self.pings.spark
        begun_path, rollup_path, done_path = (
            self._own(f"{step}={run_id}") for step in ("begun", "summarised", "done")
        )
        if not (cutoff := files.read_marker(spark, begun_path)) or files.exists(
            spark, done_path
        ):
            return
        zones = read_table_at(spark, self._own("zones"), "restricted_zones")
        if files.read_marker(spark, rollup_path) is None:
            expired = self.pings.read(
                [day for day in self.pings.partitions() if day < cutoff]
            )
            days = self._summarise(
                flag_events(expired, zones).filter("is_violation IS NOT TRUE"), run_id
            )
            files.write_marker(spark, rollup_path, json.dumps(days))
        days = json.loads(files.read_marker(spark, rollup_path))
        self.pings.replace(
            days, flag_events(self.pings.read(days), zones).filter("is_violation")
        )
        files.write_marker(spark, done_path)

    def _summarise(self, expired: DataFrame, run_id: int) -> list[str]:
        """Merge expired pings into the hourly summaries and return the archive partitions they came from."""
        speed = when(has_valid_speed(), col("speed_kmph"))
        metrics = {
            "pings": lit(1),
            "speeds": speed.isNotNull().cast("int"),
            "speed_sum": speed,
            "max_speed": speed,
        }
        updates = materialize(
            _merge_summaries(
                _with_hour_key(expired).withColumns(metrics), "received_date"
            )
        )
        affected_partitions = self.hours.table.partitions_of(updates)
        self.hours.compact(affected_partitions, run_id)
        existing = self.hours.read(
            affected_partitions, run_id, among=updates.select(*HOUR_KEY)
        )
        self.hours.add(
            _merge_summaries(existing.unionByName(updates.drop("received_date"))),
            run_id,
        )
        return self.pings.partitions_of(updates)


def expire_pings(
    spark: SparkSession, archive: str, summaries: str, zones: str, expire_before: date
) -> DataFrame:
    """Replace non-violation pings received before `expire_before` with summaries per vehicle and event hour.

    The archive must have the layout written by `file_pings_by_day`. An interrupted run is resumed first with
    its original cutoff and zones, so no ping is lost or double-counted. Returns the retained and expired
    ping counts per vehicle and hour.
    """
    if any(
        not name.startswith(("received_date=", "_", "."))
        for name in files.list_child_names(spark, archive)
    ):
        raise ValueError(f"{archive} is not partitioned by received_date.")
    pings = PartitionedTable.open(spark, archive, ARCHIVED_PING_SCHEMA, "received_date")
    stores = _RetentionStores(
        pings, ChangeLog.open(spark, summaries, SUMMARY_SCHEMA, "event_date", *HOUR_KEY)
    )
    last_run_id = stores.last_run()
    stores.finish(last_run_id)
    stores.begin(last_run_id + 1, expire_before, load_zones(spark, zones))
    stores.finish(last_run_id + 1)

    retained_pings = _with_hour_key(pings.read()).select(
        *HOUR_KEY, lit(1).alias("kept")
    )
    return (
        retained_pings.unionByName(stores.hours.read(), allowMissingColumns=True)
        .groupBy(*HOUR_KEY)
        .agg(
            count("kept").alias("kept_pings"),
            sum_or_zero("pings").alias("expired_pings"),
            try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("expired_mean_speed"),
            F.max("max_speed").alias("expired_max_speed"),
        )
    )
