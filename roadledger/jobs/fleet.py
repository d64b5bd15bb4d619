"""Jobs for the vehicle registry, the service calendar and the daily summary."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadledger.functions.times import on_days
from roadledger.plans.fleet.maintenance import maintenance_calendar
from roadledger.plans.fleet.registry import registry_history
from roadledger.plans.fleet.summary import vehicle_daily_summary
from roadledger.plans.tracks.points import MAX_GAP_SECONDS
from roadledger.schemas import (
    DATE,
    MAINTENANCE_FILE_SCHEMA,
    LEGACY_MAINTENANCE_HEADER,
    REGISTRY_FILE_SCHEMA,
    schema,
)
from roadledger.sources import files, landing
from roadledger.sources.csv_files import read_csv
from roadledger.sources.partitioned import (
    finish_interrupted_rewrite,
    replace_event_days,
)
from roadledger.sources.tables import local_table, read_table, read_tables
from roadledger.sources.targets import (
    Target,
    resolve_target,
    overwrite_partitions,
    overwrite_table,
)

SUMMARY_INPUTS = (
    "gps_pings",
    "restricted_zones",
    "vehicle_assignments",
    "fuel_transactions",
    "maintenance_schedules",
)


def registry_as_of(spark: SparkSession, root: str, days: list[date]) -> DataFrame:
    """Return the latest landed registry snapshot as of each date. Dates before the first snapshot yield no rows."""
    landed_dates = landing.list_landed_days(spark, root, landing.REGISTRY)
    snapshot_dates = {
        day: max((dt for dt in landed_dates if dt <= day), default=None) for day in days
    }
    snapshots = landing.read_days(
        spark, root, landing.REGISTRY, set(snapshot_dates.values()) - {None}
    )
    as_of_lookup = local_table(
        spark, snapshot_dates.items(), schema(as_of=DATE, dt=DATE)
    )
    return snapshots.join(as_of_lookup, "dt").select(
        "as_of", "dt", *REGISTRY_FILE_SCHEMA.names
    )


def build_vehicle_dimension(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 vehicle dimension from all registry snapshots."""
    dimension = registry_history(read_table(spark, data_dir, "vehicle_registry"))
    return overwrite_table(dimension, resolve_target(spark, target))


def publish_calendar(
    spark: SparkSession, csv_path: str, year: int, target: Target
) -> DataFrame:
    """Rebuild one year's service calendar from schedule files with the current or legacy header.

    Folder targets are partitioned as `year=<year>`; any other target is overwritten with just that year.
    """
    schedules = read_csv(
        spark,
        csv_path,
        MAINTENANCE_FILE_SCHEMA,
        older_header=LEGACY_MAINTENANCE_HEADER,
        multiline=True,
    )
    if target.is_folder:
        target = replace(target, path=files.join(target.path, f"year={year}"))
    return overwrite_table(maintenance_calendar(schedules, year), target)


def build_daily_summary(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    days: list[date] | None = None,
) -> DataFrame:
    """Write the per-vehicle daily summary and return the table.

    Overwrites the partitions for `days`, or by default for every date the pings cover.
    """
    target = resolve_target(spark, target)
    pings, zones, assignments, fuel, schedules = read_tables(
        spark, data_dir, *SUMMARY_INPUTS
    )
    # Include a lookback window, since a day's first track step may start shortly before midnight.
    pings = pings.filter(on_days("event_ts", days, lead_in_seconds=MAX_GAP_SECONDS))
    summary = vehicle_daily_summary(
        pings, zones, assignments, fuel.filter(on_days("fill_time", days)), schedules
    )
    if days:
        replace_event_days(summary, target, days)
    else:
        finish_interrupted_rewrite(summary, target)
        overwrite_partitions(summary, target, ["event_date"])
    return target.read(spark, summary.schema)
