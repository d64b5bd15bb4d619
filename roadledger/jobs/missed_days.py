"""Backfill landing files for days that no daily run has covered."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from roadledger.periods import CATCH_UP_DAY
from roadledger.plans.fleet.maintenance import maintenance_calendar
from roadledger.plans.fleet.registry import forward_fill_snapshots
from roadledger.sources import landing
from roadledger.sources.landing import FUEL, MAINTENANCE, REGISTRY
from roadledger.sources.scratch import create_scratch_folder
from roadledger.sources.tables import collect_distinct_dates, read_table, read_tables
from roadledger.sources.zone_files import write_zones


def land_missed_days(
    spark: SparkSession,
    data_dir: str,
    root: str,
    run_date: date | None = None,
    with_zones: bool = False,
) -> DataFrame:
    """Backfill the days through `run_date` (default: today) that have no registry snapshot and no trip sheets.

    Each day gets the latest prior snapshot, a header-only fuel file and, on 1 January, the year's maintenance
    calendar. Existing partitions and the vehicle state are left unchanged, so a rerun writes only what is
    still missing. Returns the registry rows for all missed days, read back from the landing files.
    """
    registry, models, sheets = read_tables(
        spark, data_dir, "vehicle_registry", "vehicle_models", "trip_sheets"
    )
    run_date, snapshot_days = run_date or datetime.now(
        UTC
    ).date(), collect_distinct_dates(registry, "dt")
    first_day = min(snapshot_days, default=date.max)
    all_days = {
        first_day + timedelta(offset)
        for offset in range((run_date - first_day).days + 1)
    }
    missed_days = sorted(
        all_days.difference(snapshot_days, collect_distinct_dates(sheets, "run_date"))
    )

    def get_pending_days(asset: str, days: list[date]) -> list[date]:
        return [day for day in days if not landing.has_landed(spark, root, asset, day)]

    if pending := get_pending_days(REGISTRY, missed_days):
        source_days = {
            day: max(snapshot for snapshot in snapshot_days if snapshot < day)
            for day in pending
        }
        landing.land_days(
            forward_fill_snapshots(registry, models, source_days),
            root,
            REGISTRY,
            pending,
            pending,
        )
    for day in get_pending_days(FUEL, missed_days):
        landing.land_header(spark, root, FUEL, day)
    for day in get_pending_days(
        MAINTENANCE, [day for day in missed_days if (day.month, day.day) == (1, 1)]
    ):
        schedules = read_table(spark, data_dir, "maintenance_schedules")
        landing.land_partition(
            maintenance_calendar(schedules, day.year), root, MAINTENANCE, day
        )
    if with_zones:
        write_zones(
            read_table(spark, data_dir, "restricted_zones"),
            landing.zone_file_path(root),
        )
    return landing.read_days(spark, root, REGISTRY, missed_days).select(
        "dt", *landing.FILE_SCHEMAS[REGISTRY].names
    )


def preview_missed_days(
    spark: SparkSession, data_dir: str, run_date: date = CATCH_UP_DAY
) -> DataFrame:
    """Dry-run `land_missed_days` in a scratch folder, including the zone file, and return the landed snapshots."""
    return land_missed_days(
        spark,
        data_dir,
        create_scratch_folder(spark, "landing"),
        run_date,
        with_zones=True,
    )
