"""Daily job that updates the vehicle state and writes the day's files to the landing area.

Multiple pending dates are processed in a single pass over the trip sheets. Each date still gets its own
partitions and state snapshot, exactly as if the dates had been run sequentially.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, year

from roadledger.concurrency import run_concurrently
from roadledger.plans.assignments.feed import history_from_feed
from roadledger.plans.fleet.maintenance import services
from roadledger.plans.fleet.reports import enrich_registry
from roadledger.plans.fleet.state import (
    assignment_changes,
    current_state,
    running_odometer,
    build_daily_states,
    swap_changes,
)
from roadledger.schemas import BOOLEAN, DATE, LONG, STRING, TABLE_SCHEMAS, schema
from roadledger.sources import files, landing
from roadledger.sources.landing import ASSIGNMENTS, FUEL, MAINTENANCE, REGISTRY
from roadledger.sources.scratch import materialize, create_scratch_folder
from roadledger.sources.snapshots import SnapshotStore
from roadledger.sources.tables import collect_distinct_dates, local_table, read_table
from roadledger.sources.zone_files import write_zones

MANIFEST_SCHEMA = schema(dt=DATE, asset=STRING, row_count=LONG, landed=BOOLEAN)

log = logging.getLogger(__name__)


def get_state_snapshots(spark: SparkSession, root: str) -> SnapshotStore:
    """Return the store of per-run vehicle state snapshots, located alongside the landed files."""
    return SnapshotStore(
        spark, files.join(root, "state"), TABLE_SCHEMAS["vehicle_state"]
    )


@dataclass(frozen=True)
class _Backlog:
    """Completed dates (`done`) and pending dates (`days`), with the latter's starting `state` and trip `sheets`."""

    done: list[date]
    days: list[date]
    state: DataFrame
    sheets: DataFrame

    @classmethod
    def find(
        cls,
        snapshots: SnapshotStore,
        data_dir: str,
        run_date: date | None = None,
        landed_in: str | None = None,
    ) -> "_Backlog":
        """Return the backlog up to and including `run_date`. The initial run starts from `vehicle_state`.

        A date is complete once its snapshot is saved and, if `landed_in` is set, its manifest exists there.
        """
        sheets = read_table(snapshots.spark, data_dir, "trip_sheets")
        dates = collect_distinct_dates(sheets, "run_date")
        if run_date:
            dates = [day for day in dates if day < run_date] + [run_date]
        unlanded_dates = (
            day
            for day in dates
            if landed_in and not landing.read_manifest(snapshots.spark, landed_in, day)
        )
        snapshot_date = snapshots.latest_day(
            before=next(unlanded_dates, run_date or date.max)
        )
        pending_dates = [
            day for day in dates if snapshot_date is None or day > snapshot_date
        ]
        state = (
            snapshots.read(snapshot_date)
            if snapshot_date
            else read_table(snapshots.spark, data_dir, "vehicle_state")
        )
        return cls(
            dates[: len(dates) - len(pending_dates)],
            pending_dates,
            state,
            sheets.filter(col("run_date").isin(pending_dates)),
        )

    def save_states(
        self, snapshots: SnapshotStore, changes: DataFrame | None = None
    ) -> None:
        """Save an end-of-day state snapshot for each pending date."""
        if self.days:
            snapshots.save_each(
                self.days,
                build_daily_states(self.state, self.sheets, self.days, changes),
            )


def daily_landing(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date | None = None,
    force_maintenance: bool = False,
    with_zones: bool = False,
    dry_run: bool = False,
    today: bool = False,
) -> DataFrame:
    """Land the files for a given date, today (UTC) or all trip sheet dates, and return the manifest.

    Registry and fuel are written on every run, assignments when a driver changed, and the zone file on request.
    The maintenance calendar is written on 1 January and, if forced, on the last date processed. Earlier pending
    dates are backfilled. Each run starts from the previous snapshot and saves its own last, so state updates
    are idempotent across reruns and restarts. A dry run returns the same manifest without writing any output.
    """
    root = root or create_scratch_folder(spark, "landing")
    run_date = run_date or (datetime.now(UTC).date() if today else None)
    snapshots = get_state_snapshots(spark, root)
    backlog = _Backlog.find(snapshots, data_dir, run_date, landed_in=root)
    changes = materialize(assignment_changes(backlog.state, backlog.sheets))
    manifests = _land_assets(
        data_dir, root, backlog, changes, force_maintenance, dry_run
    )
    if not dry_run:
        if with_zones:
            write_zones(
                read_table(spark, data_dir, "restricted_zones"),
                landing.zone_file_path(root),
            )
        for day, manifest in manifests.items():
            landing.write_manifest(spark, root, day, manifest)
        backlog.save_states(snapshots, changes)
    for day, manifest in manifests.items():
        log.info("run_date=%s dry_run=%s rows=%s", day, dry_run, manifest)

    if not run_date:
        manifests |= {
            day: landing.read_manifest(spark, root, day) for day in backlog.done
        }
    manifest_rows = [
        (day, asset, manifest.get(asset, 0), asset in manifest)
        for day, manifest in sorted(manifests.items())
        for asset in landing.FILE_SCHEMAS
    ]
    return local_table(spark, manifest_rows, MANIFEST_SCHEMA)


def _land_assets(
    data_dir: str,
    root: str,
    backlog: _Backlog,
    changes: DataFrame,
    force_maintenance: bool,
    dry_run: bool,
) -> dict[date, landing.Manifest]:
    """Land the assets for all pending dates and return a manifest per date. A dry run only counts rows."""
    spark, days = changes.sparkSession, backlog.days
    maintenance_dates = [
        day
        for day in days
        if (day.month, day.day) == (1, 1) or (force_maintenance and day == days[-1])
    ]
    due_dates = {
        REGISTRY: days,
        ASSIGNMENTS: [],
        MAINTENANCE: maintenance_dates,
        FUEL: days,
    }
    asset_dfs = _rows_to_land(spark, data_dir, backlog, changes, due_dates)

    def land_asset(asset: str) -> dict[date, int]:
        if dry_run:
            return dict.fromkeys(due_dates[asset], 0) | dict(
                asset_dfs[asset].groupBy("dt").count().collect()
            )
        return landing.land_days(asset_dfs[asset], root, asset, days, due_dates[asset])

    manifests = {day: {} for day in days}
    for asset, counts in zip(
        due_dates, run_concurrently(spark, land_asset, due_dates), strict=True
    ):
        for day, count in counts.items():
            manifests[day][asset] = count
    return manifests


def _rows_to_land(
    spark: SparkSession,
    data_dir: str,
    backlog: _Backlog,
    changes: DataFrame,
    due_dates: dict[str, list[date]],
) -> dict[str, DataFrame]:
    """Return one DataFrame per asset covering all pending dates, with `dt` as the partition column."""

    def explode_due_dates(df: DataFrame, asset: str) -> DataFrame:
        days = lit(due_dates[asset]).cast("array<date>")
        return (df if due_dates[asset] else df.limit(0)).withColumn("dt", explode(days))

    calendar = explode_due_dates(
        services(read_table(spark, data_dir, "maintenance_schedules")), MAINTENANCE
    )
    return {
        REGISTRY: explode_due_dates(enrich_registry(spark, data_dir), REGISTRY),
        ASSIGNMENTS: swap_changes(backlog.state, backlog.sheets, changes),
        MAINTENANCE: calendar.filter(year("service_date") == year("dt")),
        FUEL: running_odometer(backlog.state, backlog.sheets).withColumnRenamed(
            "run_date", "dt"
        ),
    }


def catch_up_state(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill the vehicle state for each run date after the last snapshot, and return the latest state.

    No files are landed. A later `daily_landing` on the same root still lands all of these dates.
    """
    snapshots = get_state_snapshots(
        spark, root or create_scratch_folder(spark, "state")
    )
    backlog = _Backlog.find(snapshots, data_dir)
    backlog.save_states(snapshots)
    return snapshots.read(backlog.days[-1]) if backlog.days else backlog.state


def rebuild_state(spark: SparkSession, root: str, day: date) -> DataFrame:
    """Rebuild and save a past date's vehicle state from the feed and fuel files landed as of that date."""
    feed, fuel = (
        landing.read_landed(spark, root, asset, day) for asset in (ASSIGNMENTS, FUEL)
    )
    return get_state_snapshots(spark, root).save(
        day, current_state(history_from_feed(feed), fuel)
    )
