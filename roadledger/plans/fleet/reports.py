"""Vehicle, state and landing reports built from a directory of fleet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from roadledger.functions.times import utc_midnight
from roadledger.plans.assignments.reports import daily_roster, feed_history
from roadledger.plans.fleet import maintenance, manifests, registry, state, summary
from roadledger.plans.fuel import mileage, purchases
from roadledger.sources.landing import TABLE_NAMES
from roadledger.sources.scratch import materialize
from roadledger.sources.tables import read_table, read_tables

TABLES_WITH_VEHICLES = (
    "gps_pings",
    "vehicle_assignments",
    "assignment_feed",
    "fuel_transactions",
    "fuel_receipts",
    "maintenance_schedules",
    "vehicle_state",
    "trip_sheets",
)


def enrich_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current vehicles with their fuel type and baseline fuel efficiency."""
    return registry.enrich_registry(
        *read_tables(spark, data_dir, "vehicle_registry", "vehicle_models")
    )


def orphan_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered VINs and suggest likely matches from the registry."""
    sources = {
        name: read_table(spark, data_dir, name).withColumnRenamed("vehicle_id", "vin")
        for name in TABLES_WITH_VEHICLES
    }
    return registry.orphan_vins(
        read_table(spark, data_dir, "vehicle_registry"), sources
    )


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed rows per asset and day, and flag expected files that are missing."""
    assets = {
        asset: read_table(spark, data_dir, table)
        for asset, table in TABLE_NAMES.items()
    }
    return manifests.landing_manifest(assets)


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency in days for assignments, feed rows and fuel transactions."""
    tables = read_tables(
        spark, data_dir, "vehicle_assignments", "assignment_feed", "fuel_transactions"
    )
    return manifests.landing_delays(*tables)


def bootstrap_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved state plus an initial row for each active vehicle without one."""
    return state.bootstrap_state(
        *read_tables(spark, data_dir, "vehicle_state", "trip_sheets")
    )


def swap_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive driver swap feed rows from the pending trip sheets."""
    return state.swap_changes(
        *read_tables(spark, data_dir, "vehicle_state", "trip_sheets")
    )


def running_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive fuel transactions with odometer readings from the pending trip sheets."""
    return state.running_odometer(
        *read_tables(spark, data_dir, "vehicle_state", "trip_sheets")
    )


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's open assignment and latest odometer reading, based on all landed data."""
    return state.current_state(
        feed_history(spark, data_dir), read_table(spark, data_dir, "fuel_transactions")
    )


def state_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose saved state does not match the landed files."""
    saved_state, fuel = read_tables(
        spark, data_dir, "vehicle_state", "fuel_transactions"
    )
    return state.state_drift_audit(saved_state, feed_history(spark, data_dir), fuel)


def maintenance_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last and next service, and the distance driven since the last one."""
    snapshots, schedules = read_tables(
        spark, data_dir, "vehicle_registry", "maintenance_schedules"
    )
    odometers = purchases.daily_odometers(
        *read_tables(spark, data_dir, "fuel_transactions", "fuel_receipts")
    )
    return maintenance.maintenance_due(snapshots, schedules, odometers)


def service_effect(
    spark: SparkSession,
    data_dir: str,
    days: int = maintenance.SERVICE_EFFECT_WINDOW_DAYS,
) -> DataFrame:
    """Measure the effect of each service type on fuel efficiency."""
    schedules, fuel = read_tables(
        spark, data_dir, "maintenance_schedules", "fuel_transactions"
    )
    return maintenance.service_effect(schedules, mileage.fuel_efficiency(fuel), days)


def vehicle_utilisation(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Report the number of assigned days on which each vehicle was driven, and the cost of its idle days.

    The period defaults to the date range of the ping archive. Explicit date bounds limit the archive scan.
    """
    pings = read_table(spark, data_dir, "gps_pings")
    if first_day:
        pings = pings.filter(col("event_ts") >= utc_midnight(lit(first_day)))
    if last_day:
        pings = pings.filter(col("event_ts") < utc_midnight(date_add(lit(last_day), 1)))
    reported_days = summary.get_reported_days(pings)
    if not (first_day and last_day):
        reported_days = materialize(reported_days)
        coverage_start, coverage_end = summary.find_coverage_period(reported_days) or (
            date.max,
            date.min,
        )
        first_day = first_day or coverage_start
        last_day = last_day or coverage_end
    in_period = reported_days.filter(col("roster_date").between(first_day, last_day))
    return summary.vehicle_utilisation(
        daily_roster(spark, data_dir, first_day, last_day), in_period
    )
