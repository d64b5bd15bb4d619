"""Assignment reports built from a directory of fleet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadledger.periods import QUARTER_END, QUARTER_START
from roadledger.plans.assignments import feed, history, roster, sharing
from roadledger.sources.tables import read_table


def file_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's driver history from the assignment file, at day granularity."""
    return history.build_dated_history(
        read_table(spark, data_dir, "vehicle_assignments")
    )


def feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's driver history from the assignment feed, at second granularity."""
    return feed.history_from_feed(read_table(spark, data_dir, "assignment_feed"))


def assignment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle-days with conflicting assignments and how each was resolved."""
    return history.assignment_conflicts(
        read_table(spark, data_dir, "vehicle_assignments")
    )


def driver_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous periods in which a vehicle had the same driver."""
    return history.driver_stints(file_history(spark, data_dir))


def feed_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed assignments whose end timestamp does not match the start of the next assignment."""
    return feed.feed_continuity_audit(read_table(spark, data_dir, "assignment_feed"))


def daily_roster(
    spark: SparkSession,
    data_dir: str,
    first_day: date = QUARTER_START,
    last_day: date = QUARTER_END,
) -> DataFrame:
    """Return each vehicle's driver and rate for every day in the date range."""
    return roster.daily_roster(file_history(spark, data_dir), first_day, last_day)


def driver_monthly_pay(
    spark: SparkSession,
    data_dir: str,
    first_day: date = QUARTER_START,
    last_day: date = QUARTER_END,
) -> DataFrame:
    """Return each driver's pay per month."""
    return roster.driver_monthly_pay(daily_roster(spark, data_dir, first_day, last_day))


def region_daily_cost(
    spark: SparkSession,
    data_dir: str,
    first_day: date = QUARTER_START,
    last_day: date = QUARTER_END,
) -> DataFrame:
    """Return staffing and driver cost per region and day."""
    return roster.region_daily_cost(feed_history(spark, data_dir), first_day, last_day)


def history_reconciliation(
    spark: SparkSession,
    data_dir: str,
    first_day: date = QUARTER_START,
    last_day: date = QUARTER_END,
) -> DataFrame:
    """Reconcile the assignment file with the feed, reporting matching and mismatching days per vehicle."""
    file_versions = file_history(spark, data_dir)
    feed_versions = feed_history(spark, data_dir)
    return roster.history_reconciliation(
        file_versions, feed_versions, first_day, last_day
    )


def driver_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a driver was assigned to two vehicles at once."""
    return sharing.driver_double_booking(feed_history(spark, data_dir))


def driver_vehicle_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pools of vehicles connected by shared drivers."""
    return sharing.driver_vehicle_pools(
        read_table(spark, data_dir, "vehicle_assignments")
    )
