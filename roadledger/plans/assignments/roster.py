"""File and feed assignment histories expanded to daily grain for pay, cost and reconciliation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    trunc,
    when,
)

from roadledger.functions.numbers import sum_or_zero
from roadledger.functions.times import DAY, HOUR, date_sequence, midnight_epoch

NOON_OFFSET_SECONDS = 12 * HOUR


def _explode_date_range(
    start: Column, end: Column, first_day: date, last_day: date
) -> Column:
    """Explode the dates from `start` to `end` inclusive, clipped to the period. A null `end` is open-ended."""
    return explode(
        date_sequence(greatest(start, lit(first_day)), least(end, lit(last_day)))
    )


def _epoch_to_date(epoch_seconds: Column) -> Column:
    return date_from_unix_date(floor(epoch_seconds / DAY).cast("int"))


def daily_roster(history: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return each vehicle's effective version on each day of the period, given `build_dated_history` output."""
    dates = _explode_date_range(
        col("start_date"), date_sub("end_date", 1), first_day, last_day
    )
    days_carried = datediff("roster_date", "start_date").alias("days_carried")
    return history.withColumn("roster_date", dates).select(
        "vin", "roster_date", "driver_id", "daily_rate", days_carried
    )


def driver_monthly_pay(roster: DataFrame) -> DataFrame:
    """Calculate monthly pay per driver. A driver assigned to two vehicles on the same day earns both rates."""
    return (
        roster.filter(isnotnull("driver_id"))
        .groupBy("driver_id", trunc("roster_date", "month").alias("month_start"))
        .agg(
            count("*").alias("vehicle_days"),
            # Use a day-of-month bitmask to avoid a second distinct aggregate, which would triple the rows.
            expr("bit_count(bit_or(shiftleft(1L, day(roster_date))))")
            .cast("long")
            .alias("days_assigned"),
            count_distinct("vin").alias("vehicles"),
            sum_or_zero("daily_rate").alias("pay"),
            count_if(isnull("daily_rate")).alias("unpriced_days"),
        )
    )


def region_daily_cost(
    feed_history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Aggregate assigned vehicles, new assignments and driver cost (prorated by the second) per region and day."""
    start = col("start_timestamp")
    end = col("end_timestamp")
    midnight = midnight_epoch("cost_date")
    overlap_seconds = least(end, midnight + DAY) - greatest(start, midnight)
    return (
        feed_history.withColumn(
            "cost_date",
            _explode_date_range(
                _epoch_to_date(start), _epoch_to_date(end - 1), first_day, last_day
            ),
        )
        .groupBy("region", "cost_date")
        .agg(
            count_distinct("vin").alias("vehicles"),
            count_if(start >= midnight).alias("new_assignments"),
            sum_or_zero(col("daily_rate") * overlap_seconds / DAY).alias("driver_cost"),
        )
    )


def history_reconciliation(
    file_history: DataFrame, feed_history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Reconcile the assignment file with the feed as of noon each day, counting days per vehicle and outcome."""
    assignment = struct("driver_id", "daily_rate")
    file_df = daily_roster(file_history, first_day, last_day).select(
        "vin", "roster_date", assignment.alias("file")
    )
    first_noon_date = _epoch_to_date(
        col("start_timestamp") - NOON_OFFSET_SECONDS + DAY - 1
    )
    last_noon_date = _epoch_to_date(col("end_timestamp") - NOON_OFFSET_SECONDS - 1)
    dates = _explode_date_range(first_noon_date, last_noon_date, first_day, last_day)
    feed_df = feed_history.select(
        "vin", dates.alias("roster_date"), assignment.alias("feed")
    )

    file, feed = col("file"), col("feed")
    outcome = (
        when(feed.isNull(), "file_only")
        .when(file.isNull(), "feed_only")
        .when(~file["driver_id"].eqNullSafe(feed["driver_id"]), "driver_diff")
        .when(~file["daily_rate"].eqNullSafe(feed["daily_rate"]), "rate_diff")
        .otherwise("agreed")
    )
    outcomes = ("agreed", "driver_diff", "rate_diff", "file_only", "feed_only")
    return (
        file_df.join(feed_df, ["vin", "roster_date"], "full")
        .withColumn("outcome", outcome)
        .groupBy("vin")
        .agg(
            *(
                count_if(col("outcome") == name).alias(f"{name}_days")
                for name in outcomes
            )
        )
    )
