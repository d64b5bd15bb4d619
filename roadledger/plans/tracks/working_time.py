"""Driving time and shifts per driver, across all vehicles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
)

from roadledger.functions.times import (
    HOUR,
    MINUTE,
    date_sequence,
    seconds_between,
    slot_start,
    utc_date,
    utc_midnight,
)
from roadledger.operators.intervals import aggregate_activity_spans, sessionize
from roadledger.plans.tracks.points import MAX_GAP_SECONDS, MOVING_KMPH, has_valid_speed

# A gap longer than SHIFT_PAUSE_HOURS ends a shift. Rest between shifts should last at least MIN_REST_HOURS.
SHIFT_PAUSE_HOURS, MIN_REST_HOURS = 4, 11
MIN_SHARED_ID_MINUTES = 5


def _filter_driving_pings(pings: DataFrame) -> DataFrame:
    return pings.filter(
        isnotnull("driver_id") & isnotnull("event_ts") & has_valid_speed(MOVING_KMPH)
    )


def _build_driving_sessions(pings: DataFrame, max_gap_seconds: int) -> DataFrame:
    spans = aggregate_activity_spans(
        _filter_driving_pings(pings), "driver_id", "event_ts", max_gap_seconds
    )
    return sessionize(spans, "driver_id", max_gap_seconds)


def driver_daily_hours(pings: DataFrame) -> DataFrame:
    """Return the total driving time and longest continuous session per driver and day."""
    seconds = seconds_between(
        greatest("start_ts", utc_midnight("work_date")),
        least("end_ts", utc_midnight(date_add("work_date", 1))),
    )
    return (
        _build_driving_sessions(pings, MAX_GAP_SECONDS)
        .withColumn(
            "work_date",
            explode(date_sequence(utc_date("start_ts"), utc_date("end_ts"))),
        )
        .withColumn("seconds", seconds)
        .filter("seconds > 0")
        .groupBy("driver_id", "work_date")
        .agg(
            count("*").alias("stretches"),
            # Round to the microsecond to remove floating-point summation error.
            F.round(F.sum("seconds"), 6).alias("driving_seconds"),
            F.max("seconds").alias("longest_seconds"),
        )
    )


def driver_shifts(
    pings: DataFrame, min_rest_hours: float = MIN_REST_HOURS
) -> DataFrame:
    """Return each driver's shifts with the preceding rest and a short-rest flag, both null for the first shift."""
    previous_shift_end = lag("end_ts").over(
        Window.partitionBy("driver_id").orderBy("start_ts")
    )
    return (
        _build_driving_sessions(pings, SHIFT_PAUSE_HOURS * HOUR)
        .withColumn(
            "rest_hours", seconds_between(previous_shift_end, "start_ts") / HOUR
        )
        .withColumn("is_short_rest", col("rest_hours") < min_rest_hours)
    )


def shared_driver_ids(
    pings: DataFrame, min_minutes: int = MIN_SHARED_ID_MINUTES
) -> DataFrame:
    """Return days when a driver ID appeared in multiple moving vehicles in at least `min_minutes` minute buckets."""
    return (
        _filter_driving_pings(pings)
        .groupBy("driver_id", slot_start("event_ts", MINUTE).alias("minute"))
        .agg((F.min("vehicle_id") != F.max("vehicle_id")).alias("is_shared"))
        .filter("is_shared")
        .groupBy("driver_id", utc_date("minute").alias("event_date"))
        .agg(
            count("*").alias("shared_minutes"),
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
        )
        .filter(col("shared_minutes") >= min_minutes)
    )
