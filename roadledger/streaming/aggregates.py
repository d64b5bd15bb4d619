"""Micro-batch transformations for deduplicated readings, windowed counts and latest vehicle positions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, window

from roadledger.functions.numbers import sum_or_zero
from roadledger.functions.times import seconds_between, slot_start
from roadledger.operators.ranking import deduplicate_by_key
from roadledger.plans.events.timeliness import TOLERANCE_SECONDS
from roadledger.plans.tracks.points import has_valid_position

READING_COLUMNS = (
    "vehicle_id",
    "event_ts",
    "driver_id",
    "latitude",
    "longitude",
    "speed_kmph",
)
POSITION_ORDER = ("event_ts", "message_id", "topic")
VIOLATION_WINDOW_SECONDS = 900
OCCUPANCY_WINDOW = "30 minutes"
OCCUPANCY_STEP = "10 minutes"


def distinct_events(events: DataFrame) -> DataFrame:
    """Deduplicate readings, dropping those without a vehicle ID."""
    return events.filter(isnotnull("vehicle_id")).select(*READING_COLUMNS).distinct()


def violation_windows(flagged_events: DataFrame) -> DataFrame:
    """Count events and violations per driver in 15-minute tumbling windows."""
    return flagged_events.groupBy(
        slot_start("event_ts", VIOLATION_WINDOW_SECONDS).alias("window_start"),
        "driver_id",
    ).agg(
        count("*").alias("event_count"),
        count_if("is_overspeeding").alias("overspeed_events"),
        count_if("is_restricted_zone").alias("zone_events"),
        count_if("is_violation").alias("violations"),
    )


def count_zone_events_by_window(tagged_events: DataFrame) -> DataFrame:
    """Count events per vehicle and restricted zone in 30-minute sliding windows."""
    return (
        tagged_events.filter("is_restricted_zone AND vehicle_id IS NOT NULL")
        .groupBy(
            window("event_ts", OCCUPANCY_WINDOW, OCCUPANCY_STEP),
            "zone_order",
            "zone_name",
            "vehicle_id",
        )
        .agg(count("*").alias("event_count"))
        .select(col("window.start").alias("window_start"), "*")
        .drop("window")
    )


def added_up(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all non-key columns."""
    return parts.groupBy(*keys).agg(
        *(sum_or_zero(name).alias(name) for name in parts.columns if name not in keys)
    )


def filter_position_reports(events: DataFrame) -> DataFrame:
    """Return events with a VIN and a valid position, keeping late events but dropping future-dated ones."""
    is_not_future_dated = (
        seconds_between("received_at", "event_ts") <= TOLERANCE_SECONDS
    )
    valid_events = events.withColumnRenamed("vehicle_id", "vin").filter(
        isnotnull("vin") & has_valid_position() & is_not_future_dated
    )
    return valid_events.select(
        "vin",
        "message_id",
        "topic",
        "event_ts",
        "driver_id",
        "latitude",
        "longitude",
        "speed_kmph",
    )


def latest_positions(reports: DataFrame) -> DataFrame:
    """Return the latest position report per vehicle by event time, breaking ties by message ID and topic."""
    return deduplicate_by_key(reports, ["vin"], list(map(desc, POSITION_ORDER)))
