"""Timeliness checks that compare event time with arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, least, when

from roadledger.functions.times import seconds_between

TOLERANCE_SECONDS = 900

DECODED_COLUMNS = (
    "event_type",
    "vehicle_id",
    "driver_id",
    "latitude",
    "longitude",
    "speed_kmph",
    "event_ts",
)


def with_outcome(events: DataFrame) -> DataFrame:
    """Add an `outcome` column: 'on_time', 'late', or the first applicable rejection reason."""
    delay = seconds_between("event_ts", "received_at")
    all_fields_null = least(*map(isnull, DECODED_COLUMNS))
    outcome = (
        when(all_fields_null, "unreadable")
        .when(isnull("vehicle_id"), "no_vehicle")
        .when(isnull("event_ts"), "no_time")
        .when(delay < -TOLERANCE_SECONDS, "future")
        .when(delay > TOLERANCE_SECONDS, "late")
        .otherwise("on_time")
    )
    return events.withColumn("outcome", outcome)


def filter_on_time_events(events: DataFrame) -> DataFrame:
    """Keep events whose event time is within `TOLERANCE_SECONDS` before or after their arrival time."""
    return events.filter(
        F.abs(seconds_between("event_ts", "received_at")) <= TOLERANCE_SECONDS
    )
