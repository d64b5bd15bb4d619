"""Trip segmentation and idle stop detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from roadledger.functions.times import seconds_between
from roadledger.operators.sequences import runs, with_previous, with_running_max
from roadledger.plans.tracks.points import (
    MOVING_KMPH,
    TRACK_ORDER,
    is_jump,
    km_between,
    unbroken,
)

MIN_IDLE_SECONDS = 300


def trip_segments(points: DataFrame) -> DataFrame:
    """Split tracks at time gaps into trips of at least two points. GPS jumps are excluded from the distance."""

    def step_distance_km(start: Column, end: Column) -> Column:
        km = km_between(start, end)
        return when(
            is_jump(km, seconds_between(start["event_ts"], end["event_ts"])), 0.0
        ).otherwise(km)

    columns = ["driver_id", "latitude", "longitude"]
    trips = runs(
        points,
        TRACK_ORDER,
        columns,
        continues=unbroken,
        step_sums={"distance_km": step_distance_km},
    )
    return trips.filter("length > 1").select(
        "vin",
        col("first.event_ts").alias("start_ts"),
        col("last.event_ts").alias("end_ts"),
        "first.driver_id",
        col("first.latitude").alias("start_lat"),
        col("first.longitude").alias("start_lon"),
        col("last.latitude").alias("end_lat"),
        col("last.longitude").alias("end_lon"),
        col("length").alias("points"),
        "distance_km",
    )


def with_trip(points: DataFrame, lag_columns: Sequence[str] = ()) -> DataFrame:
    """Add `trip_start` and a `previous` struct with the preceding point's timestamp and `lag_columns`.

    An isolated point also starts a trip.
    """
    lagged_df = with_previous(points, TRACK_ORDER, ["event_ts", *lag_columns])
    is_trip_start = isnull("previous") | ~unbroken(col("previous"), struct("event_ts"))
    return with_running_max(
        lagged_df, TRACK_ORDER, "trip_start", when(is_trip_start, col("event_ts"))
    )


def idle_stops(points: DataFrame, min_seconds: int = MIN_IDLE_SECONDS) -> DataFrame:
    """Return stops where a vehicle was stationary, with its tracker reporting, for at least `min_seconds`."""
    speed = col("speed_kmph")
    is_stationary = (speed >= 0) & (speed < MOVING_KMPH)
    stops = runs(
        points,
        TRACK_ORDER,
        ["latitude", "longitude"],
        of=is_stationary,
        continues=unbroken,
    )
    return stops.filter(
        seconds_between("first.event_ts", "last.event_ts") >= min_seconds
    ).select(
        "vin",
        col("first.event_ts").alias("start_ts"),
        col("last.event_ts").alias("end_ts"),
        "first.latitude",
        "first.longitude",
        col("length").alias("points"),
    )
