"""Clean raw pings into track points and derive the steps between consecutive points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from roadledger.functions.geo import haversine_km, valid_position
from roadledger.functions.times import HOUR, MINUTE, seconds_between, time_slot
from roadledger.operators.ranking import deduplicate_by_key
from roadledger.operators.sequences import with_previous
from roadledger.operators.slices import Ordering, slice_and_deduplicate

# A longer gap between pings means the engine was off or the signal was lost.
MAX_GAP_SECONDS = 600
# A vehicle is stationary below MOVING_KMPH; readings above MAX_PLAUSIBLE_KMPH are invalid.
MOVING_KMPH, MAX_PLAUSIBLE_KMPH = 3, 250
# Shorter steps are treated as GPS noise rather than jumps, regardless of their implied speed.
MIN_JUMP_KM = 1

READING_COLUMNS = ("driver_id", "latitude", "longitude", "speed_kmph")
TRACK_ORDER = Ordering(["vin"], ["event_ts"])


def has_valid_position() -> Column:
    """Return whether a ping's position is valid."""
    return valid_position(col("latitude"), col("longitude"))


def has_valid_speed(min_kmph: float = 0) -> Column:
    """Return whether a ping's speed is between `min_kmph` and `MAX_PLAUSIBLE_KMPH`, inclusive."""
    return col("speed_kmph").between(min_kmph, MAX_PLAUSIBLE_KMPH)


def unbroken(a: Column, b: Column, max_gap_seconds: int = MAX_GAP_SECONDS) -> Column:
    """Return whether point `b` is at most `max_gap_seconds` after point `a`."""
    return seconds_between(a["event_ts"], b["event_ts"]) <= max_gap_seconds


def km_between(a: Column, b: Column) -> Column:
    """Return the haversine distance between two points in kilometers."""
    return haversine_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"])


def is_jump(km: Column, seconds: Column) -> Column:
    """Return whether a step is a GPS jump: longer than `MIN_JUMP_KM` with an implausible implied speed."""
    return km > greatest(lit(MIN_JUMP_KM), seconds * MAX_PLAUSIBLE_KMPH / HOUR)


def deduplicate_readings(pings: DataFrame, is_valid: Column) -> DataFrame:
    """Return `READING_COLUMNS` from the lowest-id valid ping per `vin` and `event_ts`, sliced by `TRACK_ORDER`."""
    keyed_pings = pings.withColumnRenamed("vehicle_id", "vin").filter(
        "vin IS NOT NULL AND event_ts IS NOT NULL"
    )
    readings = keyed_pings.filter(is_valid).select(
        "vin", "event_ts", "ping_id", *READING_COLUMNS
    )
    hour_slot = time_slot("event_ts", HOUR)
    return slice_and_deduplicate(
        readings, TRACK_ORDER, hour_slot, prefer=["ping_id"], like=keyed_pings
    ).drop("ping_id")


def track_points(pings: DataFrame) -> DataFrame:
    """Return one valid position per vehicle and timestamp; see `deduplicate_readings`."""
    return deduplicate_readings(pings, has_valid_position())


def get_accepted_pings(pings: DataFrame) -> DataFrame:
    """Return the full ping record for each track point, with `verdict` set to 'kept'."""
    valid_pings = pings.filter(
        isnotnull("vehicle_id") & isnotnull("event_ts") & has_valid_position()
    )
    return deduplicate_by_key(
        valid_pings, ["event_ts", "vehicle_id"], ["ping_id"]
    ).withColumn("verdict", lit("kept"))


def get_rejected_pings(pings: DataFrame, accepted_pings: DataFrame) -> DataFrame:
    """Return the pings excluded by `get_accepted_pings`, with the first matching rejection reason as `verdict`."""
    rejection_reason = (
        when(isnull("vehicle_id"), "no_vehicle")
        .when(isnull("event_ts"), "no_time")
        .when(has_valid_position(), "repeat")
        .otherwise("bad_position")
    )
    return pings.join(
        accepted_pings.select("ping_id"), "ping_id", "left_anti"
    ).withColumn("verdict", rejection_reason)


def track_steps(points: DataFrame) -> DataFrame:
    """Return the steps between each vehicle's consecutive points, with endpoints, duration, distance and flags."""
    point_pairs = (
        with_previous(points, TRACK_ORDER, ["event_ts", "latitude", "longitude"])
        .filter(isnotnull("previous"))
        .select("vin", "previous.*", "event_ts", "latitude", "longitude")
        .toDF("vin", "from_ts", "from_lat", "from_lon", "to_ts", "to_lat", "to_lon")
    )
    km = col("step_km")
    seconds = col("step_seconds")
    return (
        point_pairs.withColumn("step_seconds", seconds_between("from_ts", "to_ts"))
        .withColumn(
            "step_km",
            haversine_km(*map(col, ("from_lat", "from_lon", "to_lat", "to_lon"))),
        )
        .withColumn("is_jump", is_jump(km, seconds))
        .withColumn("is_driven", ~col("is_jump") & (seconds <= MAX_GAP_SECONDS))
    )


def track_resample(points: DataFrame) -> DataFrame:
    """Resample each track to whole minutes, interpolating linearly except across gaps over `MAX_GAP_SECONDS`."""
    minute_us = MINUTE * 1_000_000
    curr_us = unix_micros("event_ts")
    prev_us = unix_micros("previous.event_ts")
    tick = col("tick")
    # Each point generates the minute ticks after the previous point, up to and including its own timestamp.
    lower_bound = when(
        curr_us - prev_us <= MAX_GAP_SECONDS * 1_000_000, prev_us
    ).otherwise(curr_us - 1)
    first_tick = lower_bound - pmod(lower_bound, lit(minute_us)) + minute_us
    ticks = when(first_tick <= curr_us, sequence(first_tick, curr_us, lit(minute_us)))

    def interpolate(name: str) -> Column:
        start = col(f"previous.{name}")
        end = col(name)
        return (
            when(tick == curr_us, end)
            .otherwise(start + (end - start) * ((tick - prev_us) / (curr_us - prev_us)))
            .alias(name)
        )

    return (
        with_previous(points, TRACK_ORDER, ["event_ts", "latitude", "longitude"])
        .withColumn("tick", explode(ticks))
        .select(
            "vin",
            timestamp_micros(tick).alias("minute_ts"),
            interpolate("latitude"),
            interpolate("longitude"),
            (tick != curr_us).alias("is_interpolated"),
        )
    )
