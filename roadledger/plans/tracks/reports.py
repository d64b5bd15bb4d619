"""Track reports built from a directory of fleet tables."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.slices import measured_rows, materialize_if_large
from roadledger.plans.tracks import (
    encounters,
    health,
    network,
    points,
    simplifying,
    trips,
    working_time,
)
from roadledger.sources.tables import read_table


def _load_track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.track_points(read_table(spark, data_dir, "gps_pings"))


def track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid position per vehicle and timestamp."""
    return _load_track_points(spark, data_dir).drop("slice")


def track_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time and distance between consecutive positions, distinguishing driving from gaps and GPS jumps."""
    return points.track_steps(_load_track_points(spark, data_dir)).drop(
        "from_lat", "from_lon", "to_lat", "to_lon"
    )


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to a common one-minute grid."""
    return points.track_resample(_load_track_points(spark, data_dir))


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip, with its start and end times, endpoints and distance."""
    track = _load_track_points(spark, data_dir)
    # A map task feeding a wide shuffle buffers all the pings it reads, so the scan needs small tasks too.
    return materialize_if_large(trips.trip_segments(track), measured_rows(track))


def track_simplify(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = simplifying.SIMPLIFY_TOLERANCE_DEGREES,
) -> DataFrame:
    """Simplify each trip to the points needed to preserve its shape on a map."""
    return simplifying.track_simplify(_load_track_points(spark, data_dir), tolerance)


def idle_stops(
    spark: SparkSession, data_dir: str, min_seconds: int = trips.MIN_IDLE_SECONDS
) -> DataFrame:
    """Return the location and duration of stops where a vehicle was stationary with its tracker running."""
    return trips.idle_stops(_load_track_points(spark, data_dir), min_seconds)


def driver_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's daily driving time."""
    return working_time.driver_daily_hours(read_table(spark, data_dir, "gps_pings"))


def driver_shifts(
    spark: SparkSession,
    data_dir: str,
    min_rest_hours: float = working_time.MIN_REST_HOURS,
) -> DataFrame:
    """Return each driver's shifts, flagging those that started after insufficient rest."""
    return working_time.driver_shifts(
        read_table(spark, data_dir, "gps_pings"), min_rest_hours
    )


def shared_driver_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find driver ids used in multiple moving vehicles at the same time."""
    return working_time.shared_driver_ids(read_table(spark, data_dir, "gps_pings"))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by origin and destination map cell, with median duration and mean distance."""
    return network.origin_destination_flows(trip_segments(spark, data_dir))


def hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score locations by their PageRank in the trip network."""
    return network.hub_rank(origin_destination_flows(spark, data_dir))


def travel_time_from_hubs(
    spark: SparkSession, data_dir: str, hubs: int = network.NUM_HUBS
) -> DataFrame:
    """Compute the shortest driving time from the busiest hubs to every reachable map cell."""
    return network.travel_time_from_hubs(
        origin_destination_flows(spark, data_dir), hubs
    )


def convoy_pairs(
    spark: SparkSession, data_dir: str, km: float = encounters.CONVOY_KM
) -> DataFrame:
    """Find vehicles that move together: convoys, towing, or two trackers in one cab."""
    return encounters.convoy_pairs(read_table(spark, data_dir, "gps_pings"), km)


def stop_places(
    spark: SparkSession, data_dir: str, km: float = encounters.STOP_CLUSTER_DISTANCE_KM
) -> DataFrame:
    """Identify depots and customer sites by clustering vehicle stops."""
    return encounters.stop_places(idle_stops(spark, data_dir), km)


def tracker_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each tracker's missing values, duplicates, delays and out-of-order events."""
    return health.tracker_health(read_table(spark, data_dir, "gps_pings"))
