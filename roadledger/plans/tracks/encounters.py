"""Convoy detection and spatial clustering of vehicle stops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, struct

from roadledger.functions.times import MINUTE, slot_start, utc_date
from roadledger.operators.joins import lookup_join
from roadledger.operators.proximity import find_repeated_encounters, with_cluster
from roadledger.plans.tracks.points import has_valid_position, has_valid_speed
from roadledger.sources.scratch import materialize

CONVOY_KMPH = 20
CONVOY_KM = 0.2
CONVOY_MINUTES = 5
STOP_CLUSTER_DISTANCE_KM = 0.1


def convoy_pairs(
    pings: DataFrame, radius_km: float = CONVOY_KM, min_minutes: int = CONVOY_MINUTES
) -> DataFrame:
    """Find vehicle pairs that drove within `radius_km` of each other in at least `min_minutes` minutes of a day.

    A vehicle's position for each minute is taken from its first ping at driving speed.
    """
    driving_pings = pings.filter(
        isnotnull("vehicle_id")
        & isnotnull("event_ts")
        & has_valid_position()
        & has_valid_speed(CONVOY_KMPH)
    )
    positions = (
        driving_pings.groupBy(
            col("vehicle_id").alias("vin"),
            slot_start("event_ts", MINUTE).alias("minute"),
        )
        .agg(
            F.min(struct("event_ts", "ping_id", "latitude", "longitude")).alias("first")
        )
        .select(
            "vin",
            utc_date("minute").alias("event_date"),
            "minute",
            "first.latitude",
            "first.longitude",
        )
    )
    return (
        find_repeated_encounters(
            materialize(positions),
            "vin",
            "event_date",
            "minute",
            radius_km,
            min_minutes,
        )
        .groupBy(col("a").alias("vin_a"), col("b").alias("vin_b"), "event_date")
        .agg(
            count("*").alias("minutes_together"),
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
        )
        .filter(col("minutes_together") >= min_minutes)
    )


def stop_places(
    stops: DataFrame, radius_km: float = STOP_CLUSTER_DISTANCE_KM
) -> DataFrame:
    """Cluster stops into places: the connected components formed by linking stops at most `radius_km` apart.

    Each place is identified by the VIN and start time of its earliest stop.
    """
    clustered = with_cluster(
        materialize(stops.select("vin", "start_ts", "latitude", "longitude")), radius_km
    )
    earliest_stop = F.min(struct("start_ts", "vin"))
    places = clustered.groupBy("cluster").agg(
        earliest_stop["vin"].alias("place_vin"),
        earliest_stop["start_ts"].alias("place_ts"),
        count("*").alias("place_stops"),
        count_distinct("vin").alias("place_vehicles"),
    )
    return lookup_join(
        clustered.select("vin", "start_ts", "cluster"), places, ["cluster"], "inner"
    ).drop("cluster")
