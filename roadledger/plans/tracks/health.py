"""Data quality metrics for each GPS tracker."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
)

from roadledger.functions.times import HOUR, seconds_between, time_slot
from roadledger.operators.joins import lookup_join
from roadledger.operators.medians import aggregate_with_median
from roadledger.operators.sequences import with_running_max
from roadledger.operators.slices import Ordering, slice_hot_keys
from roadledger.plans.events.timeliness import TOLERANCE_SECONDS
from roadledger.plans.tracks.points import has_valid_position


def tracker_health(pings: DataFrame) -> DataFrame:
    """Profile missing values, duplicates, delays and out-of-order pings per vehicle, including the null VIN."""
    pings = pings.withColumnRenamed("vehicle_id", "vin")
    delay = seconds_between("event_ts", "received_at")
    profile = aggregate_with_median(
        pings,
        ["vin"],
        "median_delay",
        delay,
        count("*").alias("pings"),
        (count("*") - count_if(has_valid_position())).alias("bad_positions"),
        count_if(isnull("event_ts")).alias("missing_times"),
        count_if(delay > TOLERANCE_SECONDS).alias("late_pings"),
        count_if(delay < 0).alias("early_pings"),
    )

    # Break arrival-time ties by event time, so only a strictly earlier arrival can make a ping out of order.
    arrival_order = Ordering(["vin"], ["received_at", "event_ts", "ping_id"])
    timestamped_pings = pings.filter(isnotnull("event_ts")).select(
        *arrival_order.columns
    )
    arrivals = slice_hot_keys(
        timestamped_pings, arrival_order, time_slot("received_at", HOUR)
    )
    sequence_stats = (
        with_running_max(arrivals, arrival_order, "newest", col("event_ts"))
        .groupBy("vin")
        .agg(
            (count("*") - count_distinct("event_ts")).alias("repeats"),
            count_if(col("newest") > col("event_ts")).alias("out_of_order"),
        )
    )
    count_columns = (
        "pings",
        "bad_positions",
        "missing_times",
        "repeats",
        "late_pings",
        "early_pings",
        "out_of_order",
    )
    health = lookup_join(profile, sequence_stats, ["vin"], nulls_match=True).fillna(
        {"repeats": 0, "out_of_order": 0}
    )
    return health.select("vin", *count_columns, "median_delay")
