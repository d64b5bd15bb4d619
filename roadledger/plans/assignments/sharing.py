"""Analysis of drivers assigned to multiple vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnotnull, least, when

from roadledger.operators.graphs import connected_components
from roadledger.operators.intervals import find_overlapping_pairs
from roadledger.operators.joins import lookup_join
from roadledger.sources.scratch import materialize


def driver_double_booking(feed_history: DataFrame) -> DataFrame:
    """Find the intervals in which a driver was assigned to two vehicles at once."""
    start_col = "start_timestamp"
    end_col = "end_timestamp"
    assignments = feed_history.filter(isnotnull("driver_id")).select(
        "driver_id", "vin", start_col, end_col
    )
    # Versions of the same vehicle never overlap, so every pair has two different vehicles.
    return find_overlapping_pairs(
        assignments, "driver_id", start_col, end_col, ["vin"]
    ).select(
        "driver_id",
        least("earlier.vin", "later.vin").alias("vin_a"),
        greatest("earlier.vin", "later.vin").alias("vin_b"),
        col(f"later.{start_col}").alias("overlap_start"),
        least(f"earlier.{end_col}", f"later.{end_col}").alias("overlap_end"),
    )


def driver_vehicle_pools(assignments: DataFrame) -> DataFrame:
    """Group vehicles connected by shared drivers into pools, each identified by its lowest VIN."""
    pairs = (
        assignments.filter("vin IS NOT NULL AND driver_id IS NOT NULL")
        .select("vin", "driver_id")
        .distinct()
    )
    # Link each of a driver's vehicles to one anchor vehicle to avoid generating all pairwise edges.
    anchors = pairs.groupBy("driver_id").agg(F.min("vin").alias("anchor"))
    edges = materialize(
        lookup_join(pairs, anchors, ["driver_id"], "inner")
        .groupBy("vin", "anchor")
        .agg(count("*").alias("drivers"))
    )
    components = connected_components(
        edges.select("vin", "anchor").toDF("a", "b")
    ).toDF("vin", "component")

    anchor_driver_count = when(col("vin") == col("anchor"), col("drivers")).otherwise(0)
    members = (
        edges.groupBy("vin")
        .agg(F.sum(anchor_driver_count).alias("drivers"))
        .join(components, "vin", "left")
        .withColumn("component", coalesce("component", "vin"))
    )
    pools = members.groupBy("component").agg(
        F.min("vin").alias("pool_id"),
        count("*").alias("pool_vehicles"),
        F.sum("drivers").alias("pool_drivers"),
    )
    return lookup_join(members, pools, ["component"], "inner").drop(
        "component", "drivers"
    )
