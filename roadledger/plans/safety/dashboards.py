"""Aggregations for the safety dashboard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from roadledger.functions.numbers import sum_or_zero
from roadledger.functions.times import utc_date
from roadledger.operators.joins import lookup_join
from roadledger.plans.safety.violations import filter_violations
from roadledger.plans.safety.zones import tag_zones

ROLLUP_COLUMNS = ("event_date", "model", "zone_name")

# A sketch has 2^14 registers: at most 16 KB, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def violation_rollup(flagged: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Roll up violations by day, model and zone with subtotals. `depth` is the number of grouping columns."""
    per_vehicle = (
        filter_violations(flagged)
        .groupBy(
            utc_date("event_ts").alias("event_date"),
            "zone_name",
            col("vehicle_id").alias("vin"),
        )
        .agg(count("*").alias("pings"), count_if("is_overspeeding").alias("too_fast"))
    )
    # A rollup over empty input has no grand total row, so always add a zero-count placeholder.
    placeholder_row = flagged.sparkSession.sql("SELECT 0L AS pings")
    return (
        lookup_join(per_vehicle, vehicles.select("vin", "model"), ["vin"])
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*ROLLUP_COLUMNS)
        .agg(
            (len(ROLLUP_COLUMNS) - bit_count(grouping_id())).alias("depth"),
            F.sum("pings").alias("violations"),
            sum_or_zero("too_fast").alias("overspeed_pings"),
            count_distinct("vin").alias("vehicles"),
        )
        .filter("violations > 0 OR depth = 0")
        .select("depth", *ROLLUP_COLUMNS, "violations", "overspeed_pings", "vehicles")
    )


def zone_day_sketches(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the ping count and a HyperLogLog `sketch` of vehicle ids per zone and day."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("vehicle_id"), SKETCH_PRECISION)
    return (
        tag_zones(
            pings.filter("vehicle_id IS NOT NULL AND event_ts IS NOT NULL"), zones
        )
        .filter("is_restricted_zone")
        .groupBy("zone_order", utc_date("event_ts").alias("event_date"))
        .agg(count("*").alias("pings"), sketch.alias("sketch"))
    )


def zone_vehicle_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct vehicle counts per zone, using only the sketches."""
    week_window = (
        Window.partitionBy("zone_order")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "zone_order",
        "event_date",
        "pings",
        hll_sketch_estimate("sketch").alias("vehicles_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(week_window)).alias(
            "vehicles_week"
        ),
    )
