"""Audits of fuel card transactions for internal consistency and against GPS data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    lit,
    unix_micros,
)

from roadledger.functions.times import HOUR, seconds_between, time_slot
from roadledger.operators.joins import lookup_join
from roadledger.operators.ranking import top_k_per_key
from roadledger.operators.sequences import runs
from roadledger.operators.slices import (
    GroupSizes,
    Ordering,
    has_hot_periods,
    slice_hot_keys,
)
from roadledger.plans.fuel.mileage import (
    FILL_COLUMNS,
    FILL_ORDER,
    deduplicate_fills,
    fuel_efficiency,
)
from roadledger.session import changed_settings
from roadledger.sources.scratch import materialize

DOUBLE_CHARGE_WINDOW_SECONDS = 600


def double_charges(
    fills: DataFrame, within_seconds: int = DOUBLE_CHARGE_WINDOW_SECONDS
) -> DataFrame:
    """Return fills that match another transaction ID on vehicle and litres, at most `within_seconds` apart.

    Fills are bucketed into time slots of that width, so any match is in the same slot or an adjacent one.
    Only the two IDs nearest each slot boundary are needed as candidates, since at least one of them
    differs from any given ID. Each fill is therefore compared with at most eight candidates.
    """
    join_keys = ["vin", "fuel_liters", "slot"]
    bucketed = fills.filter(
        "transaction_id IS NOT NULL AND vin IS NOT NULL AND fuel_liters IS NOT NULL AND fill_time IS NOT NULL"
    ).withColumn("slot", time_slot("fill_time", within_seconds))

    time_bounds = create_map(lit(-1), F.min("fill_time"), lit(1), F.max("fill_time"))
    bounds_per_id = (
        bucketed.groupBy(*join_keys, col("transaction_id").alias("witness_id"))
        .agg(time_bounds.alias("edges"))
        .select(
            *join_keys, "witness_id", explode("edges").alias("side", "witness_time")
        )
    )
    nearest_first = (col("side") * unix_micros("witness_time")).desc()
    candidates = top_k_per_key(
        bounds_per_id, [*join_keys, "side"], [nearest_first, "witness_id"], 2
    ).select(
        col("vin").alias("witness_vin"),
        col("fuel_liters").alias("witness_fuel_liters"),
        explode(array("slot", col("slot") + col("side"))).alias("witness_slot"),
        "witness_id",
        "witness_time",
    )
    join_conditions = [
        *(col(name) == col(f"witness_{name}") for name in join_keys),
        col("transaction_id") != col("witness_id"),
        F.abs(seconds_between("fill_time", "witness_time")) <= within_seconds,
    ]
    return bucketed.join(candidates, join_conditions, "left_semi").drop("slot")


def fuel_transaction_audit(fuel: DataFrame) -> DataFrame:
    """Return one row per distinct fill and audit `finding`."""
    fills = deduplicate_fills(fuel)
    reused_ids = (
        fills.groupBy("transaction_id")
        .count()
        .filter("count > 1")
        .select("transaction_id")
    )
    findings = {
        "reused_id": lookup_join(fills, reused_ids, ["transaction_id"], "left_semi"),
        "bad_liters": fills.filter("fuel_liters IS NULL OR fuel_liters <= 0"),
        "double_charge": double_charges(fills),
        "odometer_back": fuel_efficiency(fuel).filter("distance_km < 0"),
    }
    labelled = (
        df.select(*FILL_COLUMNS, lit(name).alias("finding"))
        for name, df in findings.items()
    )
    return reduce(DataFrame.union, labelled)


def gps_odometer_check(
    efficiency: DataFrame, steps: DataFrame, sizes: GroupSizes | None = None
) -> DataFrame:
    """Compare odometer and GPS distance per vehicle, over the fill-to-fill intervals that have GPS data.

    Steps and fills are unioned into one timeline, with steps first on timestamp ties. Each run of steps ending
    in a fill forms that fill's interval, which avoids a range join. Passing the `sizes` of the source fills and
    pings skips materializing and counting the timeline unless it is skewed; only the result is materialized.
    """
    time_col, *tie_breakers = FILL_ORDER.order
    ordering = Ordering(["vin"], [time_col, "is_fill", *tie_breakers])
    fills = efficiency.filter("vin IS NOT NULL AND fill_time IS NOT NULL").withColumn(
        "is_fill", lit(True)
    )
    driven_steps = steps.filter("is_driven").select(
        "vin", col("to_ts").alias(time_col), "step_km"
    )
    timeline = driven_steps.withColumn("is_fill", lit(False)).unionByName(
        fills, allowMissingColumns=True
    )
    if sizes is None or has_hot_periods(timeline, sizes):
        # Slicing hot keys scans the rows several times and needs hourly sizes, which are not available for fills.
        timeline, sizes = materialize(timeline), None
    intervals = runs(
        slice_hot_keys(timeline, ordering, time_slot(time_col, HOUR), sizes=sizes),
        ordering,
        ["distance_km"],
        continues=lambda previous, _: ~previous["is_fill"],
        measures={"gps_km": (F.sum, col("step_km"))},
    )
    vehicle_totals = (
        intervals.filter("last.distance_km > 0 AND gps_km IS NOT NULL")
        .groupBy("vin")
        .agg(
            count("*").alias("tracked_intervals"),
            F.sum("last.distance_km").alias("odometer_km"),
            F.sum("gps_km").alias("gps_km"),
        )
        .withColumn("tracked_share", col("gps_km") / col("odometer_km"))
    )
    # If the union preserved its input partitioning, one task would hold sort buffers for both pings and timeline.
    with changed_settings(
        vehicle_totals.sparkSession, {"spark.sql.unionOutputPartitioning": "false"}
    ):
        return materialize(vehicle_totals)
