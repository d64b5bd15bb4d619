"""Fuel efficiency (km per litre) of each fill, compared with the vehicle model's baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    trunc,
    try_divide,
    when,
)

from roadledger.functions.numbers import sum_or_zero
from roadledger.functions.times import DAY, time_slot, utc_date
from roadledger.operators.joins import lookup_join
from roadledger.operators.medians import aggregate_with_median
from roadledger.operators.sequences import runs, with_previous
from roadledger.operators.slices import Ordering, slice_and_deduplicate
from roadledger.plans.assignments.feed import with_assignment
from roadledger.sources.scratch import materialize

FILL_COLUMNS = ("transaction_id", "vin", "fill_time", "fuel_liters", "odometer_reading")
FILL_ORDER = Ordering(
    ["vin"], ["fill_time", "transaction_id", "odometer_reading", "fuel_liters"]
)

# A fill is an outlier if its mileage is more than 12% below the baseline.
POOR_MILEAGE_RATIO = 0.88
MIN_STREAK_FILLS = 3


def deduplicate_fills(fuel: DataFrame) -> DataFrame:
    """Deduplicate card transactions that were delivered more than once."""
    return fuel.select(*FILL_COLUMNS).distinct()


def fuel_efficiency(fuel: DataFrame) -> DataFrame:
    """Return each distinct fill with its `kmpl` and the `distance_km` since the vehicle's previous fill.

    A fill's litres count as the fuel consumed since the previous fill. All distinct fills are retained: `kmpl` is
    null for a first fill, a missing vehicle or time, non-positive litres, or an odometer rollback. Fills with a
    vehicle and a time are sliced by `FILL_ORDER`.
    """
    has_keys = isnotnull("vin") & isnotnull("fill_time")
    is_measurable = (col("distance_km") >= 0) & (col("fuel_liters") > 0)
    fills = slice_and_deduplicate(
        fuel.select(*FILL_COLUMNS).filter(has_keys),
        FILL_ORDER,
        time_slot("fill_time", DAY),
    )
    efficiency = (
        with_previous(fills, FILL_ORDER, ["odometer_reading"])
        .withColumn(
            "distance_km", col("odometer_reading") - col("previous.odometer_reading")
        )
        .withColumn(
            "kmpl", when(is_measurable, col("distance_km") / col("fuel_liters"))
        )
        .drop("previous")
    )
    return efficiency.unionByName(
        deduplicate_fills(fuel.filter(~has_keys)), allowMissingColumns=True
    )


def flag_fuel_outliers(
    efficiency: DataFrame, vehicles: DataFrame, min_ratio: float = POOR_MILEAGE_RATIO
) -> DataFrame:
    """Add the vehicle's `model` and `baseline_kmpl`, and `is_outlier` (null if mileage or baseline is missing)."""
    with_baseline = lookup_join(
        efficiency, vehicles.select("vin", "model", "baseline_kmpl"), ["vin"]
    )
    return with_baseline.withColumn(
        "is_outlier", col("kmpl") < min_ratio * col("baseline_kmpl")
    )


def fuel_outlier_streaks(
    flagged: DataFrame, min_fills: int = MIN_STREAK_FILLS
) -> DataFrame:
    """Find streaks of consecutive outlier fills. Fills with a null `is_outlier` neither extend nor break a streak."""
    streaks = runs(
        flagged.filter(isnotnull("is_outlier")),
        FILL_ORDER,
        of=col("is_outlier"),
        measures={"worst_ratio": (F.min, try_divide("kmpl", "baseline_kmpl"))},
    )
    return streaks.filter(col("length") >= min_fills).select(
        "vin",
        col("first.fill_time").alias("first_fill"),
        col("last.fill_time").alias("last_fill"),
        col("length").alias("fills"),
        "worst_ratio",
    )


def model_efficiency_monthly(flagged: DataFrame) -> DataFrame:
    """Compare measured mileage with the baseline, per model and month."""
    keys = ["model", "month_start", "baseline_kmpl"]
    measured = flagged.filter(isnotnull("kmpl")).withColumn(
        "month_start", trunc(utc_date("fill_time"), "month")
    )
    monthly = aggregate_with_median(
        materialize(
            measured.select(
                *keys, "vin", "distance_km", "fuel_liters", "kmpl", "is_outlier"
            )
        ),
        keys,
        "median_kmpl",
        col("kmpl"),
        count("*").alias("fills"),
        count_distinct("vin").alias("vehicles"),
        (F.sum("distance_km") / F.sum("fuel_liters")).alias("fleet_kmpl"),
        count_if("is_outlier").alias("outliers"),
    )
    return monthly.select(
        *keys, "fills", "vehicles", "fleet_kmpl", "median_kmpl", "outliers"
    )


def driver_fuel_waste(flagged: DataFrame, feed_history: DataFrame) -> DataFrame:
    """Aggregate evaluated fills, outliers and their excess litres by the driver assigned at fill time."""
    excess = when(
        col("is_outlier"),
        col("fuel_liters") - col("distance_km") / col("baseline_kmpl"),
    )
    evaluated = flagged.filter(isnotnull("is_outlier")).select(
        "vin", "fill_time", "is_outlier", excess.alias("excess")
    )
    return (
        with_assignment(materialize(evaluated), materialize(feed_history), "fill_time")
        .groupBy(col("assigned_driver").alias("driver_id"))
        .agg(
            count("*").alias("fills"),
            count_if("is_outlier").alias("outliers"),
            sum_or_zero("excess").alias("excess_liters"),
        )
    )
