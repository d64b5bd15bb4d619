"""Odometer and fuel demand forecasts. Each time series has at most one value per day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    weekday,
    zip_with,
)

from roadledger.functions.times import date_sequence, utc_date
from roadledger.operators.joins import lookup_join
from roadledger.periods import DEMAND_CUTOFF, FUEL_CUTOFF, QUARTER_END
from roadledger.plans.fleet.reports import enrich_registry
from roadledger.plans.fuel.purchases import conform_fuel, daily_odometers
from roadledger.sources.scratch import materialize
from roadledger.sources.tables import read_tables

ANCHOR_READINGS = 5

# Exponential decay half-lives in days: short for the demand level, long for weekly seasonality.
LEVEL_HALF_LIFE, PATTERN_HALF_LIFE = 14, 56


def forecast_odometers(
    odometers: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Linearly extrapolate each vehicle's readings from before `first_day`, skipping vehicles with fewer than five.

    The slope is the median of the slopes between readings half the series apart (Theil's abbreviated
    method), and the intercept is the median implied by the latest readings. Both are robust to mistyped readings.
    """
    reading = struct(
        datediff("reading_date", lit(first_day)).alias("day"),
        col("highest_km").alias("km"),
    )
    series, size = col("series"), F.size("series")
    half = (size / 2).cast("int")
    slopes = zip_with(
        F.slice(series, 1, half),
        F.slice(series, -half, half),
        lambda a, b: (b["km"] - a["km"]) / (b["day"] - a["day"]),
    )
    intercepts = transform(
        F.slice(series, -ANCHOR_READINGS, ANCHOR_READINGS),
        lambda r: r["km"] - col("km_per_day") * r["day"],
    )
    predicted = col("opening_km") + col("km_per_day") * datediff(
        "forecast_date", lit(first_day)
    )
    return (
        odometers.filter(col("reading_date") < first_day)
        .groupBy("vin")
        .agg(sort_array(collect_list(reading)).alias("series"))
        .filter(size >= ANCHOR_READINGS)
        .withColumn("km_per_day", greatest(_lower_median(slopes), lit(0.0)))
        .select("vin", "km_per_day", _lower_median(intercepts).alias("opening_km"))
        .withColumn(
            "forecast_date", explode(date_sequence(lit(first_day), lit(last_day)))
        )
        .select("vin", "forecast_date", predicted.alias("predicted_km"))
    )


def _lower_median(values: Column) -> Column:
    return get(sort_array(values), ((F.size(values) - 1) / 2).cast("int"))


def odometer_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FUEL_CUTOFF,
    last_day: date = QUARTER_END,
) -> DataFrame:
    """Forecast each vehicle's daily odometer reading over a period, for distance-based maintenance planning."""
    odometers = daily_odometers(
        *read_tables(spark, data_dir, "fuel_transactions", "fuel_receipts")
    )
    return forecast_odometers(odometers, first_day, last_day)


def daily_demand(fills: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Sum the `liters` purchased per `fuel_type` (null if unknown) and `day`."""
    valid_fills = fills.filter("fill_time IS NOT NULL AND fuel_liters > 0")
    return (
        lookup_join(valid_fills, vehicles.select("vin", "fuel_type"), ["vin"])
        .groupBy("fuel_type", utc_date("fill_time").alias("day"))
        .agg(F.sum("fuel_liters").alias("liters"))
    )


def forecast_demand(demand: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Forecast demand per fuel type as recent level times weekly seasonality, using the days before `first_day`."""
    history = demand.filter(col("day") < first_day)
    # Treat days without purchases as zero demand, starting from each fuel type's first purchase.
    date_range = date_sequence(F.min("day"), lit(first_day - timedelta(days=1)))
    zeros = (
        history.groupBy("fuel_type")
        .agg(date_range.alias("days"))
        .select("fuel_type", explode("days"), lit(0.0))
    )
    gap_filled = (
        history.union(zeros)
        .groupBy("fuel_type", "day")
        .agg(F.sum("liters").alias("liters"))
    )

    def exp_weighted_mean(half_life: int) -> Column:
        weight = F.pow(0.5, datediff(lit(first_day), "day") / half_life)
        return F.sum(weight * col("liters")) / F.sum(weight)

    components = (
        gap_filled.groupBy("fuel_type", weekday("day").alias("weekday"))
        .agg(
            exp_weighted_mean(LEVEL_HALF_LIFE).alias("recent"),
            exp_weighted_mean(PATTERN_HALF_LIFE).alias("usual"),
        )
        .groupBy("fuel_type")
        .agg(
            map_from_entries(collect_list(struct("weekday", "usual"))).alias("pattern"),
            try_divide(F.sum("recent"), F.sum("usual")).alias("level"),
            avg("recent").alias("any_weekday"),
        )
    )
    predicted = coalesce(
        try_element_at("pattern", weekday("day")) * col("level"), "any_weekday"
    )
    horizon = components.withColumn(
        "day", explode(date_sequence(lit(first_day), lit(last_day)))
    )
    return lookup_join(horizon, demand, ["fuel_type", "day"], nulls_match=True).select(
        "fuel_type",
        col("day").alias("forecast_date"),
        coalesce("liters", lit(0.0)).alias("actual_liters"),
        predicted.alias("predicted_liters"),
    )


def fuel_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEMAND_CUTOFF,
    last_day: date = QUARTER_END,
) -> DataFrame:
    """Return the fleet's predicted and actual litres per fuel type and day."""
    fills = conform_fuel(
        *read_tables(spark, data_dir, "fuel_transactions", "fuel_receipts")
    )
    return forecast_demand(
        materialize(daily_demand(fills, enrich_registry(spark, data_dir))),
        first_day,
        last_day,
    )
