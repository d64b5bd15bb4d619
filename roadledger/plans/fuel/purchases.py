"""Fuel purchases and costs from card transactions and receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    trunc,
    unix_micros,
    when,
)

from roadledger.functions.numbers import sum_or_zero
from roadledger.functions.times import utc_date
from roadledger.operators.joins import lookup_join
from roadledger.operators.medians import aggregate_with_median
from roadledger.plans.layouts import conform_to_schema

MAX_PRICE_MARKUP = 1.25


def _union_channels(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    card_fills = conform_to_schema(
        transactions.withColumn("channel", lit("card")), "fuel", "channel"
    )
    return card_fills.union(
        conform_to_schema(
            receipts.withColumn("channel", lit("receipt")), "fuel", "channel"
        )
    )


def conform_fuel(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Conform card and receipt fills to the common schema and deduplicate them.

    `fill_key` is a hash of the row's values, so it is stable across reruns and when rows are added.
    """
    fills = _union_channels(transactions, receipts).distinct()
    hash_columns = [
        unix_micros(name).alias(name) if name == "fill_time" else name
        for name in fills.columns
    ]
    return fills.select(
        sha2(to_json(struct(*hash_columns)), 256).alias("fill_key"), "*"
    )


def odometer_readings(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return `vin`, `fill_time` and `odometer_reading` from both channels, where all three are non-null."""
    is_complete = (
        "vin IS NOT NULL AND fill_time IS NOT NULL AND odometer_reading IS NOT NULL"
    )
    return (
        _union_channels(transactions, receipts)
        .filter(is_complete)
        .select("vin", "fill_time", "odometer_reading")
    )


def daily_odometers(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the `lowest_km` and `highest_km` across both channels, per vehicle and `reading_date`."""
    return (
        odometer_readings(transactions, receipts)
        .groupBy("vin", utc_date("fill_time").alias("reading_date"))
        .agg(
            F.min("odometer_reading").alias("lowest_km"),
            F.max("odometer_reading").alias("highest_km"),
        )
    )


def fuel_price_outliers(
    receipts: DataFrame, markup: float = MAX_PRICE_MARKUP
) -> DataFrame:
    """Return receipts whose price per litre exceeds `markup` times the daily median."""
    priced = (
        receipts.filter(
            "transaction_date IS NOT NULL AND fuel_qty_l > 0 AND fuel_cost > 0"
        )
        .distinct()
        .withColumn("unit_price", col("fuel_cost") / col("fuel_qty_l"))
    )
    medians = aggregate_with_median(
        priced, ["transaction_date"], "median_price", col("unit_price")
    )
    with_median = lookup_join(priced, medians, ["transaction_date"], "inner")
    return with_median.filter(col("unit_price") > markup * col("median_price"))


def vehicle_operating_cost(receipts: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute fuel and driver cost per kilometre for each month in which a vehicle has receipts."""
    reading = when(isnotnull("odometer_km"), struct("transaction_date", "odometer_km"))
    distance = F.max(reading)["odometer_km"] - F.min(reading)["odometer_km"]
    fuel_costs = (
        receipts.filter("vin IS NOT NULL AND transaction_date IS NOT NULL")
        .distinct()
        .groupBy("vin", trunc("transaction_date", "month").alias("month_start"))
        .agg(
            sum_or_zero("fuel_cost").alias("fuel_cost"),
            when(distance > 0, distance).alias("distance_km"),
        )
    )
    driver_costs = roster.groupBy(
        "vin", trunc("roster_date", "month").alias("month_start")
    ).agg(F.sum("daily_rate").alias("driver_cost"))
    return (
        fuel_costs.join(driver_costs, ["vin", "month_start"], "left")
        .fillna({"driver_cost": 0.0})
        .select("vin", "month_start", "fuel_cost", "driver_cost", "distance_km")
        .withColumn(
            "cost_per_km", (col("fuel_cost") + col("driver_cost")) / col("distance_km")
        )
    )
