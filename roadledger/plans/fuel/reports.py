"""Fuel reports built from a directory of fleet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.slices import noting_sizes
from roadledger.periods import QUARTER_END, QUARTER_START
from roadledger.plans.assignments.reports import daily_roster, feed_history
from roadledger.plans.fleet.reports import enrich_registry
from roadledger.plans.fuel import audits, mileage, purchases
from roadledger.plans.fuel.mileage import POOR_MILEAGE_RATIO
from roadledger.plans.tracks.reports import track_steps
from roadledger.sources.tables import read_table


def fuel_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fill with its km per litre and the distance since the previous fill."""
    return mileage.fuel_efficiency(
        read_table(spark, data_dir, "fuel_transactions")
    ).drop("slice")


def _load_flagged_fills(
    spark: SparkSession, data_dir: str, min_ratio: float
) -> DataFrame:
    efficiency = mileage.fuel_efficiency(
        read_table(spark, data_dir, "fuel_transactions")
    )
    return mileage.flag_fuel_outliers(
        efficiency, enrich_registry(spark, data_dir), min_ratio
    )


def fuel_outliers(
    spark: SparkSession, data_dir: str, min_ratio: float = POOR_MILEAGE_RATIO
) -> DataFrame:
    """Return all fills, flagging those with mileage below `min_ratio` times the model's baseline."""
    columns = (
        "transaction_id",
        "vin",
        "fill_time",
        "model",
        "kmpl",
        "baseline_kmpl",
        "is_outlier",
    )
    return _load_flagged_fills(spark, data_dir, min_ratio).select(*columns)


def fuel_outlier_streaks(
    spark: SparkSession, data_dir: str, min_ratio: float = POOR_MILEAGE_RATIO
) -> DataFrame:
    """Find streaks of three or more consecutive outlier fills, which suggest a leak or theft."""
    return mileage.fuel_outlier_streaks(_load_flagged_fills(spark, data_dir, min_ratio))


def model_efficiency_monthly(
    spark: SparkSession, data_dir: str, min_ratio: float = POOR_MILEAGE_RATIO
) -> DataFrame:
    """Compare each model's measured monthly mileage with its baseline."""
    return mileage.model_efficiency_monthly(
        _load_flagged_fills(spark, data_dir, min_ratio)
    )


def driver_fuel_waste(
    spark: SparkSession, data_dir: str, min_ratio: float = POOR_MILEAGE_RATIO
) -> DataFrame:
    """Aggregate outlier fills and excess litres per driver."""
    return mileage.driver_fuel_waste(
        _load_flagged_fills(spark, data_dir, min_ratio), feed_history(spark, data_dir)
    )


def fuel_transaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double charges, reused transaction IDs, invalid fuel quantities and odometer rollbacks."""
    return audits.fuel_transaction_audit(
        read_table(spark, data_dir, "fuel_transactions")
    )


def gps_odometer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's ratio of GPS distance to odometer distance."""
    with noting_sizes() as sizes:
        efficiency = fuel_efficiency(spark, data_dir)
        steps = track_steps(spark, data_dir)
    return audits.gps_odometer_check(efficiency, steps, sizes)


def fuel_price_outliers(
    spark: SparkSession, data_dir: str, markup: float = purchases.MAX_PRICE_MARKUP
) -> DataFrame:
    """Return receipts whose price per litre exceeds `markup` times the fleet's daily median."""
    return purchases.fuel_price_outliers(
        read_table(spark, data_dir, "fuel_receipts"), markup
    )


def vehicle_operating_cost(
    spark: SparkSession,
    data_dir: str,
    first_day: date = QUARTER_START,
    last_day: date = QUARTER_END,
) -> DataFrame:
    """Compute each vehicle's monthly operating cost per kilometre. Driver costs cover only the given period."""
    roster = daily_roster(spark, data_dir, first_day, last_day)
    return purchases.vehicle_operating_cost(
        read_table(spark, data_dir, "fuel_receipts"), roster
    )
