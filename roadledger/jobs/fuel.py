"""Batch jobs for fuel data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadledger.functions.times import format_utc
from roadledger.plans.fuel.odometers import repair_odometers
from roadledger.plans.fuel.purchases import conform_fuel, odometer_readings
from roadledger.schemas import FUEL_FILE_SCHEMA, RECEIPT_FILE_SCHEMA
from roadledger.sources import landing
from roadledger.sources.csv_files import read_csv
from roadledger.sources.scratch import create_scratch_folder
from roadledger.sources.tables import read_table, read_tables
from roadledger.sources.targets import Target, resolve_target, overwrite_table


def unite_fuel(
    spark: SparkSession,
    card_csv: str,
    receipt_csv: str,
    target: Target,
    multiline: bool = False,
) -> DataFrame:
    """Overwrite the unified fuel table with the card transactions and the legacy receipts."""
    cards = read_csv(
        spark, card_csv, FUEL_FILE_SCHEMA, multiline=multiline
    ).withColumnRenamed("timestamp", "fill_time")
    receipts = read_csv(spark, receipt_csv, RECEIPT_FILE_SCHEMA, multiline=multiline)
    return overwrite_table(conform_fuel(cards, receipts), target)


def land_fuel_files(
    spark: SparkSession, data_dir: str, root: str | None = None, day: date | None = None
) -> DataFrame:
    """Write the fuel table to the landing zone, or overwrite only `day`, and return all landed rows."""
    root = root or create_scratch_folder(spark, "landing")
    fuel = read_table(spark, data_dir, "fuel_transactions")
    if day:
        landing.land_partition(fuel.filter(col("dt") == day), root, landing.FUEL, day)
    else:
        landing.land_by_day(fuel, root, landing.FUEL)
    return landing.read_landed(spark, root, landing.FUEL).select(
        "dt",
        "transaction_id",
        "vin",
        "fuel_liters",
        "odometer_reading",
        format_utc("fill_time").alias("time_text"),
    )


def build_repaired_odometers(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Overwrite the odometer table with all readings, adding an estimate for each mistyped one."""
    readings = odometer_readings(
        *read_tables(spark, data_dir, "fuel_transactions", "fuel_receipts")
    )
    return overwrite_table(repair_odometers(readings), resolve_target(spark, target))
