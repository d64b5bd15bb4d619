"""The landing zone: daily CSV files under `<root>/raw/<asset>/dt=<date>/`."""

import json
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count_if

from roadledger import schemas
from roadledger.functions.numbers import format_fixed_point
from roadledger.functions.times import format_utc
from roadledger.sources import files
from roadledger.sources.csv_files import csv_writer, read_csv
from roadledger.sources.tables import empty_table
from roadledger.sources.targets import rebalance_for_write

# Asset folder names.
REGISTRY = "vehicle_registry"
ASSIGNMENTS = "vehicle_assignment"
MAINTENANCE = "maintenance_schedules"
FUEL = "fuel_transactions"
ZONES = "restricted_zones"

FILE_SCHEMAS = {
    REGISTRY: schemas.REGISTRY_FILE_SCHEMA,
    ASSIGNMENTS: schemas.FEED_FILE_SCHEMA,
    MAINTENANCE: schemas.MAINTENANCE_FILE_SCHEMA,
    FUEL: schemas.FUEL_FILE_SCHEMA,
}
# The Parquet table that each asset is loaded into.
TABLE_NAMES = {
    REGISTRY: "vehicle_registry",
    ASSIGNMENTS: "assignment_feed",
    MAINTENANCE: "maintenance_schedules",
    FUEL: "fuel_transactions",
}
LEGACY_HEADERS = {
    REGISTRY: schemas.LEGACY_REGISTRY_HEADER,
    MAINTENANCE: schemas.LEGACY_MAINTENANCE_HEADER,
}

# Decimal places for numeric columns in landed files.
DECIMAL_PLACES = {"daily_rate": 2, "fuel_liters": 2, "odometer_reading": 1}

# The row count of each asset that landed on one day.
Manifest = dict[str, int]


def asset_folder(root: str, asset: str, day: date | None = None) -> str:
    """Return the path of an asset's folder, or of its partition for `day`."""
    folder = files.join(root, "raw", asset)
    return files.join(folder, f"dt={day}") if day else folder


def list_landed_days(spark: SparkSession, root: str, asset: str) -> list[date]:
    """Return an asset's partition dates in ascending order."""
    return [
        date.fromisoformat(day)
        for day in files.list_partition_values(spark, asset_folder(root, asset), "dt")
    ]


def zone_file_path(root: str) -> str:
    """Return the fixed path from which consumers read the restricted zones."""
    return files.join(asset_folder(root, ZONES), f"{ZONES}.json")


def has_landed(spark: SparkSession, root: str, asset: str, day: date) -> bool:
    """Return whether a day's partition contains a data file. An interrupted write may leave it without one."""
    return any(
        not name.startswith(("_", "."))
        for name in files.list_child_names(spark, asset_folder(root, asset, day))
    )


def land_header(spark: SparkSession, root: str, asset: str, day: date) -> None:
    """Write a header-only file for a day that has not landed."""
    path = files.join(asset_folder(root, asset, day), f"{asset}.csv")
    files.write_marker(spark, path, ",".join(FILE_SCHEMAS[asset].names))


def format_for_landing(df: DataFrame, asset: str, *extra_columns: str) -> DataFrame:
    """Apply the column order, names and string formats of the asset's files, and append `extra_columns`."""
    formatted = {
        name: format_fixed_point(col(name), places)
        for name, places in DECIMAL_PLACES.items()
    }
    formatted["timestamp"] = format_utc("fill_time")
    return df.select(
        *(formatted.get(n, col(n)).alias(n) for n in FILE_SCHEMAS[asset].names),
        *extra_columns,
    )


def land_partition(df: DataFrame, root: str, asset: str, day: date) -> None:
    """Overwrite one daily partition of an asset. Empty input produces a header-only file."""
    csv_writer(format_for_landing(df, asset)).save(asset_folder(root, asset, day))


def land_by_day(
    df: DataFrame, root: str, asset: str, days_to_count: Sequence[date] = ()
) -> dict[date, int]:
    """Overwrite the `dt` partitions present in `df` in a single write, and return row counts for `days_to_count`."""
    observation = Observation()
    counts = array(*(count_if(col("dt") == day) for day in days_to_count)).alias(
        "counts"
    )
    output_df = rebalance_for_write(format_for_landing(df, asset, "dt"), "dt").observe(
        observation, counts
    )
    csv_writer(output_df).partitionBy("dt").option(
        "partitionOverwriteMode", "dynamic"
    ).save(asset_folder(root, asset))
    return dict(zip(days_to_count, observation.get["counts"], strict=True))


def land_days(
    df: DataFrame, root: str, asset: str, days: Sequence[date], due_days: Sequence[date]
) -> dict[date, int]:
    """Overwrite the given daily partitions, and return the row count of each day that landed.

    A day without rows lands as a header-only file if it is in `due_days`. Otherwise it does not count as
    landed, and any data from a previous run is cleared.
    """
    existing_days = list_landed_days(df.sparkSession, root, asset)
    counts = land_by_day(df, root, asset, days)
    for day, count in counts.items():
        if not count and (day in due_days or day in existing_days):
            land_partition(df.limit(0), root, asset, day)
    return {day: count for day, count in counts.items() if count or day in due_days}


def write_manifest(
    spark: SparkSession, root: str, day: date, manifest: Manifest
) -> None:
    """Write the manifest of per-asset row counts for a day."""
    files.write_marker(spark, _manifest_path(root, day), json.dumps(manifest))


def read_manifest(spark: SparkSession, root: str, day: date) -> Manifest:
    """Return a day's manifest, or an empty one if none was written."""
    return json.loads(files.read_marker(spark, _manifest_path(root, day)) or "{}")


def _manifest_path(root: str, day: date) -> str:
    return files.join(root, "manifests", f"{day}.json")


def read_days(
    spark: SparkSession, root: str, asset: str, days: Iterable[date]
) -> DataFrame:
    """Read the given daily partitions with the asset's schema plus `dt`. No other partitions are scanned."""
    schema = schemas.schema(FILE_SCHEMAS[asset], dt=schemas.DATE)
    if folders := [asset_folder(root, asset, day) for day in days]:
        df = read_csv(
            spark,
            folders,
            schema,
            older_header=LEGACY_HEADERS.get(asset),
            multiline=True,
            base_path=asset_folder(root, asset),
        )
    else:
        df = empty_table(spark, schema)
    return df.withColumnRenamed("timestamp", "fill_time")


def read_landed(
    spark: SparkSession, root: str, asset: str, as_of: date = date.max
) -> DataFrame:
    """Read an asset as of a date: the latest snapshot for the registry, or all partitions to date for other assets."""
    days = [day for day in list_landed_days(spark, root, asset) if day <= as_of]
    return read_days(spark, root, asset, days[-1:] if asset == REGISTRY else days)
