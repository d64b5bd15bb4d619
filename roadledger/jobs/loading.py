"""Jobs that load source files into the Parquet tables used by the reports."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp, lit

from roadledger.concurrency import run_concurrently
from roadledger.functions.times import utc_date
from roadledger.schemas import ASSIGNMENT_FILE_SCHEMA, TABLE_SCHEMAS
from roadledger.sources import landing
from roadledger.sources.csv_files import read_csv_columns
from roadledger.sources.partitioned import PartitionedTable
from roadledger.sources.scratch import materialize
from roadledger.sources.tables import table_path
from roadledger.sources.targets import Target, overwrite_table
from roadledger.sources.zone_files import read_zones

PLAIN_CSV_TABLES = ("fuel_receipts", "trip_sheets", "vehicle_models", "vehicle_state")

log = logging.getLogger(__name__)


def load_landed_files(
    spark: SparkSession, root: str, data_dir: str, days: list[date] | None = None
) -> DataFrame:
    """Incrementally load new landing partitions and return the row count per table and day.

    If `days` is given, reload those days instead, e.g. after their files were corrected. The tables are
    partitioned by `dt`, so reports on the latest snapshot or the newest files scan only those partitions.
    """

    def load_asset(asset: str) -> DataFrame:
        name = landing.TABLE_NAMES[asset]
        table = PartitionedTable.open(
            spark, table_path(data_dir, name), TABLE_SCHEMAS[name], "dt"
        )
        landed = set(landing.list_landed_days(spark, root, asset))
        to_load = (
            landed.intersection(days)
            if days
            else landed.difference(map(date.fromisoformat, table.partitions()))
        )
        table.replace(
            set(map(str, to_load)), landing.read_days(spark, root, asset, to_load)
        )
        log.info("table=%s loaded_days=%d", name, len(to_load))
        return (
            table.read()
            .groupBy(lit(name).alias("table_name"), "dt")
            .agg(count("*").alias("row_count"))
        )

    return reduce(
        DataFrame.union, run_concurrently(spark, load_asset, landing.TABLE_NAMES)
    )


def load_table(
    spark: SparkSession, path: str, data_dir: str, name: str, multiline: bool = False
) -> DataFrame:
    """Replace a table that arrives whole: `restricted_zones` by the zone file, any other by CSV files.

    The assignment file does not say when its rows were added, so all of them count as added today.
    """
    if name == "restricted_zones":
        df = read_zones(spark, path)
    elif name == "vehicle_assignments":
        assignments = read_csv_columns(
            spark, path, ASSIGNMENT_FILE_SCHEMA, multiline=multiline
        )
        df = assignments.withColumn("dt", utc_date(current_timestamp()))
    elif name in PLAIN_CSV_TABLES:
        df = read_csv_columns(spark, path, TABLE_SCHEMAS[name], multiline=multiline)
    else:
        raise ValueError(f"{name} is not a table that arrives whole.")
    # Materialize first so that a malformed file fails the job before the table is overwritten.
    return overwrite_table(materialize(df), Target(table_path(data_dir, name)))
