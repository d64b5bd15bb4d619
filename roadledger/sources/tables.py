"""The fleet's Parquet tables, stored in a single folder as `<name>.parquet`."""

from collections.abc import Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.schemas import TABLE_SCHEMAS
from roadledger.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema from `schemas.TABLE_SCHEMAS`."""
    return read_table_at(spark, table_path(data_dir, name), name)


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table from any path, dropping partition columns that are not in its declared schema."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return df.drop(*set(df.columns).difference(TABLE_SCHEMAS[name].names))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .where("false")
        .select(lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
    )


def local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow so the plan needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return empty_table(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's sorted, distinct non-null dates. The result is bounded by the date range, not table size."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())
