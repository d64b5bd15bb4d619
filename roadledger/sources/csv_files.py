"""Read and write CSV files with a header row and RFC 4180 quoting."""

from collections.abc import Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import bool_or, col, lit, regexp_count
from pyspark.sql.types import StructField, StructType

from roadledger.functions.times import parse_event_time
from roadledger.schemas import TIMESTAMP
from roadledger.sources import files

CSV_OPTIONS = {"header": "true", "escape": '"', "timeZone": "UTC"}

# A multiline CSV file is not splittable and is read by a single task, so limit the output file size.
ROWS_PER_FILE = 2_000_000
LARGE_FILE_BYTES = 256 * 2**20


def _reader(
    spark: SparkSession, path: str | list[str], multiline: bool
) -> DataFrameReader:
    """Build a reader that keeps large files splittable unless the input contains quoted line breaks."""
    paths = path if isinstance(path, list) else [path]
    if multiline and any(
        files.get_max_file_size(spark, input_path) > LARGE_FILE_BYTES
        for input_path in paths
    ):
        multiline = (
            not spark.read.text(path)
            .filter(regexp_count("value", lit('"')) % 2 == 1)
            .isEmpty()
        )
    return spark.read.options(**CSV_OPTIONS, multiLine=multiline)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    *,
    older_header: Sequence[str] | None = None,
    multiline: bool = False,
    base_path: str | None = None,
) -> DataFrame:
    """Read CSV files, inferring the schema unless one is given. Values that fail to parse become null.

    With a schema, a header mismatch fails the read instead of loading data into the wrong columns.
    `older_header` is an additional accepted header, whose columns map to the schema by position.
    `multiline` allows quoted line breaks; if there are any, each file is read by a single task.
    `base_path` is the root for partition discovery: `<column>=<value>` folders populate the matching columns.
    """
    reader = _reader(spark, path, multiline)
    if base_path:
        reader = reader.option("basePath", base_path)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    if older_header is None:
        return reader.csv(path, schema, enforceSchema=False)
    lines = spark.read.options(**({"basePath": base_path} if base_path else {})).text(
        path
    )
    header = [name for name in schema.names if name not in lines.columns]
    _validate_header(lines, [header, older_header])
    return reader.csv(path, schema, enforceSchema=True)


def read_csv_columns(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = False
) -> DataFrame:
    """Read the schema's columns by name, allowing a different column order and extra columns."""
    raw_df = _reader(spark, path, multiline).csv(path, enforceSchema=False)
    if missing := set(schema.names).difference(map(str.lower, raw_df.columns)):
        raise ValueError(f"The header of {path} lacks {sorted(missing)}.")

    def parse_field(field: StructField) -> Column:
        # A cast would interpret timestamps without an offset in the session time zone.
        value = col(field.name)
        return (
            parse_event_time(value)
            if field.dataType == TIMESTAMP
            else value.try_cast(field.dataType)
        )

    return raw_df.select(*(parse_field(field).alias(field.name) for field in schema))


def _validate_header(lines: DataFrame, headers: Sequence[Sequence[str]]) -> None:
    accepted = [",".join(header) for header in headers]
    header_patterns = (",".join(f'"?{name}"?' for name in header) for header in headers)
    is_header = col("value").rlike(f"(?i)^\ufeff?({'|'.join(header_patterns)})$")
    invalid_file = (
        lines.filter(col("_metadata.file_block_start") == 0)
        .groupBy(col("_metadata.file_path").alias("file"))
        .agg(bool_or(is_header).alias("has_header"))
        .filter(~col("has_header"))
        .first()
    )
    if invalid_file:
        raise ValueError(f"{invalid_file.file} has none of the headers {accepted}.")


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Build a writer that overwrites its target, preserves whitespace and writes nulls as empty fields."""
    return (
        df.write.format("csv")
        .mode("overwrite")
        .options(
            **CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
        .option("maxRecordsPerFile", ROWS_PER_FILE)
    )
