"""Read and write the restricted-zone file: a JSON array of bounding boxes whose order sets precedence on overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    ltrim,
    posexplode,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from roadledger.schemas import BOOLEAN, STRING, ZONE_SCHEMA, schema
from roadledger.sources import files
from roadledger.sources.scratch import materialize_with_count, create_scratch_folder
from roadledger.sources.tables import read_table_at


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone file, adding each zone's zero-based array index as `zone_order`.

    Raise ValueError unless the file contains exactly one JSON array of zones, which may be empty.
    Accepting a partially parsed file would silently disable zone alerts.
    """
    raw_df = spark.read.text(path, wholetext=True)
    if len(raw_df.inputFiles()) > 1:
        raise ValueError(
            f"{path} holds several files, so the order of its zones is undefined."
        )
    # The parser stops after the first JSON value. Wrapping the text in an object forces it to parse the whole file.
    wrapped_json = concat(
        lit('{"values": ['), ltrim("value", lit("\ufeff")), lit('], "is_whole": true}')
    )
    wrapper_schema = schema(
        values=ArrayType(ArrayType(ZONE_SCHEMA)), is_whole=BOOLEAN, fault=STRING
    )
    parsed_df = raw_df.select(
        inline(
            array(
                from_json(
                    wrapped_json, wrapper_schema, {"columnNameOfCorruptRecord": "fault"}
                )
            )
        )
    )
    valid_df = parsed_df.filter(
        "is_whole AND fault IS NULL AND size(values) = 1"
    ).select(get("values", 0).alias("zones"))
    zone_arrays, count = materialize_with_count(valid_df.filter(isnotnull("zones")))
    if not count:
        raise ValueError(f"{path} is not one JSON array of zones.")
    indexed_zones = zone_arrays.select(posexplode("zones").alias("position", "zone"))
    return indexed_zones.select(
        col("position").cast("long").alias("zone_order"), "zone.*"
    )


def load_zones(spark: SparkSession, path: str) -> DataFrame:
    """Load zones from a `.parquet` table with a `zone_order` column, or from a JSON zone file."""
    if str(path).rstrip("/").endswith(".parquet"):
        return read_table_at(spark, path, "restricted_zones")
    return read_zones(spark, path)


def write_zones(zones: DataFrame, path: str) -> None:
    """Write or overwrite a single zone file at exactly `path`, one zone per line, sorted by `zone_order`."""
    spark = zones.sparkSession
    zone_json = to_json(struct(*ZONE_SCHEMA.names), {"ignoreNullFields": "false"})
    is_last = col("zone_order") == zones.agg(F.max("zone_order")).scalar()
    entries = zones.select(
        lit(1).alias("section"),
        "zone_order",
        concat(lit("  "), zone_json, when(is_last, "").otherwise(",")).alias("line"),
    )
    brackets = spark.sql("VALUES (0, 0L, '['), (2, 0L, ']')")
    # The output must be a single file, so write all lines from one partition.
    lines = (
        entries.union(brackets)
        .repartition(1)
        .sortWithinPartitions("section", "zone_order")
    )
    staging_dir = create_scratch_folder(spark, "zones")
    lines.select("line").write.mode("append").text(staging_dir)
    (part_file,) = (
        name
        for name in files.list_child_names(spark, staging_dir)
        if name.startswith("part-")
    )
    files.copy_file(spark, files.join(staging_dir, part_file), path)
