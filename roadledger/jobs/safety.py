"""Batch jobs for restricted zones and the violation fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, struct

from roadledger.functions.times import on_days, utc_date
from roadledger.operators.joins import lookup_join
from roadledger.plans.safety import dashboards
from roadledger.plans.safety.violations import (
    FACT_READING_COLUMNS,
    SPEED_LIMIT_KMPH,
    flag_events,
    build_violation_facts,
    deduplicate_facts,
)
from roadledger.plans.safety.zones import audit_zones
from roadledger.schemas import ARCHIVED_FACT_SCHEMA
from roadledger.sources.partitioned import (
    PartitionedTable,
    finish_interrupted_rewrite,
    replace_event_days,
)
from roadledger.sources.scratch import materialize
from roadledger.sources.tables import read_table_at, read_tables, table_path
from roadledger.sources.targets import (
    Target,
    append_table,
    resolve_target,
    overwrite_partitions,
)
from roadledger.sources.zone_files import load_zones, read_zones

SMALL_FILE_BYTES = 8 * 2**20


def check_zone_file(spark: SparkSession, zone_file: str) -> DataFrame:
    """List the zones in a file, flagging rectangles that are invalid, overlap earlier ones or are shadowed by one."""
    return audit_zones(materialize(read_zones(spark, zone_file))).withColumnRenamed(
        "zone_order", "file_position"
    )


def build_dated_facts(
    pings: DataFrame, zones: DataFrame, limit: float = SPEED_LIMIT_KMPH
) -> DataFrame:
    """Build violation facts from archived pings and add the `event_date` partition column."""
    facts = build_violation_facts(flag_events(pings, zones, limit), "ping_id")
    return facts.withColumn("event_date", utc_date("event_timestamp"))


def backfill_violations(
    spark: SparkSession,
    archive: str,
    zones: str,
    target: Target,
    limit: float = SPEED_LIMIT_KMPH,
    days: list[date] | None = None,
    append: bool = False,
) -> DataFrame:
    """Overwrite or append to the fact table with the violations found in a Parquet ping archive.

    If `days` is given, only those event dates are read and written.
    """
    pings = read_table_at(spark, archive, "gps_pings").filter(on_days("event_ts", days))
    facts = build_dated_facts(pings, load_zones(spark, zones), limit)
    if append:
        finish_interrupted_rewrite(facts, target)
        append_table(facts, target, ["event_date"])
    else:
        replace_event_days(facts, target, days)
    return target.read(spark, ARCHIVED_FACT_SCHEMA).drop("event_date")


def rebuild_violation_facts(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Backfill the fact table from the ping and zone tables in `data_dir`."""
    archive, zones = (
        table_path(data_dir, name) for name in ("gps_pings", "restricted_zones")
    )
    return backfill_violations(spark, archive, zones, resolve_target(spark, target))


def compact_violations(
    spark: SparkSession, table: str, days: list[date] | None = None
) -> DataFrame:
    """Deduplicate and compact the fact partitions that have duplicates or multiple small files.

    If `days` is given, only those partitions are checked. Returns the row counts per day before and after.
    """
    facts = PartitionedTable.open(spark, table, ARCHIVED_FACT_SCHEMA, "event_date")
    partitions = set(map(str, days)) if days else None
    counts_before = materialize(
        facts.read(partitions)
        .groupBy("event_date")
        .agg(
            count("*").alias("rows_before"),
            count_distinct(struct(*FACT_READING_COLUMNS)).alias("readings"),
        )
    )
    days_with_duplicates = facts.partitions_of(
        counts_before.filter("rows_before > readings")
    )
    days_to_rewrite = {
        *days_with_duplicates,
        *facts.fragmented(SMALL_FILE_BYTES, partitions),
    }
    facts.replace(days_to_rewrite, deduplicate_facts(facts.read(days_to_rewrite)))

    counts_after = (
        facts.read(partitions).groupBy("event_date").agg(count("*").alias("rows_after"))
    )
    counts = lookup_join(
        counts_before.drop("readings"), counts_after, ["event_date"], nulls_match=True
    )
    return counts.withColumn("rows_removed", col("rows_before") - col("rows_after"))


def count_zone_vehicles(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    days: list[date] | None = None,
) -> DataFrame:
    """Write a distinct-vehicle sketch per zone and day, then estimate daily and weekly counts from all sketches.

    If `days` is given, only pings from those days are read. Partitions from earlier runs are retained and
    still contribute to later weekly estimates.
    """
    target = resolve_target(spark, target)
    pings, zones = read_tables(spark, data_dir, "gps_pings", "restricted_zones")
    sketches = dashboards.zone_day_sketches(
        pings.filter(on_days("event_ts", days)), zones
    )
    overwrite_partitions(sketches, target, ["event_date"])
    return dashboards.zone_vehicle_estimates(target.read(spark, sketches.schema))
