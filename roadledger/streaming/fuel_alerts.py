"""Incrementally update poor-mileage alerts as fuel files land or are redelivered."""

import json
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    expr,
    inline,
    lag,
    lit,
    pmod,
    regexp_extract,
    struct,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from roadledger.concurrency import run_concurrently
from roadledger.functions.times import utc_date
from roadledger.operators.joins import lookup_join
from roadledger.plans.fleet.reports import enrich_registry
from roadledger.plans.fuel import mileage
from roadledger.plans.fuel.mileage import FILL_COLUMNS, FILL_ORDER
from roadledger.schemas import (
    BINARY,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
    schema,
)
from roadledger.sources import files, landing
from roadledger.sources.changes import ChangeLog
from roadledger.sources.scratch import materialize, materialize_with_metrics
from roadledger.sources.targets import Target, overwrite_table
from roadledger.streaming.sinks import WITHOUT_PAUSE, for_each_batch, run_stream

VEHICLE_MONTH_KEYS = ["vin", "fill_month"]
VEHICLE_BUCKETS = 4

_BINARY_FILE_SCHEMA = schema(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BINARY
)
_LANDED_FILL_SCHEMA = schema(TABLE_SCHEMAS["fuel_transactions"], fill_month=DATE)
_FILL_SORT_KEY_SCHEMA = schema(
    **{name: _LANDED_FILL_SCHEMA[name].dataType for name in FILL_ORDER.order}
)
_MONTH_BOUNDS_SCHEMA = schema(
    vin=STRING,
    fill_month=DATE,
    first=_FILL_SORT_KEY_SCHEMA,
    last=_FILL_SORT_KEY_SCHEMA,
    bucket=INT,
)
_ALERT_SCHEMA = schema(
    _FILL_SORT_KEY_SCHEMA,
    vin=STRING,
    fill_month=DATE,
    kmpl=DOUBLE,
    baseline_kmpl=DOUBLE,
)


def watch_fuel(
    spark: SparkSession,
    root: str,
    data_dir: str,
    output: str,
    checkpoint: str,
    min_ratio: float = mileage.POOR_MILEAGE_RATIO,
    files_per_batch: int | None = None,
    trigger: str = WITHOUT_PAUSE,
) -> DataFrame:
    """Keep the poor-mileage alert table in sync with the landed fuel files.

    A new file triggers a reload of its entire date partition, so a day can be appended to, corrected or emptied.
    Files that are overwritten in place or deleted also trigger a reload, and are detected at startup and then
    within a minute. Each batch recomputes alerts only for the changed vehicle-months and the first fill after
    each. The vehicle registry and models are read once at startup.
    """
    vehicles = materialize(enrich_registry(spark, data_dir))
    alerts_table = ChangeLog.open(
        spark, output, _ALERT_SCHEMA, "fill_month", *FILL_COLUMNS
    )
    fills_by_day = ChangeLog.open(
        spark,
        files.join(checkpoint, "fills-by-day"),
        _LANDED_FILL_SCHEMA,
        "dt",
        *FILL_COLUMNS,
    )
    fills_by_month = ChangeLog.open(
        spark,
        files.join(checkpoint, "fills-by-month"),
        _LANDED_FILL_SCHEMA,
        "fill_month",
        "dt",
        *FILL_COLUMNS,
    )
    bounds_table = ChangeLog.open(
        spark,
        files.join(checkpoint, "month-ends"),
        _MONTH_BOUNDS_SCHEMA,
        "bucket",
        *VEHICLE_MONTH_KEYS,
    )
    snapshot = Target(files.join(checkpoint, "reloaded"))
    marker_root = files.join(checkpoint, "reminders")

    def write_reload_markers() -> None:
        # Spark's file source only detects new paths, so write a marker per changed day to an internal landing area.
        last_reload = _read_last_reload(spark, snapshot)
        for day in _find_changed_days(last_reload, _get_day_versions(spark, root)):
            marker_dir = landing.asset_folder(
                marker_root, landing.FUEL, date.fromisoformat(day)
            )
            files.write_marker(
                spark, files.join(marker_dir, f"after-batch-{last_reload['batch_id']}")
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days, current_fills = _reload_fills(
            batch_df, root, fills_by_day, snapshot, batch_id
        )
        fills_by_day.compact(days, batch_id)
        previous_fills = fills_by_day.read(days, batch_id)
        changed_fills = (
            previous_fills.unionByName(current_fills)
            .groupBy(*_LANDED_FILL_SCHEMA.names)
            .count()
            .filter("count = 1")
        )
        changed_keys, changed_months = _materialize_with_months(
            changed_fills.select(*VEHICLE_MONTH_KEYS).distinct()
        )
        if not changed_months:
            return
        fills_by_month.compact(changed_months, batch_id)
        run_concurrently(
            spark,
            lambda table: table.revise(previous_fills, current_fills, batch_id),
            [fills_by_day, fills_by_month],
        )

        fills = materialize(
            fills_by_month.read(changed_months, among=changed_keys).drop("dt")
        )
        month_bounds, affected_months = _materialize_with_months(
            _update_month_bounds(bounds_table, changed_keys, fills, batch_id),
            "is_changed OR follows",
        )
        boundary_fills = month_bounds.filter("NOT is_changed").select(
            *VEHICLE_MONTH_KEYS, inline(array("first", "last"))
        )
        flagged_fills = mileage.flag_fuel_outliers(
            mileage.fuel_efficiency(fills.unionByName(boundary_fills)),
            vehicles,
            min_ratio,
        )

        def filter_affected_alerts(df: DataFrame) -> DataFrame:
            is_first_in_month = col("first") == struct(*_FILL_SORT_KEY_SCHEMA.names)
            joined_df = lookup_join(df, month_bounds, VEHICLE_MONTH_KEYS, "inner")
            return joined_df.filter(
                col("is_changed") | (col("follows") & is_first_in_month)
            ).select(*_ALERT_SCHEMA.names)

        alerts_table.compact(affected_months, batch_id)
        existing_alerts = alerts_table.read(
            affected_months, batch_id, among=month_bounds.select(*VEHICLE_MONTH_KEYS)
        )
        alerts_table.revise(
            filter_affected_alerts(existing_alerts),
            filter_affected_alerts(
                _with_fill_month(flagged_fills.filter("is_outlier"))
            ),
            batch_id,
        )

    files.write_marker(
        spark, files.join(landing.asset_folder(marker_root, landing.FUEL), "_WATCHED")
    )
    write_reload_markers()
    landed_files = _list_fuel_files(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch or 2**31 - 1),
        root,
    )
    days_to_reload = landed_files.union(
        _list_fuel_files(spark.readStream, marker_root)
    ).select("dt")
    run_stream(
        for_each_batch(days_to_reload, process_batch),
        checkpoint,
        trigger,
        meanwhile=write_reload_markers,
    )
    return alerts_table.read().select(
        "transaction_id", "vin", "fill_time", "kmpl", "baseline_kmpl"
    )


def _list_fuel_files(
    reader: DataFrameReader | DataStreamReader, root: str
) -> DataFrame:
    """List each landed file's `dt` string and a `version` hash that changes on rewrite, reading only metadata."""
    files_df = reader.load(
        landing.asset_folder(root, landing.FUEL),
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
    )
    day = regexp_extract("path", r"/dt=([\d-]+)/[^/]+$", 1).alias("dt")
    return files_df.select(
        day, xxhash64("path", "length", "modificationTime").alias("version")
    ).filter("dt <> ''")


def _get_day_versions(spark: SparkSession, root: str) -> dict[str, int]:
    return dict(
        _list_fuel_files(spark.read, root)
        .groupBy("dt")
        .agg(bit_xor("version"))
        .collect()
    )


def _read_last_reload(spark: SparkSession, snapshot: Target) -> dict:
    """Return the latest `batch_id`, the `days` it reloaded, and the last-read `versions` of all days."""
    return json.loads(
        files.read_marker(spark, f"{snapshot.path}.json")
        or '{"batch_id": -1, "versions": {}}'
    )


def _find_changed_days(last_reload: dict, current_versions: dict[str, int]) -> set[str]:
    return {
        day
        for day, version in last_reload["versions"].items()
        if current_versions.get(day) != version
    }


def _with_fill_month(fills: DataFrame) -> DataFrame:
    return fills.withColumn("fill_month", trunc(utc_date("fill_time"), "month"))


def _materialize_with_months(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, list[str]]:
    """Materialize `df` and return it with the distinct months of the rows matching `condition`."""
    months = collect_set(when(expr(condition), col("fill_month").cast("string")))
    materialized_df, metrics = materialize_with_metrics(df, months=months)
    return materialized_df, metrics["months"]


def _reload_fills(
    batch_df: DataFrame,
    root: str,
    fills_by_day: ChangeLog,
    snapshot: Target,
    batch_id: int,
) -> tuple[list[str], DataFrame]:
    """Return the days to reload and their distinct fills. A retried batch reuses its snapshot, ignoring newer files."""
    spark = batch_df.sparkSession
    last_reload = _read_last_reload(spark, snapshot)
    if last_reload["batch_id"] != batch_id:
        current_versions = _get_day_versions(spark, root)
        days = {row.dt for row in batch_df.distinct().collect()} | _find_changed_days(
            last_reload, current_versions
        )
        available_days = set(map(date.fromisoformat, days)).intersection(
            landing.list_landed_days(spark, root, landing.FUEL)
        )
        valid_fills = landing.read_days(
            spark, root, landing.FUEL, available_days
        ).dropna(subset=["vin", "fill_time"])
        overwrite_table(_with_fill_month(valid_fills).distinct(), snapshot)
        versions = last_reload["versions"] | {
            day: current_versions.get(day) for day in days
        }
        last_reload = {"batch_id": batch_id, "days": sorted(days), "versions": versions}
        files.write_marker(spark, f"{snapshot.path}.json", json.dumps(last_reload))
    return last_reload["days"], snapshot.read(spark, _LANDED_FILL_SCHEMA)


def _update_month_bounds(
    bounds_table: ChangeLog, changed_keys: DataFrame, fills: DataFrame, batch_id: int
) -> DataFrame:
    """Update the `first` and `last` fill of each changed vehicle-month, and return all bounds for those vehicles.

    `is_changed` flags the changed months, and `follows` flags the vehicle's next month after each of them.
    """
    sort_key = struct(*_FILL_SORT_KEY_SCHEMA.names)
    bucket = pmod(F.hash("vin"), lit(VEHICLE_BUCKETS))
    new_bounds = fills.groupBy(*VEHICLE_MONTH_KEYS).agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    bounds_table.compact(bounds_table.table.partitions(), batch_id)
    bounds_table.revise(
        bounds_table.read(before=batch_id, among=changed_keys),
        new_bounds.withColumn("bucket", bucket),
        batch_id,
    )
    change_flags = changed_keys.withColumn("is_changed", lit(True))
    month_bounds = (
        bounds_table.read(among=changed_keys.select("vin"))
        .join(change_flags, VEHICLE_MONTH_KEYS, "full")
        .fillna(False)
    )
    return month_bounds.withColumn(
        "follows",
        lag("is_changed").over(Window.partitionBy("vin").orderBy("fill_month")),
    )
