"""Transformations of the vehicle registry, which arrives as a full daily snapshot."""

import string
from collections.abc import Mapping
from datetime import date
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    translate,
    trim,
    when,
)

from roadledger.operators.joins import lookup_join
from roadledger.operators.ranking import deduplicate_by_key
from roadledger.schemas import DATE, schema
from roadledger.sources.tables import collect_distinct_dates, local_table

ATTRIBUTE_COLUMNS = ("model", "mfg_year", "fuel_type")


def _deduplicate_vehicles(registry: DataFrame, *keys: str) -> DataFrame:
    valid_df = registry.filter(isnotnull("vin"))
    return deduplicate_by_key(
        valid_df, ["vin", *keys], [asc_nulls_last(name) for name in ATTRIBUTE_COLUMNS]
    )


def get_current_vehicles(registry: DataFrame) -> DataFrame:
    """Return the latest snapshot deduplicated by VIN, keeping the row whose attributes sort first."""
    return _deduplicate_vehicles(
        registry.filter(col("dt") == registry.agg(F.max("dt")).scalar())
    )


def _with_model(vehicles: DataFrame, models: DataFrame, *extra_cols: str) -> DataFrame:
    joined = lookup_join(
        vehicles, models.withColumnRenamed("fuel_type", "model_fuel"), ["model"]
    )
    fuel_type = coalesce("fuel_type", "model_fuel").alias("fuel_type")
    return joined.select("vin", "model", "mfg_year", fuel_type, *extra_cols)


def enrich_registry(registry: DataFrame, models: DataFrame) -> DataFrame:
    """Enrich current vehicles with their model's `baseline_kmpl`, filling null fuel types from the model."""
    return _with_model(get_current_vehicles(registry), models, "baseline_kmpl")


def forward_fill_snapshots(
    registry: DataFrame, models: DataFrame, snapshot_dates: Mapping[date, date]
) -> DataFrame:
    """Return enriched vehicles for each date (`dt`), using the snapshot that `snapshot_dates` maps it to."""
    vehicles = _deduplicate_vehicles(
        registry.filter(col("dt").isin(set(snapshot_dates.values()))), "dt"
    )
    date_mapping = local_table(
        registry.sparkSession, snapshot_dates.items(), schema(day=DATE, dt=DATE)
    )
    return _with_model(
        vehicles.join(date_mapping, "dt"), models, "day"
    ).withColumnRenamed("day", "dt")


def registry_history(registry: DataFrame) -> DataFrame:
    """Build an SCD Type 2 vehicle dimension with one row per run of snapshots in which a vehicle is unchanged.

    `valid_to` is the date of the first snapshot after the run, and `end_reason` records whether the vehicle
    was 'changed' or 'removed' in it. A day without a snapshot does not close a version.
    """
    dates = collect_distinct_dates(registry, "dt")
    calendar = local_table(
        registry.sparkSession,
        zip_longest(dates, dates[1:]),
        schema(dt=DATE, next_dt=DATE),
    )
    snapshots = lookup_join(
        _deduplicate_vehicles(registry, "dt"), calendar, ["dt"], "inner"
    )

    window = Window.partitionBy("vin").orderBy("dt")
    attributes = struct(*ATTRIBUTE_COLUMNS)
    is_unchanged = (lag("next_dt").over(window) == col("dt")) & (
        lag(attributes).over(window) == attributes
    )
    versions = (
        snapshots.withColumn("opens", ~coalesce(is_unchanged, lit(False)))
        .withColumn("run", count_if("opens").over(window))
        .groupBy("vin", "run", *ATTRIBUTE_COLUMNS)
        .agg(F.min("dt").alias("valid_from"), max_by("next_dt", "dt").alias("valid_to"))
    )
    next_valid_from = lead("valid_from").over(Window.partitionBy("vin").orderBy("run"))
    end_reason = when(next_valid_from == col("valid_to"), "changed").when(
        isnotnull("valid_to"), "removed"
    )
    return versions.withColumn("end_reason", end_reason).drop("run")


def _normalize_vin(vin_col: str) -> Column:
    return translate(
        trim(vin_col), string.ascii_lowercase, string.ascii_uppercase
    ).alias("spelling")


def orphan_vins(registry: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Find the `vin` values in each source that have no match in any registry snapshot, including nulls.

    `suggested_vin` is the lowest registered VIN that matches after trimming and ASCII case normalization.
    """
    registered_vins = registry.select("vin").distinct()
    suggestions = registered_vins.groupBy(_normalize_vin("vin")).agg(
        F.min("vin").alias("suggested_vin")
    )
    source_vins = (
        df.select(lit(name).alias("source_table"), "vin")
        for name, df in sources.items()
    )
    orphans = (
        reduce(DataFrame.union, source_vins)
        .groupBy("source_table", "vin")
        .agg(count("*").alias("row_count"))
        .join(registered_vins, "vin", "left_anti")
        .select("source_table", "vin", "row_count", _normalize_vin("vin"))
    )
    return lookup_join(orphans, suggestions, ["spelling"]).drop("spelling")
