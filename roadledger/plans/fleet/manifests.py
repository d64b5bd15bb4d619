"""Daily completeness and ingestion latency of landed data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    dayofyear,
    explode,
    isnotnull,
    lit,
)

from roadledger.functions.times import date_sequence, from_epoch, parse_date, utc_date
from roadledger.sources.landing import FUEL, MAINTENANCE, REGISTRY
from roadledger.sources.scratch import materialize


def landing_manifest(assets: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per asset for every date from the first landing to the last, and flag missing files.

    Registry and fuel files are expected daily after their first delivery, and maintenance files on 1 January.
    Assignment files land only when a driver changes, so they are never flagged as missing.
    """
    tagged_dfs = (
        df.select(lit(asset).alias("asset"), "dt") for asset, df in assets.items()
    )
    counts = materialize(
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("asset", "dt")
        .agg(count("*").alias("row_count"))
    )
    calendar = counts.agg(date_sequence(F.min("dt"), F.max("dt")).alias("days"))
    date_spine = calendar.select(explode("days").alias("dt")).withColumn(
        "asset", explode(lit(list(assets)))
    )

    has_started = F.max("row_count").over(Window.partitionBy("asset").orderBy("dt")) > 0
    asset = col("asset")
    is_expected = (asset.isin(REGISTRY, FUEL) & has_started) | (
        (asset == MAINTENANCE) & (dayofyear("dt") == 1)
    )
    manifest = date_spine.join(counts, ["asset", "dt"], "left").fillna({"row_count": 0})
    return manifest.withColumn("is_missing", is_expected & (col("row_count") == 0))


def landing_delays(
    assignments: DataFrame, feed: DataFrame, fuel: DataFrame
) -> DataFrame:
    """Count each table's rows by days between event date and landing date, with the cumulative share landed.

    Shows how many days a report must be delayed or backfilled to be complete. Undated rows are excluded.
    """
    sources = {
        "vehicle_assignments": (assignments, parse_date(col("assignment_date"))),
        "assignment_feed": (
            feed,
            utc_date(from_epoch(coalesce("end_timestamp", "start_timestamp"))),
        ),
        "fuel_transactions": (fuel, utc_date("fill_time")),
    }
    delays = (
        df.select(
            lit(name).alias("source_table"),
            datediff("dt", event_date).alias("days_late"),
        )
        for name, (df, event_date) in sources.items()
    )
    window = Window.partitionBy("source_table")
    cumulative_share = F.sum("row_count").over(window.orderBy("days_late")) / F.sum(
        "row_count"
    ).over(window)
    return (
        reduce(DataFrame.union, delays)
        .filter(isnotnull("days_late"))
        .groupBy("source_table", "days_late")
        .agg(count("*").alias("row_count"))
        .withColumn("share_landed", cumulative_share)
    )
