"""SCD Type 2 history built from the assignment feed, where a reassignment closes one row and opens another."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, least, lit, when

from roadledger.functions.times import DAY, from_epoch, time_slot, to_epoch
from roadledger.operators.intervals import point_in_time_join
from roadledger.operators.joins import lookup_join
from roadledger.operators.sequences import with_next
from roadledger.operators.slices import Ordering, slice_and_deduplicate
from roadledger.plans.assignments.history import claim_priority_order, label_status

MAX_PUSHED_PERIODS = 16


def has_vin_and_start() -> Column:
    """Return a predicate matching feed rows with a non-null VIN and start timestamp."""
    return isnotnull("vin") & isnotnull("start_timestamp")


def _build_versions(feed: DataFrame) -> DataFrame:
    """Return one row per vehicle and start timestamp, with its `stated_end` and the vehicle's `next_start`."""
    valid = feed.filter(has_vin_and_start())
    # An assignment appears once when it opens and again, with an end timestamp, when it closes.
    grouped = valid.groupBy(
        "vin", "start_timestamp", "driver_id", "daily_rate", "region"
    )
    merged = grouped.agg(F.max("end_timestamp").alias("stated_end"))
    # Drop zero-length assignments so that deduplication cannot pick one over its same-second replacement.
    non_empty = merged.filter("stated_end IS NULL OR stated_end > start_timestamp")
    ordering = Ordering(["vin"], ["start_timestamp"])
    day = floor(col("start_timestamp") / DAY)
    deduplicated = slice_and_deduplicate(
        non_empty, ordering, day, prefer=claim_priority_order("region"), like=valid
    )
    versions = with_next(deduplicated, ordering, ["start_timestamp"])
    return versions.withColumn("next_start", col("next.start_timestamp")).drop(
        "next", "slice"
    )


def history_from_feed(feed: DataFrame) -> DataFrame:
    """Build versions in epoch seconds, each ending at the earlier of its stated end and the next start.

    A vehicle's versions never overlap but may leave gaps, and at most one is open.
    """
    end = least("stated_end", "next_start").alias("end_timestamp")
    versions = _build_versions(feed).select(
        "vin", "driver_id", "start_timestamp", end, "daily_rate", "region"
    )
    return label_status(versions, "end_timestamp")


def with_validity_timestamps(history: DataFrame) -> DataFrame:
    """Add `valid_from` and `valid_to` timestamps converted from the epoch start and end."""
    return history.withColumns(
        {
            "valid_from": from_epoch("start_timestamp"),
            "valid_to": from_epoch("end_timestamp"),
        }
    )


def rebuild_vehicle_history(feed: DataFrame, affected_vins: DataFrame) -> DataFrame:
    """Rebuild the history of the vehicles in `affected_vins` from all of their feed rows."""
    return history_from_feed(lookup_join(feed, affected_vins, ["vin"], "left_semi"))


def refresh_history(
    history: DataFrame, feed: DataFrame, updates: DataFrame
) -> DataFrame:
    """Rebuild the history of the vehicles in `updates` from the full `feed`, leaving the others unchanged.

    A late-arriving row can change any version of its vehicle, so all are recomputed to match a full rebuild.
    `rebuilt` flags the recomputed rows.
    """
    affected_vins = updates.select("vin").distinct()
    rebuilt = rebuild_vehicle_history(feed, affected_vins)
    unchanged = lookup_join(
        history.select(*rebuilt.columns), affected_vins, ["vin"], "left_anti"
    )
    return unchanged.withColumn("rebuilt", lit(False)).unionByName(
        rebuilt.withColumn("rebuilt", lit(True))
    )


def feed_continuity_audit(feed: DataFrame) -> DataFrame:
    """Return the versions whose stated end differs from the next version's start, classified in `fault`."""
    end = col("stated_end")
    next_start = col("next_start")
    fault = (
        when(end.isNull(), "never_closed")
        .when(next_start.isNull(), "no_successor")
        .when(end < next_start, "gap")
        .otherwise("overlap")
    )
    violations = _build_versions(feed).filter(~end.eqNullSafe(next_start))
    return violations.select(
        "vin", "start_timestamp", "driver_id", end, next_start, fault.alias("fault")
    )


def prune_history_for_batch(
    history: DataFrame, batch: DataFrame, time_col: str
) -> DataFrame:
    """Filter the history to versions that overlap a few date ranges covering the micro-batch.

    Ranges are split at the largest gaps between batch dates, and use simple predicates that push down to the scan.
    """
    days = sorted(
        row[0]
        for row in batch.select(time_slot(time_col, DAY) * DAY)
        .dropna()
        .distinct()
        .collect()
    )
    gaps = sorted(
        (gap for gap in pairwise(days) if gap[1] - gap[0] > DAY),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            *days[:1],
            *(bound for gap in gaps[: MAX_PUSHED_PERIODS - 1] for bound in gap),
            *days[-1:],
        ]
    )
    start = col("start_timestamp")
    end = col("end_timestamp")
    date_ranges = zip(bounds[::2], bounds[1::2], strict=True)
    predicates = (
        (start < last + DAY) & (end.isNull() | (end > first))
        for first, last in date_ranges
    )
    return history.filter(reduce(or_, predicates, lit(False)))


def with_assignment(df: DataFrame, history: DataFrame, time_col: str) -> DataFrame:
    """Add the `assigned_driver` and `region` for each row's `vin` as of `time_col`, or null if no version matches.

    Both inputs are scanned multiple times, so materialize or cache them if they are expensive to compute.
    """
    versions = history.select(
        "vin", "start_timestamp", "end_timestamp", "driver_id", "region"
    )
    joined = point_in_time_join(
        df, versions, "vin", to_epoch(time_col), "start_timestamp", "end_timestamp"
    )
    return joined.select(
        *df.columns, col("version.driver_id").alias("assigned_driver"), "version.region"
    )
