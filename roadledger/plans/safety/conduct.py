"""Driver-level violation metrics, computed from the output of `flag_events`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
    xxhash64,
)

from roadledger.functions.times import DAY, HOUR, time_slot, utc_date
from roadledger.operators.joins import lookup_join
from roadledger.operators.ranking import top_k_per_key
from roadledger.operators.sequences import with_running_sum
from roadledger.operators.slices import Ordering, slice_and_deduplicate, slice_hot_keys
from roadledger.plans.assignments.feed import with_assignment
from roadledger.plans.safety.violations import filter_violations
from roadledger.sources.scratch import materialize

REPEAT_OFFENDER_THRESHOLD = 10
SAMPLE_SIZE = 5
RATE_SLICES = 4_096


def violation_attribution(flagged: DataFrame, feed_history: DataFrame) -> DataFrame:
    """Join each violation to the driver assigned at event time and compare with the tracker-reported driver."""
    violations = filter_violations(flagged).select(
        "ping_id",
        col("vehicle_id").alias("vin"),
        "event_ts",
        col("driver_id").alias("reported_driver"),
    )
    outcome = (
        when(isnull("assigned_driver"), "unassigned")
        .when(isnull("reported_driver"), "unreported")
        .when(col("assigned_driver") == col("reported_driver"), "match")
        .otherwise("mismatch")
    )
    attributed = with_assignment(
        materialize(violations), materialize(feed_history), "event_ts"
    )
    return attributed.withColumn("outcome", outcome)


def driver_safety_scorecard(flagged: DataFrame) -> DataFrame:
    """Rank drivers by weekly violation rate (violations per ping), highest first. Ties share a rank."""
    weekly_stats = materialize(
        flagged.filter("driver_id IS NOT NULL AND event_ts IS NOT NULL")
        .groupBy("driver_id", trunc(utc_date("event_ts"), "week").alias("week_start"))
        .agg(
            count("*").alias("pings"),
            count_if("is_overspeeding").alias("overspeed_pings"),
            count_if("is_restricted_zone").alias("zone_pings"),
            count_if("is_violation").alias("violations"),
        )
        .withColumn("violation_rate", col("violations") / col("pings"))
    )
    # A rank window partitioned by week would sort all drivers in one task. Derive the rank from a
    # sliced running sum of driver counts per rate instead.
    rank_keys = ["week_start", "violation_rate"]
    rate_counts = (
        weekly_stats.groupBy(*rank_keys)
        .count()
        .withColumn("merit", -col("violation_rate"))
    )
    rate_desc_order = Ordering(["week_start"], ["merit"])
    sliced = slice_hot_keys(
        rate_counts, rate_desc_order, floor(col("merit") * RATE_SLICES)
    )
    ranks = with_running_sum(sliced, rate_desc_order, "no_better", col("count")).select(
        *rank_keys, (col("no_better") - col("count") + 1).alias("week_rank")
    )
    return lookup_join(weekly_stats, ranks, rank_keys, "inner")


def repeat_offenders(
    flagged: DataFrame,
    min_violations: int = REPEAT_OFFENDER_THRESHOLD,
    window_seconds: int = DAY,
) -> DataFrame:
    """Return drivers whose rolling violation count (`load`) over `window_seconds` ever reaches `min_violations`.

    Each violation emits +1 at its event time and -1 when it leaves the window, so a running sum gives
    the rolling count without a sliding window frame. Violations with the same timestamp count once.
    """
    violations = filter_violations(
        flagged.filter("driver_id IS NOT NULL AND event_ts IS NOT NULL")
    )
    violation_times = materialize(violations.select("driver_id", "event_ts"))
    expiry_ts = timestamp_micros(unix_micros("event_ts") + window_seconds * 1_000_000)
    ts_by_delta = create_map(lit(1), "event_ts", lit(-1), expiry_ts)
    deltas = violation_times.select(
        "driver_id", explode(ts_by_delta).alias("change", "at")
    )
    delta_order = Ordering(["driver_id"], ["at", "change"])
    deduplicated = slice_and_deduplicate(deltas, delta_order, time_slot("at", HOUR))
    rolling_counts = with_running_sum(deduplicated, delta_order, "load", col("change"))
    return (
        rolling_counts.filter("change = 1")
        .groupBy("driver_id")
        .agg(
            F.min(when(col("load") >= min_violations, col("at"))).alias(
                "first_reached"
            ),
            F.max("load").alias("peak_load"),
            F.min(struct(-col("load"), "at"))["at"].alias("peak_at"),
            count("*").alias("violations"),
        )
        .filter(col("peak_load") >= min_violations)
    )


def violation_review_sample(
    flagged: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` violations per driver and add their sampling weights.

    Rows are selected by a hash of the seed and ping id, so the sample does not depend on row order or partitioning.
    """
    candidates = materialize(
        filter_violations(flagged.filter(isnotnull("driver_id")))
        .groupBy("driver_id", col("vehicle_id").alias("vin"), "event_ts")
        .agg(F.min("ping_id").alias("ping_id"))
    )
    candidate_counts = candidates.groupBy("driver_id").agg(
        count("*").alias("candidates")
    )
    sampled = top_k_per_key(
        candidates,
        ["driver_id"],
        [xxhash64(lit(seed), "ping_id"), "ping_id"],
        sample_size,
    )
    weight = col("candidates") / least("candidates", lit(sample_size))
    return sampled.join(candidate_counts, "driver_id").select(
        "ping_id",
        "driver_id",
        "vin",
        "event_ts",
        "candidates",
        weight.alias("sample_weight"),
    )
