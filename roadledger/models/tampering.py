"""Anomaly scores for tracker tampering and fuel fraud, per vehicle and day.

The score combines five signals, each of which an investigator can verify directly:

- `untracked_km`: distance the vehicle moved during gaps in tracker reporting;
- `jumps`: physically impossible steps, typical of spoofed positions; normalized per 100 steps for
  high-frequency trackers, which accumulate more random errors;
- `wrong_clock_events`: events timestamped well after their arrival or months before it, normalized the same
  way and counted on the arrival date; they are excluded from the track because their true time is unknown;
- `disagreeing_minutes`: minutes in which the vehicle's two units reported different speeds;
- `excess_liters`: fuel beyond what the distance requires at the vehicle's median mileage.

A signal's evidence is its surprisal: -log10 of the fraction of the fleet's vehicle-days that are at least
as extreme. This needs no tuned weights, and common faults contribute little. The score is the sum of the
evidence: a signal value reached by only one vehicle-day in 1,000 adds 3.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    log10,
    log1p,
    percentile_approx,
    struct,
    when,
)

from roadledger.functions.numbers import sum_or_zero
from roadledger.functions.times import seconds_between, utc_date
from roadledger.operators.joins import lookup_join
from roadledger.plans.events.codecs import GPS_TOPIC, TELEMETRY_TOPIC, conform_events
from roadledger.plans.events.timeliness import TOLERANCE_SECONDS
from roadledger.plans.events.units import topic_comparison
from roadledger.plans.fuel.mileage import POOR_MILEAGE_RATIO, fuel_efficiency
from roadledger.plans.tracks.points import (
    MAX_GAP_SECONDS,
    MIN_JUMP_KM,
    track_points,
    track_steps,
)
from roadledger.sources.scratch import materialize
from roadledger.sources.tables import read_tables

SIGNALS = (
    "untracked_km",
    "jumps",
    "wrong_clock_events",
    "disagreeing_minutes",
    "excess_liters",
)
KEY = ["vin", "event_date"]

# A tracker may buffer for days, but an event older than this on arrival indicates clock skew.
MAX_BUFFER_SECONDS = 30 * 86_400
# A typical tracker reports at most this many steps per day.
BASELINE_STEPS = 100
# Log-scale buckets group values within about 5% of each other.
BUCKETS_PER_LOG_UNIT = 20


def _aggregate_daily_signals(
    df: DataFrame, time_col: str, **signals: Column
) -> DataFrame:
    """Aggregate signals per vehicle-day and unpivot to `vin`, `event_date`, `signal` and `value`."""
    grouped = df.groupBy("vin", utc_date(time_col).alias("event_date"))
    totals = grouped.agg(
        *(value.cast("double").alias(name) for name, value in signals.items())
    )
    return totals.unpivot(KEY, list(signals), "signal", "value")


def _has_clock_skew() -> Column:
    return ~seconds_between("event_ts", "received_at").between(
        -TOLERANCE_SECONDS, MAX_BUFFER_SECONDS
    )


def _normalized_count(condition: Column) -> Column:
    return (
        count_if(condition) * BASELINE_STEPS / greatest(count("*"), lit(BASELINE_STEPS))
    )


def _clock_signals(*sources: DataFrame) -> DataFrame:
    times = (
        df.select(col("vehicle_id").alias("vin"), "event_ts", "received_at").dropna()
        for df in sources
    )
    skewed_count = _normalized_count(_has_clock_skew())
    return _aggregate_daily_signals(
        reduce(DataFrame.union, times), "received_at", wrong_clock_events=skewed_count
    )


def _track_signals(pings: DataFrame) -> DataFrame:
    steps = track_steps(track_points(pings.filter(~_has_clock_skew())))
    is_untracked = (
        (col("step_seconds") > MAX_GAP_SECONDS)
        & (col("step_km") > MIN_JUMP_KM)
        & ~col("is_jump")
    )
    untracked_km = sum_or_zero(when(is_untracked, col("step_km")))
    return _aggregate_daily_signals(
        steps,
        "to_ts",
        untracked_km=untracked_km,
        jumps=_normalized_count(col("is_jump")),
    )


def _unit_signals(gps: DataFrame, telemetry: DataFrame) -> DataFrame:
    compared = topic_comparison(gps, telemetry).filter(isnotnull("disagrees"))
    return _aggregate_daily_signals(
        compared, "minute_ts", disagreeing_minutes=count_if("disagrees")
    )


def _compute_fuel_signals(fuel: DataFrame) -> DataFrame:
    fills = fuel_efficiency(fuel).filter(isnotnull("kmpl"))
    baselines = fills.groupBy("vin").agg(
        percentile_approx("kmpl", 0.5).alias("usual_kmpl")
    )
    is_poor_mileage = col("kmpl") < POOR_MILEAGE_RATIO * col("usual_kmpl")
    excess = when(
        is_poor_mileage, col("fuel_liters") - col("distance_km") / col("usual_kmpl")
    )
    return _aggregate_daily_signals(
        lookup_join(fills, baselines, ["vin"], "inner"),
        "fill_time",
        excess_liters=sum_or_zero(excess),
    )


def score_vehicle_days(
    pings: DataFrame, messages: DataFrame, fuel: DataFrame
) -> DataFrame:
    """Return each vehicle-day's signals, `score` and `main_signal`. Signals without data are null."""
    events = materialize(
        conform_events(messages).drop("payload", "message_key", "event_type")
    )
    gps, telemetry = (
        events.filter(col("topic") == topic) for topic in (GPS_TOPIC, TELEMETRY_TOPIC)
    )
    all_pings = pings.unionByName(
        gps.withColumnRenamed("message_id", "ping_id"), allowMissingColumns=True
    )
    tracker_signals = (
        _track_signals(all_pings),
        _clock_signals(pings, events),
        _unit_signals(gps, telemetry),
    )
    signals = reduce(DataFrame.union, tracker_signals, _compute_fuel_signals(fuel))
    bucketed = materialize(
        signals.withColumn("grade", ceil(log1p("value") * BUCKETS_PER_LOG_UNIT))
    )

    # The windows run over a histogram of only a few hundred buckets per signal.
    signal_window = Window.partitionBy("signal")
    inverse_tail_prob = F.sum("count").over(signal_window) / F.sum("count").over(
        signal_window.orderBy(desc("grade"))
    )
    evidence = (
        bucketed.groupBy("signal", "grade")
        .count()
        .withColumn("evidence", log10(inverse_tail_prob))
    )
    top_signal = F.max(when(col("evidence") > 0, struct("evidence", "signal")))
    return (
        lookup_join(bucketed, evidence, ["signal", "grade"], "inner")
        .groupBy(*KEY)
        .agg(
            *(
                F.max(when(col("signal") == name, col("value"))).alias(name)
                for name in SIGNALS
            ),
            F.sum("evidence").alias("score"),
            top_signal["signal"].alias("main_signal"),
        )
    )


def tampering_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vehicle-days for likely tracker tampering or fuel fraud."""
    return score_vehicle_days(
        *read_tables(
            spark, data_dir, "gps_pings", "topic_messages", "fuel_transactions"
        )
    )
