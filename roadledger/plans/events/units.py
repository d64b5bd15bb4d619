"""Comparison of readings from a vehicle's GPS tracker and telemetry unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from roadledger.functions.numbers import sum_or_zero
from roadledger.functions.times import MINUTE, slot_start
from roadledger.plans.tracks.points import has_valid_speed

SPEED_MISMATCH_THRESHOLD_KMPH = 10

# Calibration thresholds: minimum GPS speed, minimum matched minutes and maximum relative error.
CALIBRATION_KMPH = 20
CALIBRATION_MINUTES = 10
CALIBRATION_ERROR = 0.05


def build_partial_comparisons(gps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Map each valid GPS or telemetry event to a partial `topic_comparison` row. Supports streaming inputs."""

    def to_partials(events: DataFrame, unit: str) -> DataFrame:
        return events.filter(
            isnotnull("vehicle_id") & isnotnull("event_ts") & has_valid_speed()
        ).select(
            col("vehicle_id").alias("vin"),
            slot_start("event_ts", MINUTE).alias("minute_ts"),
            lit(1).alias(f"{unit}_events"),
            col("speed_kmph").alias(f"{unit}_speed"),
        )

    return to_partials(gps, "gps").unionByName(
        to_partials(telemetry, "telemetry"), allowMissingColumns=True
    )


def merge_comparisons(partials: DataFrame) -> DataFrame:
    """Merge partial comparisons into one row per vehicle and minute."""
    units = ("gps", "telemetry")
    merged = partials.groupBy("vin", "minute_ts").agg(
        *(sum_or_zero(f"{unit}_events").alias(f"{unit}_events") for unit in units),
        *(F.max(f"{unit}_speed").alias(f"{unit}_speed") for unit in units),
    )
    return merged.withColumn(
        "disagrees",
        F.abs(col("gps_speed") - col("telemetry_speed"))
        > SPEED_MISMATCH_THRESHOLD_KMPH,
    )


def topic_comparison(gps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Compute each unit's event count and maximum speed per vehicle and minute, and flag speed mismatches."""
    return merge_comparisons(build_partial_comparisons(gps, telemetry))


def unit_calibration(comparison: DataFrame) -> DataFrame:
    """Compute each vehicle's ratio of telemetry speed to GPS speed from `topic_comparison` output.

    `is_miscalibrated` is null when there are fewer than `CALIBRATION_MINUTES` matched minutes.
    """
    exceeds_tolerance = F.abs(col("speed_factor") - 1) > CALIBRATION_ERROR
    return (
        comparison.filter(
            (col("gps_speed") >= CALIBRATION_KMPH) & isnotnull("telemetry_speed")
        )
        .groupBy("vin")
        .agg(
            count("*").alias("matched_minutes"),
            count_if("disagrees").alias("disagreeing_minutes"),
            (F.sum("telemetry_speed") / F.sum("gps_speed")).alias("speed_factor"),
        )
        .withColumn(
            "is_miscalibrated",
            when(col("matched_minutes") >= CALIBRATION_MINUTES, exceeds_tolerance),
        )
    )
