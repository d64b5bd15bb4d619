"""Per-vehicle reports that combine tracking, assignment, fuel and maintenance data."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from roadledger.functions.numbers import sum_or_zero
from roadledger.functions.times import HOUR, seconds_between, time_slot, utc_date
from roadledger.operators.slices import slice_hot_keys, is_sliced
from roadledger.plans.assignments.history import build_dated_history
from roadledger.plans.fleet.maintenance import services
from roadledger.plans.fuel.mileage import deduplicate_fills
from roadledger.plans.safety.violations import flag_events
from roadledger.plans.tracks.points import (
    MOVING_KMPH,
    TRACK_ORDER,
    has_valid_position,
    has_valid_speed,
    is_jump,
    km_between,
    unbroken,
)

VEHICLE_DAY_KEY = ["vin", "event_date"]
# Clock errors and trips past midnight give a few vehicles pings on dates outside the archive's coverage.
MIN_COVERAGE_RATIO = 0.2


def _driven_km(a: Column, b: Column) -> Column:
    km = km_between(a, b)
    return when(
        unbroken(a, b) & ~is_jump(km, seconds_between(a["event_ts"], b["event_ts"])), km
    ).otherwise(0.0)


def _previous_non_null(column: str, window: WindowSpec) -> Column:
    return F.last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_daily_pings(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate `pings`, `violations` and `distance_km` per vehicle and day, with one scan and shuffle of the pings."""
    valid_pings = pings.withColumnRenamed("vehicle_id", "vin").filter(
        "vin IS NOT NULL AND event_ts IS NOT NULL"
    )
    position = when(
        has_valid_position(), struct("ping_id", "latitude", "longitude")
    ).alias("position")
    counts = lit(1).alias("pings"), col("is_violation").cast("int").alias("violations")
    readings = flag_events(valid_pings, zones).select(
        "vin", "event_ts", position, *counts
    )
    totals = [sum_or_zero(name).alias(name) for name in ("pings", "violations")]

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy("vin", "event_ts", "slice").agg(
            F.min("position").alias("position"), *totals
        )

    sliced = slice_hot_keys(
        readings,
        TRACK_ORDER,
        time_slot("event_ts", HOUR),
        valid_pings,
        merge_duplicates,
    )
    window = TRACK_ORDER.window(sliced, asc_nulls_last("position.ping_id"))
    is_point = isnotnull("position") & ~col("event_ts").eqNullSafe(
        lag("event_ts").over(window)
    )
    points = sliced.withColumn(
        "point", when(is_point, col("position").withField("event_ts", col("event_ts")))
    )
    steps = points.withColumns(
        {
            "previous": _previous_non_null("point", window),
            "event_date": utc_date("event_ts"),
        }
    )
    step_km = _driven_km(col("previous"), col("point"))
    if not is_sliced(sliced):
        return steps.groupBy(*VEHICLE_DAY_KEY).agg(
            *totals, F.sum(step_km).alias("distance_km")
        )

    # Aggregate within slices, then add the step from the last point of earlier slices to each slice's first point.
    first = F.max(when(isnull("previous"), col("point"))).alias("point")
    last = max_by("point", "point.event_ts").alias("last")
    partials = steps.groupBy(*VEHICLE_DAY_KEY, "slice").agg(
        *totals, F.sum(step_km).alias("inner_km"), first, last
    )
    boundaries = partials.withColumn(
        "previous",
        _previous_non_null(
            "last", Window.partitionBy("vin").orderBy("slice", "event_date")
        ),
    )
    return boundaries.groupBy(*VEHICLE_DAY_KEY).agg(
        *totals, F.sum(col("inner_km") + step_km).alias("distance_km")
    )


def vehicle_daily_summary(
    pings: DataFrame,
    zones: DataFrame,
    assignments: DataFrame,
    fuel: DataFrame,
    schedules: DataFrame,
) -> DataFrame:
    """Summarize driver, pings, violations, distance, fuel and planned service per vehicle and tracked day.

    Every input is reduced to one row per vehicle and day before it is joined.
    """
    daily_fuel = (
        deduplicate_fills(fuel.filter("fuel_liters > 0"))
        .groupBy("vin", utc_date("fill_time").alias("event_date"))
        .agg(F.sum("fuel_liters").alias("fuel_liters"))
    )
    service_days = (
        services(schedules)
        .select("vin", "service_date", lit(True))
        .toDF(*VEHICLE_DAY_KEY, "service_planned")
    )
    daily = (
        _aggregate_daily_pings(pings, zones)
        .join(daily_fuel, VEHICLE_DAY_KEY, "left")
        .join(service_days, VEHICLE_DAY_KEY, "left")
    )
    daily = daily.fillna(
        {"distance_km": 0.0, "fuel_liters": 0.0, "service_planned": False}
    )

    # The window frame includes all rows with the same date, so an assignment applies on its start date too.
    versions = build_dated_history(assignments).select(
        "vin", "start_date", struct("driver_id", "daily_rate")
    )
    active_assignment = F.last("holder", ignorenulls=True).over(
        Window.partitionBy("vin").orderBy("event_date")
    )
    return (
        daily.unionByName(
            versions.toDF(*VEHICLE_DAY_KEY, "holder"), allowMissingColumns=True
        )
        .withColumn("holder", active_assignment)
        .filter(isnotnull("pings"))
        .select(
            *VEHICLE_DAY_KEY,
            "holder.*",
            "pings",
            "violations",
            "distance_km",
            "fuel_liters",
            "service_planned"
        )
    )


def get_reported_days(pings: DataFrame) -> DataFrame:
    """Return each `vin` and `roster_date` that has a ping, with a flag for whether the vehicle `moved`."""
    valid_pings = pings.filter("vehicle_id IS NOT NULL AND event_ts IS NOT NULL")
    by_vehicle_day = valid_pings.groupBy(
        col("vehicle_id").alias("vin"), utc_date("event_ts").alias("roster_date")
    )
    return by_vehicle_day.agg(
        (count_if(has_valid_speed(MOVING_KMPH)) > 0).alias("moved")
    )


def find_coverage_period(reported_days: DataFrame) -> tuple[date, date] | None:
    """Return the first and last day with at least `MIN_COVERAGE_RATIO` of the peak vehicle count, or None if empty."""
    vehicle_counts = dict(reported_days.groupBy("roster_date").count().collect())
    threshold = MIN_COVERAGE_RATIO * max(vehicle_counts.values(), default=0)
    covered_days = [day for day, count in vehicle_counts.items() if count >= threshold]
    return (min(covered_days), max(covered_days)) if covered_days else None


def vehicle_utilisation(roster: DataFrame, reported_days: DataFrame) -> DataFrame:
    """Compute the fraction of staffed roster days on which each vehicle moved, and the driver pay for idle days.

    A vehicle with no rows in `reported_days` could be idle or lack a working tracker, so its
    `is_tracked` is false and those metrics are null.
    """
    is_idle = ~col("moved").eqNullSafe(True)
    metrics = {
        "driven_days": count_if("moved"),
        "idle_pay": sum_or_zero(when(is_idle, col("daily_rate"))),
    }
    tracked_vehicles = reported_days.select(
        "vin", lit(True).alias("is_tracked")
    ).distinct()
    return (
        roster.filter(isnotnull("driver_id"))
        .join(reported_days, ["vin", "roster_date"], "left")
        .groupBy("vin")
        .agg(
            F.count("*").alias("staffed_days"),
            *(value.alias(name) for name, value in metrics.items())
        )
        .join(tracked_vehicles, "vin", "left")
        .fillna(False, ["is_tracked"])
        .withColumns({name: when(col("is_tracked"), col(name)) for name in metrics})
        .withColumn("utilisation", col("driven_days") / col("staffed_days"))
    )
