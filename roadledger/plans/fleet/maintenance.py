"""Scheduled maintenance and its effect on fuel efficiency."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    max_by,
    min_by,
    unix_date,
    when,
)

from roadledger.functions.times import utc_date
from roadledger.operators.medians import aggregate_with_median
from roadledger.plans.fleet.registry import get_current_vehicles
from roadledger.plans.layouts import conform_to_schema
from roadledger.sources.scratch import materialize

DUE_SOON_DAYS = 14
SERVICE_EFFECT_WINDOW_DAYS = 14


def services(schedules: DataFrame) -> DataFrame:
    """Deduplicate services by vehicle and date, keeping the lowest `service_type`. Accepts either source schema."""
    scheduled = conform_to_schema(schedules, "maintenance").filter(
        "vin IS NOT NULL AND service_date IS NOT NULL"
    )
    return scheduled.groupBy("vin", "service_date").agg(
        F.min("service_type").alias("service_type")
    )


def maintenance_calendar(schedules: DataFrame, year: int) -> DataFrame:
    """Return the services scheduled in the given year."""
    return services(schedules).filter(
        col("service_date").between(date(year, 1, 1), date(year, 12, 31))
    )


def maintenance_due(
    registry: DataFrame, schedules: DataFrame, odometers: DataFrame
) -> DataFrame:
    """Return each current vehicle's last service, km driven since, and next service as of the latest snapshot.

    `odometers` is the output of `daily_odometers` from the fuel plans.
    """
    as_of_date = col("dt")
    service_date = col("service_date")
    vehicle_services = (
        get_current_vehicles(registry)
        .join(services(schedules), "vin", "left")
        .groupBy("vin", "dt")
        .agg(
            F.max(when(service_date <= as_of_date, service_date)).alias("last_service"),
            F.min(when(service_date > as_of_date, service_date)).alias("next_service"),
            min_by("service_type", when(service_date > as_of_date, service_date)).alias(
                "next_type"
            ),
        )
    )
    date_since_service = when(
        col("reading_date").between(col("last_service"), as_of_date),
        col("reading_date"),
    )
    distance_km = max_by("highest_km", date_since_service) - min_by(
        "lowest_km", date_since_service
    )
    due_soon = coalesce(
        datediff("next_service", as_of_date) <= DUE_SOON_DAYS, lit(False)
    )
    return (
        vehicle_services.join(odometers, "vin", "left")
        .groupBy(
            "vin",
            "last_service",
            "next_service",
            "next_type",
            due_soon.alias("due_soon"),
        )
        .agg(when(distance_km >= 0, distance_km).alias("km_since_service"))
    )


def service_effect(
    schedules: DataFrame, efficiency: DataFrame, days: int = SERVICE_EFFECT_WINDOW_DAYS
) -> DataFrame:
    """Compute the median after/before fuel efficiency ratio per service type, over `days` days on each side."""
    daily_usage = (
        efficiency.filter("kmpl > 0")
        .groupBy("vin", utc_date("fill_time").alias("day"))
        .agg(F.sum("distance_km").alias("km"), F.sum("fuel_liters").alias("liters"))
    )
    service_events = services(schedules).withColumn("day", col("service_date"))

    def compute_kmpl(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("vin")
            .orderBy("day_number")
            .rangeBetween(start_offset, end_offset)
        )
        return F.sum("km").over(window) / F.sum("liters").over(window)

    ratios = (
        service_events.unionByName(daily_usage, allowMissingColumns=True)
        .withColumn("day_number", unix_date("day"))
        .withColumn("ratio", compute_kmpl(1, days) / compute_kmpl(-days, -1))
        .filter("service_date IS NOT NULL AND ratio IS NOT NULL")
        .select("service_type", "ratio")
    )
    return aggregate_with_median(
        materialize(ratios),
        ["service_type"],
        "median_ratio",
        col("ratio"),
        count("*").alias("services"),
    )
