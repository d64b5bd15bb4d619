"""Per-vehicle fuel consumption model that predicts the litres needed for a fill.

A vehicle's rate is its median litres per km, which is robust to periods of poor mileage and missing fills.
With few fills, the rate shrinks towards that of the vehicle model. The fitted model is a table with one row per
vehicle. It is joined to the fills, so it scales with the fleet.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    percentile_approx,
    when,
)

from roadledger.functions.times import utc_date
from roadledger.models.store import resolve_model_path
from roadledger.operators.joins import lookup_join
from roadledger.periods import FUEL_CUTOFF
from roadledger.plans.fleet.reports import enrich_registry
from roadledger.plans.fuel.reports import fuel_efficiency
from roadledger.sources.scratch import materialize

# A longer distance between two fills is treated as a mistyped odometer reading.
MAX_FILL_KM = 2_000
# Weight of the prior (the vehicle model's rate), as an equivalent number of fills.
PRIOR_FILLS = 3


def fit(fills: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Estimate `liters_per_km` for each registered or fuelled `vin`, plus a fleet-wide rate in a row with a null vin."""
    median_rate = percentile_approx(col("fuel_liters") / col("distance_km"), 0.5)
    vehicle_rates = fills.groupBy("vin").agg(
        median_rate.alias("own_rate"), count("*").alias("fills")
    )
    fleet = vehicle_rates.join(vehicles, "vin", "full")
    model_rates = fleet.groupBy("model").agg(
        percentile_approx("own_rate", 0.5).alias("model_rate")
    )

    prior = coalesce(
        "model_rate", when(col("baseline_kmpl") > 0, 1 / col("baseline_kmpl"))
    )
    blend = (col("own_rate") * col("fills") + prior * PRIOR_FILLS) / (
        col("fills") + PRIOR_FILLS
    )
    rates = lookup_join(fleet, model_rates, ["model"]).select(
        "vin", coalesce(blend, "own_rate", prior).alias("liters_per_km")
    )
    return rates.unionByName(
        fills.agg(median_rate.alias("liters_per_km")), allowMissingColumns=True
    )


def predict(model: DataFrame, fills: DataFrame) -> DataFrame:
    """Add `predicted_liters` using the vehicle's rate, falling back to the fleet-wide rate, or 0 if neither exists."""
    fleet_rate = model.filter(isnull("vin")).select("liters_per_km").scalar()
    rate = coalesce("liters_per_km", fleet_rate, lit(0.0))
    return lookup_join(fills, model, ["vin"]).select(
        *fills.columns, (rate * col("distance_km")).alias("predicted_liters")
    )


def fuel_use_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = FUEL_CUTOFF,
    score_only: bool = False,
) -> DataFrame:
    """Train on fills before the cut-off, save the model, and predict fuel consumption for the remaining fills."""
    valid_fills = fuel_efficiency(spark, data_dir).filter(
        (col("kmpl") > 0) & (col("distance_km") <= MAX_FILL_KM)
    )
    fills = materialize(
        valid_fills.select(
            "transaction_id", "vin", "fill_time", "distance_km", "fuel_liters"
        )
    )
    is_training = utc_date("fill_time") < cutoff

    def train(path: str) -> None:
        fit(fills.filter(is_training), enrich_registry(spark, data_dir)).write.parquet(
            path
        )

    model = spark.read.parquet(resolve_model_path(spark, model_dir, train, score_only))
    return predict(model, fills.filter(~is_training))
