"""Trip duration prediction from features available at the start of a trip."""

import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    exp,
    expm1,
    lit,
    log,
    log1p,
    sin,
)

from roadledger.functions.geo import haversine_km
from roadledger.functions.times import DAY, seconds_between, to_epoch, utc_date
from roadledger.models.store import resolve_model_path
from roadledger.operators.joins import lookup_join
from roadledger.operators.slices import scaled_parallelism, materialize_if_large
from roadledger.periods import TRACKING_CUTOFF
from roadledger.plans.tracks.reports import trip_segments
from roadledger.sources import files
from roadledger.sources.scratch import materialize_with_count

FEATURES = ("log_km", "log_km_squared", "clock_sin", "clock_cos")

# The model learns the factor by which trips deviate from this heuristic baseline.
THUMB_SECONDS, THUMB_SECONDS_PER_KM = 120, 60
# Smooth each driver's pace toward the fleet average by adding this many average trips.
PRIOR_TRIPS = 3


def with_features(trips: DataFrame) -> DataFrame:
    """Add the `FEATURES` and the baseline duration, using only the start time and the trip's endpoints."""
    distance_km = haversine_km(
        *map(col, ("start_lat", "start_lon", "end_lat", "end_lon"))
    )
    time_of_day_angle = to_epoch("start_ts") * (2 * math.pi / DAY)
    return trips.withColumn("log_km", log1p(distance_km)).withColumns(
        {
            "log_km_squared": col("log_km") * col("log_km"),
            "clock_sin": sin(time_of_day_angle),
            "clock_cos": cos(time_of_day_angle),
            "thumb_seconds": THUMB_SECONDS + THUMB_SECONDS_PER_KM * expm1("log_km"),
        }
    )


def fit(trips: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit log(actual / baseline) and return the model and each driver's `pace` (smoothed mean residual)."""
    training_df = trips.withColumn(
        "label", log(col("actual_seconds") / col("thumb_seconds"))
    )
    # One synthetic trip matching the baseline acts as a prior, so fitting works for a fleet with no history.
    prior = trips.sparkSession.range(1, numPartitions=1).select(
        "id", *(lit(0.0) for _ in FEATURES)
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(regParam=0.001),
    ]
    model = Pipeline(stages=stages).fit(
        training_df.select("label", *FEATURES).union(prior)
    )
    pace = F.sum(col("label") - col("prediction")) / (count("*") + PRIOR_TRIPS)
    return model, model.transform(training_df).groupBy("driver_id").agg(
        pace.alias("pace")
    )


def predict(
    model: PipelineModel, driver_paces: DataFrame, trips: DataFrame
) -> DataFrame:
    """Add `predicted_seconds`. Unknown drivers default to the fleet's average pace."""
    log_ratio = col("prediction") + coalesce("pace", lit(0.0))
    scored = lookup_join(model.transform(trips), driver_paces, ["driver_id"])
    return scored.select(
        *trips.columns,
        (col("thumb_seconds") * exp(log_ratio)).alias("predicted_seconds")
    )


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = TRACKING_CUTOFF,
    score_only: bool = False,
) -> DataFrame:
    """Train on trips that end before the cutoff, save the model, and score trips that start on or after it."""
    segments = trip_segments(spark, data_dir).withColumn(
        "actual_seconds", seconds_between("start_ts", "end_ts")
    )
    trips, row_count = materialize_with_count(
        with_features(segments.drop("points", "distance_km"))
    )

    def train_and_save(path: str) -> None:
        model, driver_paces = fit(trips.filter(utc_date("end_ts") < cutoff))
        model.save(files.join(path, "regression"))
        driver_paces.write.parquet(files.join(path, "paces"))

    with scaled_parallelism(trips, row_count):
        model_path = resolve_model_path(spark, model_dir, train_and_save, score_only)
    model = PipelineModel.load(files.join(model_path, "regression"))
    driver_paces = spark.read.parquet(files.join(model_path, "paces"))
    predictions = predict(
        model, driver_paces, trips.filter(utc_date("start_ts") >= cutoff)
    )
    return materialize_if_large(
        predictions.select("vin", "start_ts", "actual_seconds", "predicted_seconds"),
        row_count,
    )
