"""Driver behaviour models: speeding risk and driving style clusters."""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    sqrt,
    stddev_pop,
    weekday,
    when,
)

from roadledger.concurrency import run_concurrently
from roadledger.functions.times import utc_date
from roadledger.models.store import resolve_model_path
from roadledger.periods import TRACKING_CUTOFF
from roadledger.plans.safety.violations import SPEED_LIMIT_KMPH, is_overspeeding
from roadledger.plans.tracks.points import MOVING_KMPH, has_valid_speed
from roadledger.sources.scratch import cached, materialize, materialize_with_metrics
from roadledger.sources.tables import read_table

RISK_FEATURES = (
    "sped_odds",
    "overspeed_share",
    "top_speed_margin",
    "is_new",
    "is_weekend",
)
STYLE_FEATURES = ("mean_speed", "speed_spread", "overspeed_share", "idle_share")
STYLES = 4
MIN_STYLE_PINGS = 30
KMEANS_RESTARTS = 3
MAX_ITERATIONS = 200

log = logging.getLogger(__name__)


def build_driver_day_features(pings: DataFrame) -> DataFrame:
    """Build the `sped` label and `RISK_FEATURES` per driver and working day. Features use only prior days' pings."""
    driver_days = (
        pings.filter("driver_id IS NOT NULL AND event_ts IS NOT NULL")
        .groupBy("driver_id", utc_date("event_ts").alias("event_date"))
        .agg(
            (count_if(is_overspeeding()) > 0).alias("sped"),
            count_if(has_valid_speed(MOVING_KMPH)).alias("moving"),
            count_if(has_valid_speed() & is_overspeeding()).alias("too_fast"),
            F.max(
                when(has_valid_speed(MOVING_KMPH), col("speed_kmph") - SPEED_LIMIT_KMPH)
            ).alias("margin"),
        )
    )

    def sum_prior_days(column: Column | str) -> Column:
        window = (
            Window.partitionBy("driver_id")
            .orderBy("event_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(column).over(window), lit(0))

    speeding_days = sum_prior_days(col("sped").cast("int"))
    compliant_days = sum_prior_days((~col("sped")).cast("int"))
    return driver_days.select(
        "driver_id",
        "event_date",
        "sped",
        F.log((speeding_days + 1) / (compliant_days + 1)).alias("sped_odds"),
        sqrt(sum_prior_days("too_fast") / (sum_prior_days("moving") + 1)).alias(
            "overspeed_share"
        ),
        (
            sum_prior_days(col("margin") * col("moving"))
            / (sum_prior_days("moving") + 1)
        ).alias("top_speed_margin"),
        (sum_prior_days("moving") == 0).cast("double").alias("is_new"),
        (weekday("event_date") >= 5).cast("double").alias("is_weekend"),
    )


def fit_risk_model(driver_days: DataFrame) -> PipelineModel:
    """Fit a logistic regression of `sped` on `RISK_FEATURES`."""
    examples = driver_days.select(
        col("sped").cast("double").alias("label"), *RISK_FEATURES
    )
    # One neutral example per label acts as a prior, so the model still fits for a fleet with no speeding.
    prior = driver_days.sparkSession.range(2, numPartitions=1).select(
        "id", *(lit(0.0) for _ in RISK_FEATURES)
    )
    stages = [
        VectorAssembler(inputCols=RISK_FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(examples.union(prior))


def driver_risk_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = TRACKING_CUTOFF,
    score_only: bool = False,
) -> DataFrame:
    """Train on days before the cut-off, save the model, and score the speeding risk of the remaining driver-days."""
    driver_days = materialize(
        build_driver_day_features(read_table(spark, data_dir, "gps_pings"))
    )

    def train(path: str) -> None:
        fit_risk_model(driver_days.filter(col("event_date") < cutoff)).save(path)

    model = PipelineModel.load(resolve_model_path(spark, model_dir, train, score_only))
    scored = model.transform(driver_days.filter(col("event_date") >= cutoff))
    return scored.select(
        "driver_id",
        "event_date",
        "sped",
        vector_to_array(col("probability"))[1].alias("risk"),
    )


def build_style_profiles(pings: DataFrame) -> DataFrame:
    """Compute `STYLE_FEATURES` for each driver with at least `MIN_STYLE_PINGS` valid speed readings."""
    speed = col("speed_kmph")
    return (
        pings.filter(isnotnull("driver_id") & has_valid_speed())
        .groupBy("driver_id")
        .agg(
            count("*").alias("pings"),
            avg(speed).alias("mean_speed"),
            stddev_pop(speed).alias("speed_spread"),
            avg(is_overspeeding().cast("int")).alias("overspeed_share"),
            avg((speed < MOVING_KMPH).cast("int")).alias("idle_share"),
        )
        .filter(col("pings") >= MIN_STYLE_PINGS)
        .drop("pings")
    )


def cluster_driving_styles(profiles: DataFrame, styles: int = STYLES) -> DataFrame:
    """Add a `style_id` using k-means on the standardised features, keeping the lowest-cost model of several restarts."""
    moments = {name: array(avg(name), stddev_pop(name)) for name in STYLE_FEATURES}
    materialized, stats = materialize_with_metrics(profiles, **moments)
    # K-means needs at least two distinct points.
    if not any(stddev for _, stddev in stats.values()):
        return materialized.withColumn("style_id", lit(0))

    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in stats.items()
    ]
    with cached(
        materialized.withColumn("features", array_to_vector(array(*scaled)))
    ) as points:
        estimators = [
            KMeans(k=styles, seed=seed, maxIter=MAX_ITERATIONS, tol=0.005)
            for seed in range(KMEANS_RESTARTS)
        ]
        models = run_concurrently(
            points.sparkSession, lambda estimator: estimator.fit(points), estimators
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        log.warning(
            "the driving styles had not settled after %d iterations", MAX_ITERATIONS
        )
    return best_model.transform(points).select(
        *materialized.columns, col("prediction").alias("style_id")
    )


def driver_style_clusters(
    spark: SparkSession, data_dir: str, styles: int = STYLES
) -> DataFrame:
    """Cluster drivers into driving styles by speed, speeding and idling."""
    return cluster_driving_styles(
        build_style_profiles(read_table(spark, data_dir, "gps_pings")), styles
    )
