"""SCD Type 2 history built from the assignment file, which lists a driver per vehicle and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from roadledger.functions.times import parse_date
from roadledger.operators.joins import lookup_join
from roadledger.operators.ranking import deduplicate_by_key, top_k_per_key

# Status values for a vehicle's current and historical versions.
OPEN_STATUS = "IN-TRANSIT"
CLOSED_STATUS = "ARCHIVED"

VERSION_KEY = ("vin", "start_date")


def claim_priority_order(*tiebreakers: str) -> list[Column]:
    """Return the sort order for resolving conflicting claims: highest rate, then lowest driver ID, nulls last."""
    return [
        desc_nulls_last("daily_rate"),
        *map(asc_nulls_last, ("driver_id", *tiebreakers)),
    ]


def build_validity_intervals(
    versions: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Set each version's exclusive end to the start of the key's next version. Null starts sort first.

    Assumes that versions start on distinct days, which bounds the number of rows per key.
    """
    return versions.withColumn(
        end_col, lead(start_col).over(Window.partitionBy(*keys).orderBy(start_col))
    )


def label_status(versions: DataFrame, end_col: str) -> DataFrame:
    """Add a `status` column marking each version as open or closed."""
    return versions.withColumn(
        "status", when(col(end_col).isNull(), OPEN_STATUS).otherwise(CLOSED_STATUS)
    )


def extract_claims(assignments: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the vehicle, driver, rate, assignment date parsed as `start_date`, and any `extra_cols`."""
    start_date = parse_date(col("assignment_date")).alias("start_date")
    return assignments.select("vin", "driver_id", "daily_rate", start_date, *extra_cols)


def _extract_dated_claims(assignments: DataFrame) -> DataFrame:
    return extract_claims(assignments).filter(
        "vin IS NOT NULL AND start_date IS NOT NULL"
    )


def _build_history(claims: DataFrame, *tiebreakers: str) -> DataFrame:
    deduplicated = deduplicate_by_key(
        claims, VERSION_KEY, claim_priority_order(*tiebreakers)
    )
    return label_status(
        build_validity_intervals(deduplicated, ["vin"], "start_date", "end_date"),
        "end_date",
    )


def asset_history(assignments: DataFrame) -> DataFrame:
    """Build one version per vehicle and assignment date, valid until the vehicle's next version.

    Keeps each day's highest-priority claim. Invalid rows are retained: null VINs count as one vehicle, and an
    unparseable date becomes a null start. A later date with the same driver and rate still creates a new version.
    """
    return _build_history(extract_claims(assignments))


def build_dated_history(assignments: DataFrame) -> DataFrame:
    """Build the `asset_history` versions that have a non-null VIN and start date."""
    return _build_history(_extract_dated_claims(assignments))


def compute_history_upserts(
    history: DataFrame, new_assignments: DataFrame
) -> DataFrame:
    """Return the versions to upsert into an existing history for a batch of new assignments.

    Only versions that extend past a vehicle's earliest new date are recomputed. Idempotent: once the upserts
    are applied, the same input produces no further changes.
    """
    claims = extract_claims(new_assignments)
    min_start = when(
        bool_and(col("start_date").isNotNull()), F.min("start_date")
    ).alias("since")
    affected = (
        lookup_join(
            history,
            claims.groupBy("vin").agg(min_start),
            ["vin"],
            "inner",
            nulls_match=True,
        )
        .filter(coalesce(col("end_date") > col("since"), lit(True)))
        .select(*claims.columns, struct("end_date").alias("stored"))
    )
    # An existing version takes priority over an incoming duplicate, and is updated only if its end date changes.
    candidates = affected.unionByName(claims, allowMissingColumns=True)
    rebuilt = _build_history(candidates, "stored")
    return rebuilt.filter(~col("stored").eqNullSafe(struct("end_date"))).drop("stored")


def label_changes(history: DataFrame, previous: DataFrame) -> DataFrame:
    """Add `change_kind`, marking each version as 'inserted', 'updated' or 'unchanged' relative to `previous`."""
    values = struct("driver_id", "daily_rate", "end_date")
    joined = lookup_join(
        history,
        previous.select(*VERSION_KEY, values.alias("was")),
        VERSION_KEY,
        nulls_match=True,
    )
    change_kind = when(col("was").isNull(), "inserted").when(
        col("was") == values, "unchanged"
    )
    return joined.withColumn("change_kind", change_kind.otherwise("updated")).drop(
        "was"
    )


def screen_assignments(assignments: DataFrame) -> DataFrame:
    """Parse and validate each row, setting `verdict` to 'accepted' or the first failed check."""
    parsed = assignments.select(
        "vin",
        "driver_id",
        "daily_rate",
        col("assignment_date").alias("date_text"),
        parse_date(col("assignment_date")).alias("assignment_date"),
    )
    validation_result = (
        when(isnull("vin"), "no_vin")
        .when(isnull("assignment_date"), "bad_date")
        .when(isnull("driver_id"), "no_driver")
        .when(col("daily_rate") > 0, "accepted")
        .otherwise("bad_rate")
    )
    return parsed.withColumn("verdict", validation_result)


def assignment_conflicts(assignments: DataFrame) -> DataFrame:
    """Return each vehicle-day that has conflicting claims, with the winner and the runner-up."""
    claims = _extract_dated_claims(assignments).distinct()
    conflicts = (
        claims.groupBy(*VERSION_KEY)
        .agg(count("*").alias("claims"))
        .filter("claims > 1")
    )
    pivot_exprs = [
        F.max(when(col("place") == rank, col(column))).alias(f"{prefix}_{suffix}")
        for rank, prefix in ((1, "winner"), (2, "runner_up"))
        for column, suffix in (("driver_id", "driver"), ("daily_rate", "rate"))
    ]
    top_claims = (
        top_k_per_key(claims, VERSION_KEY, claim_priority_order(), 2)
        .groupBy(*VERSION_KEY)
        .agg(*pivot_exprs)
    )
    return (
        conflicts.join(top_claims, list(VERSION_KEY))
        .withColumn("is_tie", col("winner_rate").eqNullSafe(col("runner_up_rate")))
        .withColumnRenamed("start_date", "assignment_date")
    )


def driver_stints(history: DataFrame) -> DataFrame:
    """Merge consecutive `build_dated_history` versions with the same vehicle and driver into stints."""
    window = Window.partitionBy("vin").orderBy("start_date")
    driver_changed = ~col("driver_id").eqNullSafe(lag("driver_id").over(window))
    return (
        history.withColumn("handover", driver_changed)
        .withColumn("stint", count_if("handover").over(window))
        .groupBy("vin", "driver_id", "stint")
        .agg(
            F.min("start_date").alias("start_date"),
            max_by("end_date", "start_date").alias("end_date"),
            count("*").alias("versions"),
            F.min("daily_rate").alias("min_rate"),
            F.max("daily_rate").alias("max_rate"),
        )
        .drop("stint")
    )
