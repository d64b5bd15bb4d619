"""Daily revisions of the asset history, based on when assignment rows were ingested."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    sort_array,
    struct,
    when,
)

from roadledger.operators.kernels import neighbours_on_arrival
from roadledger.operators.ranking import deduplicate_by_key
from roadledger.plans.assignments.history import (
    VERSION_KEY,
    claim_priority_order,
    extract_claims,
    label_status,
)
from roadledger.schemas import DATE, STRING, schema


def _winning_claim_revisions(claims: DataFrame) -> DataFrame:
    """Return each claim that outranks all earlier claims for its version, as `holder`, with its `dt`."""
    daily_claims = deduplicate_by_key(
        claims, [*VERSION_KEY, "dt"], claim_priority_order()
    )
    priority = struct(
        isnull("daily_rate"), -col("daily_rate"), isnull("driver_id"), "driver_id"
    )
    prior_window = (
        Window.partitionBy(*VERSION_KEY)
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    winners = daily_claims.withColumn(
        "wins", priority < F.min(priority).over(prior_window)
    ).filter("wins IS NOT FALSE")
    return winners.select(
        *VERSION_KEY, "dt", struct("driver_id", "daily_rate").alias("holder")
    )


def _end_date_revisions(claims: DataFrame) -> DataFrame:
    """Return the `end_date` updates for each version by `dt`.

    A new version closes the preceding version and ends where the next one starts.
    """
    arrivals = claims.groupBy(*VERSION_KEY).agg(F.min("dt").alias("dt"))
    # The array size is bounded by the number of calendar days.
    by_vin = arrivals.groupBy("vin").agg(
        sort_array(collect_list(struct("start_date", "dt"))).alias("versions")
    )
    linked = by_vin.mapInArrow(
        neighbours_on_arrival,
        schema(vin=STRING, dt=DATE, before=DATE, own=DATE, after=DATE),
    )
    pairs = ("before", "own"), ("own", "after")
    intervals = array(
        *(
            struct(col(a).alias("start_date"), col(b).alias("end_date"))
            for a, b in pairs
        )
    )
    return linked.select("vin", "dt", inline(intervals)).filter(isnotnull("end_date"))


def history_revisions(assignments: DataFrame) -> DataFrame:
    """Build a bitemporal `asset_history` with one row per version and period in which it was unchanged.

    The history as of a date reflects the rows ingested by then. Each period runs from `known_from` (inclusive)
    to `known_to` (exclusive). `revision` is the change type: 'inserted', 'overruled', 'closed' or 'shortened'.
    """
    claims = extract_claims(assignments, "dt")
    changes = _winning_claim_revisions(claims).unionByName(
        _end_date_revisions(claims), allowMissingColumns=True
    )
    daily = changes.groupBy(*VERSION_KEY, "dt").agg(
        F.max("holder").alias("winner"), F.min("end_date").alias("end_date")
    )
    window = Window.partitionBy(*VERSION_KEY).orderBy("dt")
    as_of_cols = {
        "holder": last("winner", ignorenulls=True).over(window),
        "end_date": F.min("end_date").over(window),
    }
    # A vehicle's first version also emits an end date for the null-start version, which may not exist yet.
    versions = daily.withColumns(as_of_cols).filter(isnotnull("holder"))
    revision = (
        when(lag("dt").over(window).isNull(), "inserted")
        .when(isnotnull("winner"), "overruled")
        .when(lag("end_date").over(window).isNull(), "closed")
        .otherwise("shortened")
    )
    audit_cols = (
        col("dt").alias("known_from"),
        lead("dt").over(window).alias("known_to"),
        revision.alias("revision"),
    )
    return label_status(versions, "end_date").select(
        "vin", "holder.*", "start_date", "end_date", "status", *audit_cols
    )


def get_history_as_of(revisions: DataFrame, as_of_date: date) -> DataFrame:
    """Return the history as it was known on `as_of_date`."""
    is_effective = (col("known_from") <= as_of_date) & (
        isnull("known_to") | (col("known_to") > as_of_date)
    )
    return revisions.filter(is_effective).drop("known_from", "known_to", "revision")
