"""Per-vehicle assignment and odometer state, updated incrementally from trip sheets."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    create_map,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from roadledger.functions.numbers import to_tenths
from roadledger.functions.times import midnight_epoch
from roadledger.operators.joins import lookup_join
from roadledger.operators.ranking import deduplicate_by_key
from roadledger.operators.sequences import with_running_sum
from roadledger.operators.slices import Ordering, slice_and_deduplicate
from roadledger.plans.assignments.history import claim_priority_order

ASSIGNMENT_COLUMNS = ("driver_id", "daily_rate", "region", "start_timestamp")
LEG_COLUMNS = (
    "transaction_id",
    "vin",
    "run_date",
    "fill_time",
    "distance_km",
    "fuel_liters",
)
LEG_ORDER = Ordering(
    ["vin"], ["run_date", "fill_time", "transaction_id", "distance_km", "fuel_liters"]
)
ODOMETER_TOLERANCE_KM = 0.05


def _extract_claims(sheets: DataFrame) -> DataFrame:
    """Extract candidate assignments from trip sheets, each starting at midnight on its run date."""
    valid_sheets = sheets.filter("vin IS NOT NULL AND driver_id IS NOT NULL")
    return valid_sheets.withColumn(
        "start_timestamp", midnight_epoch("run_date")
    ).select("vin", "run_date", *ASSIGNMENT_COLUMNS)


def assignment_changes(state: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return each vehicle's saved assignment (null `run_date`) and the top daily claims that change its driver."""
    saved = state.filter(isnotnull("driver_id")).select("vin", *ASSIGNMENT_COLUMNS)
    daily_claims = deduplicate_by_key(
        _extract_claims(sheets), ["vin", "run_date"], claim_priority_order("region")
    )
    previous_driver = lag("driver_id").over(
        Window.partitionBy("vin").orderBy("run_date")
    )
    return (
        daily_claims.unionByName(saved, allowMissingColumns=True)
        .withColumn("predecessor", previous_driver)
        .filter(~col("driver_id").eqNullSafe(col("predecessor")))
        .drop("predecessor")
    )


def _extract_legs(sheets: DataFrame) -> DataFrame:
    return sheets.filter(isnotnull("vin")).select(*LEG_COLUMNS)


def _driven_tenths() -> Column:
    return to_tenths(greatest("distance_km", lit(0.0)))


def _odometer_after(driven_tenths_col: str) -> Column:
    return (to_tenths(coalesce("odometer_km", lit(0.0))) + col(driven_tenths_col)) / 10


def bootstrap_state(state: DataFrame, sheets: DataFrame) -> DataFrame:
    """Initialize each vehicle missing from the state from its earliest claim, flagging the row as `is_new`."""
    first_claims = deduplicate_by_key(
        _extract_claims(sheets), ["vin"], ["run_date", *claim_priority_order("region")]
    )
    new_rows = first_claims.join(state, "vin", "left_anti").select(
        "vin", *ASSIGNMENT_COLUMNS, lit(0.0).alias("odometer_km")
    )
    return state.withColumn("is_new", lit(False)).unionByName(
        new_rows.withColumn("is_new", lit(True))
    )


def swap_changes(
    state: DataFrame, sheets: DataFrame, changes: DataFrame | None = None
) -> DataFrame:
    """Emit two feed rows per driver change: one closes the old assignment and one opens the new.

    A vehicle's first driver emits no rows. Pass `changes` to reuse a precomputed `assignment_changes` result.
    """
    previous = lag(struct(*ASSIGNMENT_COLUMNS)).over(
        Window.partitionBy("vin").orderBy("run_date")
    )
    swaps = (
        (changes or assignment_changes(state, sheets))
        .withColumn("old", previous)
        .filter(isnotnull("old"))
    )
    assignments_by_kind = create_map(
        lit("close"), "old", lit("open"), struct(*ASSIGNMENT_COLUMNS)
    )
    return swaps.select(
        "vin", "run_date", explode(assignments_by_kind).alias("row_kind", "held")
    ).select(
        "vin",
        "held.driver_id",
        "held.start_timestamp",
        when(col("row_kind") == "close", midnight_epoch("run_date")).alias(
            "end_timestamp"
        ),
        "held.daily_rate",
        "held.region",
        col("run_date").alias("dt"),
        "row_kind",
    )


def running_odometer(state: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return each distinct leg with its ending `odometer_reading`, accumulated from the saved state.

    Readings have one decimal place and never decrease: null or negative distances count as zero.
    """
    legs = slice_and_deduplicate(
        _extract_legs(sheets), LEG_ORDER, unix_date("run_date")
    )
    cumulative = with_running_sum(legs, LEG_ORDER, "driven", _driven_tenths())
    with_state = lookup_join(cumulative, state.select("vin", "odometer_km"), ["vin"])
    return with_state.select(
        *LEG_COLUMNS, _odometer_after("driven").alias("odometer_reading")
    )


def _build_state_versions(
    state: DataFrame, sheets: DataFrame, changes: DataFrame | None = None
) -> DataFrame:
    """Build per-vehicle state versions, valid from `run_date` (null for the saved state) to `until` (exclusive)."""
    assignment = struct(*ASSIGNMENT_COLUMNS).alias("held")
    saved = state.select("vin", assignment, "odometer_km")
    swaps = (
        (changes or assignment_changes(state, sheets))
        .dropna(subset=["run_date"])
        .select("vin", "run_date", assignment)
    )
    distances = (
        _extract_legs(sheets)
        .distinct()
        .groupBy("vin", "run_date")
        .agg(F.sum(_driven_tenths()).alias("driven"))
    )

    window = Window.partitionBy("vin").orderBy("run_date")
    window_columns = {
        "held": last("held", ignorenulls=True).over(window),
        "odometer_km": first("odometer_km").over(window),
        "driven": F.sum("driven").over(window),
        "until": lead("run_date").over(window),
    }
    odometer = coalesce(_odometer_after("driven"), "odometer_km").alias("odometer_km")
    return (
        saved.unionByName(swaps, allowMissingColumns=True)
        .unionByName(distances, allowMissingColumns=True)
        .withColumns(window_columns)
        .select("vin", "held.*", odometer, "run_date", "until")
    )


def upsert_state(state: DataFrame, sheets: DataFrame) -> DataFrame:
    """Apply trip sheets to the state, updating existing vehicles and inserting new ones.

    A new driver replaces the whole assignment. A sheet for the current driver leaves it unchanged, including the rate.
    """
    return (
        _build_state_versions(state, sheets)
        .filter(isnull("until"))
        .drop("run_date", "until")
    )


def build_daily_states(
    state: DataFrame,
    sheets: DataFrame,
    days: list[date],
    changes: DataFrame | None = None,
) -> DataFrame:
    """Build the `upsert_state` snapshot `as_of` each given day in a single pass over the sheets."""

    def is_effective_on(day: Column) -> Column:
        return ~coalesce((day < col("run_date")) | (day >= col("until")), lit(False))

    as_of = explode(F.filter(lit(days).cast("array<date>"), is_effective_on))
    return (
        _build_state_versions(state, sheets, changes)
        .withColumn("as_of", as_of)
        .drop("run_date", "until")
    )


def _get_latest_odometers(fuel: DataFrame) -> DataFrame:
    has_reading = isnotnull("fill_time") & isnotnull("odometer_reading")
    latest = F.max(when(has_reading, struct("fill_time", "odometer_reading")))[
        "odometer_reading"
    ]
    return fuel.filter(isnotnull("vin")).groupBy("vin").agg(latest.alias("odometer_km"))


def current_state(feed_history: DataFrame, fuel: DataFrame) -> DataFrame:
    """Reconstruct the state from landed files for each vehicle with an open assignment or a fill.

    The odometer comes from the latest fill, even for vehicles absent from the feed because they never changed drivers.
    """
    open_versions = feed_history.filter(isnull("end_timestamp")).select(
        "vin", *ASSIGNMENT_COLUMNS
    )
    return open_versions.join(_get_latest_odometers(fuel), "vin", "full")


def state_drift_audit(
    state: DataFrame, feed_history: DataFrame, fuel: DataFrame
) -> DataFrame:
    """Reconcile the saved state with the landed feed and fuel files, returning one row per vehicle and `finding`."""
    saved = state.select("vin", struct("driver_id", "odometer_km").alias("saved"))
    open_versions = feed_history.filter(isnull("end_timestamp")).select(
        "vin", struct("driver_id").alias("open")
    )
    joined = saved.join(_get_latest_odometers(fuel), "vin", "full").join(
        open_versions, "vin", "full"
    )

    has_state = isnotnull("saved")
    is_open = isnotnull("open")
    same_driver = col("saved.driver_id").eqNullSafe(col("open.driver_id"))
    findings = array(
        when(is_open & ~has_state, "no_state"),
        when(is_open & has_state & ~same_driver, "driver"),
        when(
            F.abs(col("saved.odometer_km") - col("odometer_km"))
            > ODOMETER_TOLERANCE_KM,
            "odometer",
        ),
    )
    return joined.select(
        "vin",
        explode(array_compact(findings)).alias("finding"),
        col("saved.driver_id").alias("state_driver"),
        col("open.driver_id").alias("feed_driver"),
        col("saved.odometer_km").alias("state_odometer"),
        col("odometer_km").alias("fuel_odometer"),
    )
