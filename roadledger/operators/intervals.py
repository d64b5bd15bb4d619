"""Time interval operators: sessionization, point-in-time joins and overlap detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    log,
    sequence,
    struct,
    when,
    xxhash64,
)

from roadledger.functions.times import DAY, HOUR, seconds_between, time_slot
from roadledger.operators.joins import block_join
from roadledger.operators.sequences import with_next, with_previous, with_running_max
from roadledger.operators.slices import Ordering, slice_hot_keys
from roadledger.sources.scratch import materialize, materialize_with_metrics

SCALE_GROWTH_FACTOR = 8


def aggregate_activity_spans(
    df: DataFrame, key: str, time_col: str, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Pre-aggregate events into one span (`start_ts`, `end_ts`) per key and time `slot` of `gap_seconds`.

    Two events in one slot cannot be more than the gap apart, so no session boundary is lost, and
    even a hot key produces at most one span per slot.
    """
    bounds = F.min(time_col).alias("start_ts"), F.max(time_col).alias("end_ts")
    return df.groupBy(key, time_slot(time_col, gap_seconds).alias("slot")).agg(
        *bounds, *aggregates
    )


def sessionize(
    spans: DataFrame, key: str, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Merge spans, which may overlap, into sessions with a `start_ts`, an `end_ts` and the given aggregates.

    An inactivity gap longer than `gap_seconds` starts a new session.
    """
    window = Window.partitionBy(key).orderBy("start_ts", "end_ts")
    previous_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        seconds_between(previous_max_end, "start_ts") > gap_seconds, lit(True)
    )
    return (
        spans.withColumn("_opened", when(is_session_start, col("start_ts")))
        .withColumn("_opened", F.max("_opened").over(window))
        .groupBy(key, col("_opened").alias("start_ts"))
        .agg(F.max("end_ts").alias("end_ts"), *aggregates)
    )


def point_in_time_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    as_of: Column,
    start: str,
    end: str,
    slice_seconds: int = HOUR,
) -> DataFrame:
    """Add `version`: a struct of the key's row in `versions` that is valid at the event time, or null.

    Times are whole epoch seconds. A key's versions must not overlap; each is valid over [start, end),
    and a null end is open-ended. A range join would compare each event with the key's whole history.
    Instead, both inputs are unioned into one timeline and the latest version is forward-filled.
    Both inputs are read several times.
    """
    version = struct(
        start, *(name for name in versions.columns if name not in (key, start))
    )
    version_rows = versions.filter(isnotnull(key)).select(
        key, col(start).alias("_at"), version.alias("_version")
    )
    # Versions have a null `_turn`, so they sort before same-second events. The hash lets tied events be sliced.
    event_rows = events.withColumns({"_at": as_of, "_turn": xxhash64(*events.columns)})
    ordering = Ordering([key], ["_at", "_turn"])
    period = floor(col("_at") / slice_seconds)
    timeline = slice_hot_keys(
        event_rows.unionByName(version_rows, allowMissingColumns=True), ordering, period
    )

    latest = col("_latest")
    active_version = when(latest[end].isNull() | (col("_at") < latest[end]), latest)
    forward_filled = with_running_max(
        timeline, ordering, "_latest", col("_version")
    ).filter(isnotnull("_turn"))
    return forward_filled.select(*events.columns, active_version.alias("version"))


def find_overlapping_pairs(
    intervals: DataFrame, key: str, start: str, end: str, id_cols: Sequence[str]
) -> DataFrame:
    """Return each overlapping pair of a key's intervals once, as structs `earlier` and `later` ordered by start.

    Intervals are non-empty and half-open in whole seconds, a null end is open-ended, and `id_cols`
    distinguishes those with the same key and start. Two overlap if one starts inside the other. An interval that
    covers a start is indexed by slots no longer than itself, and each covered start probes its own slot
    at every slot size in use, so the join's input and candidates stay proportional to the actual overlaps.
    """
    materialized, metrics = materialize_with_metrics(intervals, last_start=F.max(start))
    # Only start times are probed, so there is no need to index beyond the latest start.
    last_second = least(col(end) - 1, lit(metrics["last_start"]).cast("long"))
    covering, covered = _find_overlap_candidates(
        materialized, Ordering([key], [start, *id_cols, end]), last_second
    )
    length = last_second - col(start) + 1
    slot_size = F.pow(
        lit(SCALE_GROWTH_FACTOR), floor(log(float(SCALE_GROWTH_FACTOR), length))
    ).cast("long")
    slot_sizes = sorted(
        row[0] for row in covering.select(slot_size).distinct().collect()
    )

    interval = struct(start, *id_cols, end)
    first_slot = floor(col(start) / col("_scale"))
    last_slot = floor(last_second / col("_scale"))
    indexed = covering.withColumn("_scale", slot_size).select(
        key,
        "_scale",
        explode(sequence(first_slot, last_slot)).alias("_slot"),
        interval.alias("earlier"),
    )
    probes = covered.withColumn(
        "_scale", explode(lit(slot_sizes).cast("array<long>"))
    ).select(key, "_scale", first_slot.alias("_slot"), interval.alias("later"))
    earlier, later = col("earlier"), col("later")
    starts_inside = (earlier < later) & (
        earlier[end].isNull() | (later[start] < earlier[end])
    )
    # Disable broadcast: Spark would estimate the size from the materialized rows, before the explode into slots.
    candidates = block_join(
        probes, indexed, [key, "_scale", "_slot"], may_broadcast=False
    )
    return candidates.filter(starts_inside).select(key, earlier, later)


def _find_overlap_candidates(
    intervals: DataFrame, ordering: Ordering, last_second: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the intervals that contain a later interval's start, and those that start inside an earlier one.

    One sort finds both: the former contain the next start, and the latter start before the running maximum end.
    """
    start = ordering.order[0]
    sliced = slice_hot_keys(intervals, ordering, floor(col(start) / DAY)).withColumn(
        "_last", last_second
    )
    with_neighbours = with_previous(
        with_next(sliced, ordering, [start]), ordering, ["_last"]
    )
    flagged = with_running_max(
        with_neighbours, ordering, "_reached", col("previous._last")
    ).select(
        *ordering.columns,
        (col("next")[start] <= col("_last")).alias("_covers"),
        (col(start) <= col("_reached")).alias("_is_covered"),
    )
    overlapping = materialize(flagged.filter("_covers OR _is_covered"))
    return overlapping.filter("_covers"), overlapping.filter("_is_covered")
