"""Douglas-Peucker trip simplification that gives exact results regardless of trip length."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    greatest,
    hypot,
    inline,
    lag,
    least,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
)

from roadledger.operators.joins import lookup_join
from roadledger.operators.kernels import simplify_lines
from roadledger.operators.slices import is_sliced
from roadledger.plans.tracks.points import TRACK_ORDER, unbroken
from roadledger.plans.tracks.trips import with_trip
from roadledger.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

SIMPLIFY_TOLERANCE_DEGREES = 0.001
MAX_POINTS_PER_LINE = 2**16

_TRIP_KEY = ["vin", "trip_start"]
_POINT_COLUMNS = ["event_ts", "latitude", "longitude"]


def track_simplify(
    points: DataFrame,
    tolerance: float = SIMPLIFY_TOLERANCE_DEGREES,
    points_per_line: int = MAX_POINTS_PER_LINE,
) -> DataFrame:
    """Simplify each trip so that every dropped point is within `tolerance` degrees of the resulting polyline.

    Trips with fewer than `points_per_line` points, all in one partition, are simplified in a single pass.
    Longer trips and those of hot-key vehicles are deferred and split before being simplified.
    """
    window = TRACK_ORDER.window(points)
    event_time = struct("event_ts")
    is_trip_start = ~coalesce(
        unbroken(lag(event_time).over(window), event_time), lit(False)
    )
    numbered = points.withColumns(
        {"number": row_number().over(window), "departs": is_trip_start}
    )
    sessionized = numbered.withColumn(
        "first", F.max(when(col("departs"), col("number"))).over(window)
    )
    chunk_index = floor((col("number") - col("first")) / points_per_line).alias("part")
    is_single_chunk = (col("part") == 0) & (count("*") < points_per_line)
    slice_id = F.max("slice") if is_sliced(points) else lit(None).cast("long")
    lines = sessionized.groupBy(*TRACK_ORDER.parts(points), "first", chunk_index).agg(
        sort_array(collect_list(struct(*_POINT_COLUMNS))).alias("points"),
        (is_single_chunk & slice_id.isNull()).alias("is_whole"),
    )
    lines = lines.filter("size(points) > 1 OR NOT is_whole").select(
        "vin", "points", "is_whole"
    )
    simplified, metrics = materialize_with_metrics(
        _simplify_polylines(lines, tolerance), set_aside=count_if(~col("is_whole"))
    )

    line_start = col("points")[0]["event_ts"]
    results = [
        simplified.filter("is_whole").select(
            "vin", line_start.alias("trip_start"), inline("points")
        )
    ]
    if metrics["set_aside"]:
        deferred = simplified.filter("NOT is_whole").select(
            "vin", unix_micros(line_start).alias("slice"), inline("points")
        )
        trips = materialize(
            with_trip(deferred).select(
                *_TRIP_KEY, struct(*_POINT_COLUMNS).alias("point")
            )
        )
        results += _split_and_simplify(trips, tolerance, points_per_line)
    return reduce(DataFrame.unionByName, results).select(
        "vin", "event_ts", "trip_start", "latitude", "longitude"
    )


def _simplify_polylines(lines: DataFrame, tolerance: float) -> DataFrame:
    return lines.mapInArrow(
        partial(simplify_lines, tolerance=tolerance, only="is_whole"), lines.schema
    )


def _distance_to_segment(point: Column, a: Column, b: Column) -> Column:
    """Return the planar distance in degrees from `point` to the segment between `a` and `b`."""
    (dy, dx), (py, px) = (
        [target[axis] - a[axis] for axis in _POINT_COLUMNS[1:]] for target in (b, point)
    )
    projection = least(
        greatest(try_divide(py * dy + px * dx, dy**2 + dx**2), lit(0.0)), lit(1.0)
    )
    return hypot(py - projection * dy, px - projection * dx)


def _split_and_simplify(
    trips: DataFrame, tolerance: float, points_per_line: int
) -> list[DataFrame]:
    """Run the first Douglas-Peucker splits as aggregations, then simplify each segment once it fits in one task."""
    endpoints = materialize(
        trips.groupBy(*_TRIP_KEY)
        .agg(F.min("point").alias("a"), F.max("point").alias("b"))
        .filter("a < b")
    )
    results = [endpoints.select(*_TRIP_KEY, inline(array("a", "b")))]
    checkpointer = IterationCheckpointer()
    point, a, b, split_point = map(col, ("point", "a", "b", "peak"))
    interior = lookup_join(trips, endpoints, _TRIP_KEY, "inner")
    segment_key = [*_TRIP_KEY, "a", "b"]
    while True:
        interior, metrics = checkpointer.store(
            interior.filter((a < point) & (point < b)), points=count("*")
        )
        if not metrics["points"]:
            return results
        distance = _distance_to_segment(point, a, b)
        farthest = max_by(
            point, struct(distance, -unix_micros(point["event_ts"]))
        ).alias("peak")
        segment_aggs = F.max(distance).alias("off_line"), (
            count("*") < points_per_line
        ).alias("is_whole")
        over_tolerance = materialize(
            interior.groupBy(*segment_key)
            .agg(farthest, *segment_aggs)
            .filter(col("off_line") > tolerance)
        )

        small_segments = lookup_join(
            interior, over_tolerance.filter("is_whole"), segment_key, "inner"
        ).groupBy(*segment_key, "is_whole")
        lines = small_segments.agg(
            concat(array(a), sort_array(collect_list(point)), array(b)).alias("points")
        )
        simplified_interior = _simplify_polylines(lines, tolerance).select(
            *_TRIP_KEY, inline(F.slice("points", 2, size("points") - 2))
        )
        large_segments = over_tolerance.filter("NOT is_whole")
        results.append(
            materialize(
                simplified_interior.union(large_segments.select(*_TRIP_KEY, "peak.*"))
            )
        )
        new_endpoints = {
            "a": when(point < split_point, a).otherwise(split_point),
            "b": when(point < split_point, split_point).otherwise(b),
        }
        interior = (
            lookup_join(interior, large_segments, segment_key, "inner")
            .withColumns(new_endpoints)
            .select(*interior.columns)
        )
