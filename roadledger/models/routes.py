"""Baseline routes between locations, and detection of trips that deviate from them.

A lane is an undirected pair of locations. Its baseline route is the set of map cells visited by a minimum share
of its historical trips, buffered by one cell, so it can include several alternative routes. Round trips and
lanes with too few historical trips fall back to a fleet-wide baseline. Trips are joined to these cell sets,
which avoids pairwise trip comparisons.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    percentile_approx,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from roadledger.functions.geo import haversine_km, map_cell
from roadledger.functions.times import seconds_between, utc_date
from roadledger.operators.joins import broadcast_if_small, lookup_join
from roadledger.operators.slices import split_unsliced_and_sliced
from roadledger.periods import TRACKING_CUTOFF
from roadledger.plans.tracks.network import LANE_COLUMNS
from roadledger.plans.tracks.points import (
    TRACK_ORDER,
    is_jump,
    km_between,
    track_points,
)
from roadledger.plans.tracks.trips import with_trip
from roadledger.sources.scratch import materialize
from roadledger.sources.tables import read_table

TRIP = ["vin", "start_ts"]
CELL = ["cell_lat", "cell_lon"]
POSITION = ["latitude", "longitude"]
SEGMENT_KM = 0.5
# A trip's cells are grouped into square tiles of this width, so row size is bounded regardless of trip length.
TILE_CELLS = 128

_BBOX_AGGREGATES = {
    f"{agg_fn.__name__}_{axis}": (agg_fn, axis)
    for agg_fn in (F.min, F.max)
    for axis in POSITION
}

# Minimum historical trips for a lane to have a baseline, and minimum share of them for a cell to be included.
MIN_LANE_TRIPS, USUAL_SHARE = 3, 0.25
# Off-route or excess distance must reach both this absolute threshold and this share of the reference length.
DETOUR_KM, DETOUR_SHARE = 2.0, 0.1


def trip_cells(points: DataFrame) -> DataFrame:
    """Return the `km` driven per trip and map cell, with the end time and position of the last step in that cell.

    Steps are interpolated into short segments. GPS jumps are not split and add no distance. A trip's `first` point
    gets a separate zero-distance row, which keeps all aggregates numeric and avoids a sort-based aggregation.
    """
    prev = col("previous")
    curr = struct("event_ts", *POSITION)
    is_trip_start = col("event_ts") == col("trip_start")
    km = when(
        is_jump(km_between(prev, curr), seconds_between(prev["event_ts"], "event_ts")),
        0.0,
    ).otherwise(km_between(prev, curr))
    steps = (
        with_trip(points, POSITION)
        .withColumn("previous", when(is_trip_start, curr).otherwise(prev))
        .withColumn("km", km)
    )

    num_segments = greatest(ceil(col("km") / SEGMENT_KM), lit(1))
    fraction = (col("piece") - 0.5) / num_segments
    delta_lon = pmod(curr["longitude"] - prev["longitude"] + 180, lit(360)) - 180
    lat = prev["latitude"] + fraction * (curr["latitude"] - prev["latitude"])
    lon = pmod(prev["longitude"] + fraction * delta_lon + 180, lit(360)) - 180
    cell_cols = map_cell(lat).alias("cell_lat"), map_cell(lon).alias("cell_lon")
    first_point = when(is_trip_start, struct(*POSITION, "driver_id")).alias("first")
    last_point_aggs = F.max("event_ts").alias("event_ts"), *(
        max_by(axis, "event_ts").alias(axis) for axis in POSITION
    )
    return (
        steps.withColumn("piece", explode(sequence(lit(1), num_segments)))
        .groupBy("vin", col("trip_start").alias("start_ts"), *cell_cols, first_point)
        .agg(F.sum(col("km") / num_segments).alias("km"), *last_point_aggs)
    )


def _aggregate_tiles(points: DataFrame) -> DataFrame:
    """Aggregate `trip_cells` to one row per trip and tile: driven `cells`, total `km`, bounding box and endpoints.

    Only skewed vehicles need a shuffle. All others are aggregated in the same task that sorted their track.
    """
    is_driven = col("km") > 0
    tile_cols = [
        floor(col(axis) / TILE_CELLS).alias(f"tile_of_{axis}") for axis in CELL
    ]
    tile_aggs = [
        collect_list(when(is_driven, struct(*CELL, "km"))).alias("cells"),
        F.sum("km").alias("km"),
        F.min("first").alias("first"),
        F.max(struct("event_ts", *POSITION)).alias("last"),
        *(
            agg_fn(when(is_driven, col(axis))).alias(name)
            for name, (agg_fn, axis) in _BBOX_AGGREGATES.items()
        ),
    ]
    track_dfs = split_unsliced_and_sliced(points.drop("speed_kmph"), TRACK_ORDER)
    return reduce(
        DataFrame.unionByName,
        (trip_cells(df).groupBy(*TRIP, *tile_cols).agg(*tile_aggs) for df in track_dfs),
    )


def _expand_to_neighbours(cells: DataFrame) -> DataFrame:
    for axis in CELL:
        cells = cells.withColumn(axis, explode(sequence(col(axis) - 1, col(axis) + 1)))
    return cells


def _summarize_trips(tiles: DataFrame, cutoff: date) -> DataFrame:
    """Return each trip's endpoints, distance, bounding box diagonal (`span_km`) and `is_past` flag."""
    bbox = (agg_fn(name) for name, (agg_fn, _) in _BBOX_AGGREGATES.items())
    first_point = F.min("first")
    last_point = F.max("last")
    endpoint_cells = (
        map_cell(point[axis])
        for point in (first_point, last_point)
        for axis in POSITION
    )
    trips = tiles.groupBy(*TRIP).agg(
        last_point["event_ts"].alias("end_ts"),
        first_point["driver_id"].alias("driver_id"),
        *(
            cell.alias(name)
            for cell, name in zip(endpoint_cells, LANE_COLUMNS, strict=True)
        ),
        F.sum("km").alias("distance_km"),
        km_between(first_point, last_point).alias("direct_km"),
        coalesce(haversine_km(*bbox), lit(0.0)).alias("span_km"),
        (utc_date(last_point["event_ts"]) < cutoff).alias("is_past"),
    )
    return trips.filter("end_ts > start_ts")


def _with_lane(trips: DataFrame) -> DataFrame:
    """Add `lane` (null for round trips), snapping each endpoint to the nearby cell with most historical endpoints."""
    endpoints = [
        struct(col(f"{end}_lat").alias(CELL[0]), col(f"{end}_lon").alias(CELL[1]))
        for end in ("from", "to")
    ]
    endpoint_counts = (
        trips.filter("is_past").select(inline(array(*endpoints))).groupBy(*CELL).count()
    )
    candidates = _expand_to_neighbours(
        endpoint_counts.withColumn(
            "offer", struct("count", struct(*CELL).alias("place"))
        )
    )
    locations = materialize(
        candidates.groupBy(*CELL).agg(F.max("offer")["place"].alias("place"))
    )
    for end, original_cell in zip(("from", "to"), endpoints, strict=True):
        trips = lookup_join(
            trips,
            locations.toDF(f"{end}_lat", f"{end}_lon", end),
            [f"{end}_lat", f"{end}_lon"],
        )
        trips = trips.withColumn(end, coalesce(end, original_cell))
    # A cell's row and column each fit in 16 bits, so a lane packs into a collision-free 64-bit key.
    from_key, to_key = (
        col(end)[CELL[0]].cast("long") * 2**16 + col(end)[CELL[1]]
        for end in ("from", "to")
    )
    lane = when(
        from_key != to_key, least(from_key, to_key) * 2**32 + greatest(from_key, to_key)
    )
    return trips.withColumn("lane", lane).drop("from", "to")


def _explode_trip_cells(tiles: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the given trips' cells with their lane, exploding the cell arrays only after the join."""
    trip_lanes = trips.select(*TRIP, "lane", "past_trips")
    return lookup_join(tiles.select(*TRIP, "cells"), trip_lanes, TRIP, "inner").select(
        *trip_lanes.columns, inline("cells")
    )


def build_baseline_routes(historical_cells: DataFrame) -> DataFrame:
    """Return the baseline cells and their neighbours per known `lane`. A null lane holds the fleet-wide baseline."""
    visit_counts = materialize(
        historical_cells.groupBy("lane", "past_trips", *CELL).count()
    )
    frequent_cells = visit_counts.filter(
        col("count") >= USUAL_SHARE * col("past_trips")
    )
    candidates = frequent_cells.unionByName(
        visit_counts.groupBy(*CELL).agg(F.sum("count").alias("count")),
        allowMissingColumns=True,
    )
    return (
        _expand_to_neighbours(candidates.filter("count > 1"))
        .select("lane", *CELL)
        .distinct()
    )


def _exceeds_detour_threshold(excess_km: Column, length: Column) -> Column:
    return excess_km >= greatest(lit(DETOUR_KM), length * DETOUR_SHARE)


def find_detours(points: DataFrame, cutoff: date) -> DataFrame:
    """Evaluate trips ending on or after the cutoff against baseline routes built from earlier trips.

    The `is_detour` rule depends on `basis`. For 'lane', the distance off the lane's baseline must reach the detour
    threshold. For 'fleet', the same threshold applies to the fleet-wide baseline and the trip must also be overlong,
    since a direct route to a new location is not a detour; its `usual_km` is the direct distance times the fleet's
    median circuity factor. A 'round_trip' only needs to deviate from the fleet-wide baseline, and its direct
    distance is twice its bounding box diagonal.
    """
    tiles = materialize(_aggregate_tiles(points))
    trips_with_lane = materialize(
        _with_lane(materialize(_summarize_trips(tiles, cutoff)))
    )
    historical_trips = trips_with_lane.filter("is_past AND lane IS NOT NULL")
    # If a lane has baseline routes of different lengths, this percentile selects the longest.
    lane_baseline_km = percentile_approx("distance_km", 1 - USUAL_SHARE).alias(
        "usual_km"
    )
    lane_stats = historical_trips.groupBy("lane").agg(
        count("*").alias("past_trips"), lane_baseline_km
    )
    is_known_lane = isnotnull("past_trips")
    basis = (
        when(is_known_lane, "lane")
        .when(isnull("lane"), "round_trip")
        .otherwise("fleet")
    )
    trips = lookup_join(
        trips_with_lane,
        lane_stats.filter(col("past_trips") >= MIN_LANE_TRIPS),
        ["lane"],
    )
    trips = materialize(
        trips.withColumns({"basis": basis, "lane": when(is_known_lane, col("lane"))})
    )

    starts_before_cutoff = utc_date("start_ts") < cutoff
    eval_trips = trips.filter("NOT is_past")
    pre_cutoff_tiles = tiles.filter(starts_before_cutoff)
    tiles_without_km = pre_cutoff_tiles.withColumn(
        "cells", transform("cells", lambda cell: cell.dropFields("km"))
    )
    baseline_routes = build_baseline_routes(
        _explode_trip_cells(tiles_without_km, trips.filter("is_past"))
    )
    # At most one trip per vehicle spans the cutoff, so broadcast those trips to avoid reshuffling pre-cutoff tiles.
    in_progress_cells = _explode_trip_cells(
        pre_cutoff_tiles, broadcast_if_small(eval_trips.filter(starts_before_cutoff))
    )
    eval_cells = _explode_trip_cells(
        tiles.filter(~starts_before_cutoff), eval_trips
    ).unionByName(in_progress_cells)
    off_route_cells = lookup_join(
        eval_cells, baseline_routes, ["lane", *CELL], "left_anti", nulls_match=True
    )
    off_route_km = coalesce("km", lit(0.0))
    distance_km = col("distance_km")
    circuity_factor = historical_trips.agg(
        percentile_approx(try_divide("distance_km", "direct_km"), 0.5)
    ).scalar()
    direct_km = when(col("basis") == "round_trip", 2 * col("span_km")).otherwise(
        col("direct_km")
    )
    baseline_km = coalesce("usual_km", direct_km * circuity_factor, direct_km)
    is_overlong = _exceeds_detour_threshold(distance_km - baseline_km, baseline_km)
    return eval_trips.join(
        off_route_cells.groupBy(*TRIP).agg(F.sum("km").alias("km")), TRIP, "left"
    ).select(
        *TRIP,
        "end_ts",
        "driver_id",
        *LANE_COLUMNS,
        "distance_km",
        "basis",
        "past_trips",
        baseline_km.alias("usual_km"),
        off_route_km.alias("off_route_km"),
        try_divide(off_route_km, greatest(distance_km, off_route_km)).alias(
            "off_route_share"
        ),
        (
            _exceeds_detour_threshold(off_route_km, distance_km)
            & (is_overlong | (col("basis") != "fleet"))
        ).alias("is_detour"),
        is_overlong.alias("is_overlong"),
    )


def route_detours(
    spark: SparkSession, data_dir: str, cutoff: date = TRACKING_CUTOFF
) -> DataFrame:
    """Build baseline routes from trips before the cutoff, and flag later trips that deviate from them."""
    return find_detours(track_points(read_table(spark, data_dir, "gps_pings")), cutoff)
