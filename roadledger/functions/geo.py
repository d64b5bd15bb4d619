"""Geospatial expressions for positions, distances and bounding boxes. Latitude and longitude are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    floor,
    greatest,
    isnan,
    least,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    try_divide,
)

EARTH_RADIUS_KM = 6371.0
MAP_CELLS_PER_DEGREE = 100
BOUNDS = ("min_lat", "max_lat", "min_long", "max_long")


def valid_position(lat: Column, lon: Column) -> Column:
    """Check that coordinates are in range and are not (0, 0), which trackers report without a GPS fix."""
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance in km between two positions."""
    hav_lat, hav_lon = (
        F.pow(sin(radians(delta) / 2), 2) for delta in (lat_b - lat_a, lon_b - lon_a)
    )
    half_angle = asin(
        sqrt(hav_lat + cos(radians(lat_a)) * cos(radians(lat_b)) * hav_lon)
    )
    # For antipodal points, floating-point error can push the sine just above 1, making asin return NaN.
    return nanvl(half_angle, lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def globe_coordinates(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to geocentric `x`, `y` and `z` in km, avoiding discontinuities at the poles and antimeridian."""
    lat, lon = radians(lat), radians(lon)
    return {
        "x": cos(lat) * cos(lon) * EARTH_RADIUS_KM,
        "y": cos(lat) * sin(lon) * EARTH_RADIUS_KM,
        "z": sin(lat) * EARTH_RADIUS_KM,
    }


def map_cell(degrees: Column) -> Column:
    """Return a coordinate's row or column index in the reporting grid, whose cells are about 1 km wide."""
    return floor(degrees * MAP_CELLS_PER_DEGREE).cast("int")


def valid_rectangle(bbox: Column) -> Column:
    """Check that a `BOUNDS` struct is a non-empty bounding box. Never returns null."""
    is_ordered = (bbox["min_lat"] <= bbox["max_lat"]) & (
        bbox["min_long"] <= bbox["max_long"]
    )
    return coalesce(
        is_ordered & ~isnan(bbox["max_lat"]) & ~isnan(bbox["max_long"]), lit(False)
    )


def in_rectangle(lat: Column, lon: Column, bbox: Column) -> Column:
    """Check whether a position is inside a `BOUNDS` struct, including its boundary."""
    return lat.between(bbox["min_lat"], bbox["max_lat"]) & lon.between(
        bbox["min_long"], bbox["max_long"]
    )


def rectangles_intersect(a: Column, b: Column) -> Column:
    """Check whether two valid bounding boxes overlap or touch."""
    return (
        (a["min_lat"] <= b["max_lat"])
        & (b["min_lat"] <= a["max_lat"])
        & (a["min_long"] <= b["max_long"])
        & (b["min_long"] <= a["max_long"])
    )


def rectangle_contains(outer: Column, inner: Column) -> Column:
    """Check whether `outer` fully contains `inner`. Both must be valid bounding boxes."""
    return in_rectangle(inner["min_lat"], inner["min_long"], outer) & in_rectangle(
        inner["max_lat"], inner["max_long"], outer
    )


def segment_intersects_rectangle(
    lat_a: Column,
    lon_a: Column,
    lat_b: Column,
    lon_b: Column,
    bbox: Column,
    inset: float = 0.0,
) -> Column:
    """Check whether a line segment intersects a bounding box shrunk by `inset` on every side.

    Uses Liang-Barsky clipping: each axis gives an interval along the segment, and the two must overlap.
    """
    can_intersect = lit(True)
    entries = [lit(0.0)]
    exits = [lit(1.0)]
    for start, end, axis in ((lat_a, lat_b, "lat"), (lon_a, lon_b, "long")):
        low = bbox[f"min_{axis}"] + inset
        high = bbox[f"max_{axis}"] - inset
        can_intersect &= (low <= high) & ((start != end) | start.between(low, high))
        t_low = try_divide(low - start, end - start)
        t_high = try_divide(high - start, end - start)
        entries.append(least(t_low, t_high))
        exits.append(greatest(t_low, t_high))
    return can_intersect & (greatest(*entries) <= least(*exits))
