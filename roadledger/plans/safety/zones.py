"""Geofencing against rectangular restricted zones. Where zones overlap, the lowest `zone_order` takes precedence."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
)

from roadledger.functions.geo import (
    BOUNDS,
    in_rectangle,
    rectangle_contains,
    segment_intersects_rectangle,
    valid_rectangle,
)
from roadledger.functions.times import seconds_between
from roadledger.operators.grid import Grid
from roadledger.operators.joins import BROADCAST_LIMIT_BYTES, estimate_size_bytes
from roadledger.operators.sequences import runs
from roadledger.plans.tracks.points import TRACK_ORDER, unbroken
from roadledger.sources.scratch import materialize_with_metrics

# A track must reach this far inside a zone to count as a crossing, which excludes travel along the boundary.
CROSSING_INSET_DEGREES = 1e-7
CELL_REPLICATION_FACTOR = 16


def _valid_zones(zones: DataFrame, column_name: str) -> DataFrame:
    """Return the zones with valid bounds, packed into a single struct column that sorts by `zone_order`."""
    return zones.select(
        struct("zone_order", "zone_name", *BOUNDS).alias(column_name)
    ).filter(valid_rectangle(col(column_name)))


def find_containing_zone(lat: Column, lon: Column, zones: Column) -> Column:
    """Return the first struct in the `zones` array that contains the position, or null if none does."""
    return get(F.filter(zones, lambda zone: in_rectangle(lat, lon, zone)), 0)


@dataclass(frozen=True)
class ZoneIndex:
    """Spatial index of the zones intersecting each grid cell, materialized so that a stream uses a fixed snapshot.

    A position is tested only against the zones in its own cell at each populated level. The lookup is
    stateless, keeps one row per event, and needs no shuffle for levels small enough to broadcast. Larger
    levels use a salted join: each cell is replicated so that events in hot cells are spread across tasks.
    """

    grid: Grid
    cells: DataFrame
    fits_broadcast: dict[int, bool]

    @classmethod
    def build(
        cls,
        zones: DataFrame,
        grid: Grid | None = None,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    ) -> "ZoneIndex":
        """Build the index from zones with `zone_order`, `zone_name` and the four bounds columns."""
        grid, zone = grid or Grid(), col("zone")
        zone_cells = grid.with_cells(
            _valid_zones(zones, "zone").withColumn("level", grid.home_level(zone)), zone
        )
        cells = zone_cells.groupBy("level", "cell").agg(
            sort_array(collect_list(zone)).alias("zones")
        )
        size_metrics = {
            str(level): estimate_size_bytes(cells, col("level") == level)
            for level in range(grid.top_level + 1)
        }
        materialized, level_sizes = materialize_with_metrics(cells, **size_metrics)
        return cls(
            grid,
            materialized,
            {
                int(level): size <= broadcast_limit
                for level, size in level_sizes.items()
                if size
            },
        )

    def tag(self, events: DataFrame) -> DataFrame:
        """Add `is_restricted_zone`, which is never null, and the first matching zone's order and name."""
        lat, lon = col("latitude"), col("longitude")
        joined, matches = events, []
        for level, fits_broadcast in sorted(self.fits_broadcast.items()) or [(0, True)]:
            cell_col = f"_cell_{level}"
            zones_col = f"_zones_{level}"
            salt_col = f"_copy_{level}"
            level_cells = (
                self.cells.filter(col("level") == level)
                .select("cell", "zones")
                .toDF(cell_col, zones_col)
            )
            join_condition = self.grid.cell_of(lat, lon, lit(level)) == col(cell_col)
            if fits_broadcast:
                level_cells = broadcast(level_cells)
            else:
                level_cells = level_cells.withColumn(
                    salt_col,
                    explode(sequence(lit(0), lit(CELL_REPLICATION_FACTOR - 1))),
                )
                join_condition &= pmod(
                    F.hash(lat, lon), lit(CELL_REPLICATION_FACTOR)
                ) == col(salt_col)
            joined = joined.join(level_cells, join_condition, "left")
            matches.append(find_containing_zone(lat, lon, col(zones_col)))
        first_match = least(*matches) if len(matches) > 1 else matches[0]
        return joined.withColumn("_zone", first_match).select(
            *events.columns,
            isnotnull("_zone").alias("is_restricted_zone"),
            "_zone.zone_order",
            "_zone.zone_name",
        )


def tag_zones(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Tag each batch or streaming event with the first zone that contains its position; see `ZoneIndex`."""
    return ZoneIndex.build(zones).tag(events)


def audit_zones(zones: DataFrame) -> DataFrame:
    """Add `is_valid`, the `earlier_overlaps` count and `is_shadowed` (fully contained in a single earlier zone)."""
    zone, other = col("zone"), col("other")
    overlaps = (
        Grid()
        .touching_pairs(
            _valid_zones(zones, "zone"), "zone", _valid_zones(zones, "other"), "other"
        )
        .filter(other["zone_order"] < zone["zone_order"])
        .groupBy(zone["zone_order"].alias("zone_order"))
        .agg(
            count("*").alias("earlier_overlaps"),
            bool_or(rectangle_contains(other, zone)).alias("is_shadowed"),
        )
    )
    audited = zones.withColumn("is_valid", valid_rectangle(struct(*BOUNDS))).join(
        overlaps, "zone_order", "left"
    )
    return audited.fillna({"earlier_overlaps": 0, "is_shadowed": False})


def zone_visits(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Sessionize each vehicle's consecutive track points in the same zone into visits, with dwell time."""
    visits = runs(
        tag_zones(points, zones),
        TRACK_ORDER,
        ["zone_order", "zone_name"],
        of=col("is_restricted_zone"),
        continues=lambda prev, curr: (prev["zone_order"] == curr["zone_order"])
        & unbroken(prev, curr),
    )
    return visits.select(
        "vin",
        "first.zone_order",
        "first.zone_name",
        col("first.event_ts").alias("first_ts"),
        col("last.event_ts").alias("last_ts"),
        seconds_between("first.event_ts", "last.event_ts").alias("dwell_seconds"),
        col("length").alias("points"),
    )


def zone_crossings(steps: DataFrame, zones: DataFrame) -> DataFrame:
    """Return driven steps that intersect a zone while both endpoints lie outside it."""
    lat_a, lon_a, lat_b, lon_b = map(col, ("from_lat", "from_lon", "to_lat", "to_lon"))
    bounds = (
        least(lat_a, lat_b),
        greatest(lat_a, lat_b),
        least(lon_a, lon_b),
        greatest(lon_a, lon_b),
    )
    bbox = struct(
        *(bound.alias(name) for bound, name in zip(bounds, BOUNDS, strict=True))
    )
    moving_steps = steps.filter(
        ((lat_a != lat_b) | (lon_a != lon_b)) & col("is_driven")
    ).withColumn("box", bbox)
    zone = col("zone")
    return (
        Grid()
        .touching_pairs(moving_steps, "box", _valid_zones(zones, "zone"), "zone")
        .filter(~in_rectangle(lat_a, lon_a, zone) & ~in_rectangle(lat_b, lon_b, zone))
        .filter(
            segment_intersects_rectangle(
                lat_a, lon_a, lat_b, lon_b, zone, CROSSING_INSET_DEGREES
            )
        )
        .select("vin", "from_ts", "to_ts", "zone.zone_order", "zone.zone_name")
    )
