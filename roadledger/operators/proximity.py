"""Proximity joins and clustering for latitude/longitude points.

Points are indexed in a 3D Cartesian grid, which avoids special handling for the poles and
the antimeridian.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from roadledger.functions.geo import EARTH_RADIUS_KM, globe_coordinates, haversine_km
from roadledger.operators.graphs import connected_components
from roadledger.operators.joins import block_join, lookup_join
from roadledger.operators.ranking import top_k_per_key
from roadledger.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

AXES = ("x", "y", "z")
CUBE_COLUMNS = ("_cube_x", "_cube_y", "_cube_z")

# Cube width as a multiple of the search radius, and the point count above which a cube is considered dense.
SEARCH_CUBE_WIDTHS, CROWD = 4, 256
MAX_COMPARISONS_PER_CELL_PAIR = 4_096
SUBDIVISION_FACTOR = 4


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumns(globe_coordinates(col("latitude"), col("longitude")))


def _explode_to_cubes(df: DataFrame, width: float, radius: float = 0.0) -> DataFrame:
    """Explode each row into one row per grid cube within `radius` of it along every axis."""
    for axis, name in zip(AXES, CUBE_COLUMNS, strict=True):
        first, last = (
            floor((col(axis) + offset) / width) for offset in (-radius, radius)
        )
        df = df.withColumn(name, explode(sequence(first, last)) if radius else first)
    return df


def _is_within_distance(radius_km: float, a: Column, b: Column) -> Column:
    return (
        haversine_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"])
        <= radius_km
    )


def find_nearby_pairs(
    points: DataFrame,
    keys: Sequence[str],
    id_col: str,
    radius_km: float,
    among: DataFrame | None = None,
    join: Callable[[DataFrame, DataFrame, list[str]], DataFrame] = block_join,
) -> DataFrame:
    """Return ID pairs (`a` < `b`) of points that match on `keys` and are at most `radius_km` apart.

    `points` must have `latitude` and `longitude` columns and is scanned multiple times. If `among` is given,
    `b` is taken from it instead.
    """
    width = SEARCH_CUBE_WIDTHS * radius_km
    point = struct(id_col, "latitude", "longitude")
    # Lead the join key with a hash: one numeric column sorts much faster than several columns.
    cube_hash = xxhash64(*keys, *CUBE_COLUMNS).alias("_spot")
    left = _explode_to_cubes(
        _with_cartesian_coordinates(points), width, radius_km
    ).select(cube_hash, *keys, point.alias("a"))
    right = _explode_to_cubes(
        _with_cartesian_coordinates(among or points), width
    ).select(cube_hash, *keys, point.alias("b"))
    a, b = col("a"), col("b")
    return (
        join(left, right, ["_spot", *keys])
        .filter((a[id_col] < b[id_col]) & _is_within_distance(radius_km, a, b))
        .select(*keys, a[id_col].alias("a"), b[id_col].alias("b"))
    )


def find_repeated_encounters(
    points: DataFrame,
    id_col: str,
    period_col: str,
    time_col: str,
    radius_km: float,
    min_count: int,
    max_density: int = CROWD,
) -> DataFrame:
    """Return nearby pairs per time slot, covering at least all pairs that meet `min_count` times in a period.

    Expects one point per ID and time slot. To avoid pairwise comparison in briefly dense cubes, each ID defers
    its `min_count` - 1 densest time slots per period, since a qualifying pair must also meet in another
    slot (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). The deferred slots are then
    checked only for the resulting candidate pairs.
    """
    keys = [period_col, time_col]
    cube_keys = [time_col, *CUBE_COLUMNS]
    indexed = _explode_to_cubes(
        _with_cartesian_coordinates(points), SEARCH_CUBE_WIDTHS * radius_km
    )
    dense_cubes, num_dense = materialize_with_count(
        indexed.groupBy(*cube_keys).count().filter(col("count") > max_density)
    )
    if not num_dense:
        return find_nearby_pairs(
            points,
            keys,
            id_col,
            radius_km,
            join=lambda left, right, on: left.join(right, on),
        )

    dense_points = lookup_join(indexed, dense_cubes, cube_keys, "inner")
    densest = top_k_per_key(
        dense_points, [id_col, period_col], [desc("count"), time_col], min_count - 1
    )
    deferred = materialize(densest.select(*points.columns))
    remaining = points.join(deferred, [id_col, time_col], "left_anti")
    pairs = materialize(
        find_nearby_pairs(remaining, keys, id_col, radius_km, among=points)
    )

    def select_positions(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *keys,
            col(id_col).alias(side),
            struct("latitude", "longitude").alias(f"_at_{side}"),
        )

    candidates = lookup_join(
        pairs.select(period_col, "a", "b").distinct(),
        select_positions(deferred, "a"),
        [period_col, "a"],
        "inner",
    )
    joined = lookup_join(
        candidates, select_positions(points, "b"), [*keys, "b"], "inner"
    )
    return pairs.union(
        joined.filter(
            _is_within_distance(radius_km, col("_at_a"), col("_at_b"))
        ).select(*pairs.columns)
    )


def with_cluster(
    points: DataFrame,
    radius_km: float,
    max_comparisons: int = MAX_COMPARISONS_PER_CELL_PAIR,
) -> DataFrame:
    """Add a `cluster` label shared by points that are transitively connected by hops of at most `radius_km`.

    Avoids pairwise comparison in dense areas. Cells are small enough that all points in a cell are connected
    (as in the grid DBSCAN of Gan and Tao, 2015), so only the edges between cells need to be computed.
    `points` is scanned twice.
    """
    chord = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    cell_size = chord / math.sqrt(3)
    distinct_points = materialize(
        _with_cartesian_coordinates(points).select(*AXES).distinct()
    )
    clusters = connected_components(
        _find_cell_edges(distinct_points, cell_size, chord, max_comparisons)
    ).toDF("_cell", "cluster")
    labelled = lookup_join(
        _with_cartesian_coordinates(points).withColumn("_cell", _cell_id(cell_size)),
        clusters,
        ["_cell"],
    )
    return labelled.withColumn("cluster", coalesce("cluster", "_cell")).drop(
        "_cell", *AXES
    )


def _cell_id(cell_size: float, depth: int = 0) -> Column:
    return concat_ws(
        " ",
        *(floor(col(axis) / cell_size * SUBDIVISION_FACTOR**depth) for axis in AXES),
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return sqrt(sum(component * component for component in components))


def _compute_bounding_boxes(
    points: DataFrame, cell_size: float, depth: int
) -> DataFrame:
    """Return the `parent`, a sample point and a bounding `box` struct for each non-empty cell at `depth`."""
    levels = {"root": 0, "parent": max(depth - 1, 0), "cell": depth}
    summary = points.groupBy(
        *(_cell_id(cell_size, level).alias(name) for name, level in levels.items())
    ).agg(
        F.count("*").alias("spots"),
        F.min(struct(*AXES)).alias("sample"),
        struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
    )
    box = struct("root", "cell", "spots", "sample", "low", "high")
    return summary.select("parent", "sample.*", box.alias("box"))


def _find_cell_edges(
    points: DataFrame, cell_size: float, chord: float, max_comparisons: int
) -> DataFrame:
    """Return the cell pairs (`a`, `b`) that have points within `chord` of each other.

    A pair is accepted if its sample points are in range and pruned if its bounding boxes are not. Other pairs
    are compared point by point if that takes at most `max_comparisons`, and subdivided otherwise.
    """
    a, b = col("a"), col("b")
    gaps = [
        greatest(a["low"][i] - b["high"][i], b["low"][i] - a["high"][i], lit(0.0))
        for i in AXES
    ]
    pair_status = (
        when(
            _euclidean_norm([a["sample"][i] - b["sample"][i] for i in AXES]) <= chord,
            "linked",
        )
        .when(a["spots"].cast("double") * b["spots"] <= max_comparisons, "compare")
        .otherwise("subdivide")
    )

    def join_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
        """Expand each cell pair into pairs of its members, given as (cell, member) rows."""
        return pairs.join(members.toDF("cell_a", "a"), "cell_a").join(
            members.toDF("cell_b", "b"), "cell_b"
        )

    # The sample points of two connected cells are less than three cell widths apart along each axis.
    roots = _compute_bounding_boxes(points, cell_size, 0)
    left = _explode_to_cubes(roots, 6 * cell_size, 3 * cell_size).select(
        *CUBE_COLUMNS, col("box").alias("a")
    )
    right = _explode_to_cubes(roots, 6 * cell_size).select(
        *CUBE_COLUMNS, col("box").alias("b")
    )
    candidates = left.join(right, list(CUBE_COLUMNS)).filter(a["cell"] < b["cell"])

    edges, root_cols = [], ["root_a", "root_b"]
    for depth in count():
        id_cols = [
            col(side)[field].alias(f"{field}_{side}")
            for field in ("root", "cell")
            for side in "ab"
        ]
        classified, metrics = materialize_with_metrics(
            candidates.filter(_euclidean_norm(gaps) <= chord).select(
                *id_cols, pair_status.alias("verdict")
            ),
            crowded=count_if(col("verdict") == "subdivide"),
        )
        linked = classified.filter("verdict = 'linked'").select(*root_cols)
        unresolved = classified.join(linked, root_cols, "left_anti")
        point_pairs = join_members(
            unresolved.filter("verdict = 'compare'"),
            points.select(_cell_id(cell_size, depth), struct(*AXES)),
        )
        edges += [
            linked,
            point_pairs.filter(
                _euclidean_norm([a[i] - b[i] for i in AXES]) <= chord
            ).select(*root_cols),
        ]
        if not metrics["crowded"]:
            break
        child_cells = _compute_bounding_boxes(points, cell_size, depth + 1).select(
            "parent", "box"
        )
        candidates = join_members(
            unresolved.filter("verdict = 'subdivide'"), child_cells
        ).select(a, b)
    return reduce(DataFrame.union, edges).distinct().toDF("a", "b")
