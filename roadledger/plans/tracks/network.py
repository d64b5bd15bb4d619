"""The fleet's lanes (origin-destination pairs of map cells), modeled as a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, struct

from roadledger.functions.geo import map_cell
from roadledger.functions.times import seconds_between
from roadledger.operators.graphs import page_rank, shortest_distances
from roadledger.operators.medians import aggregate_with_median
from roadledger.operators.slices import scaled_parallelism, materialize_if_large
from roadledger.sources.scratch import materialize_with_count

LANE_COLUMNS = {
    "from_lat": "start_lat",
    "from_lon": "start_lon",
    "to_lat": "end_lat",
    "to_lon": "end_lon",
}
NUM_HUBS = 10


def with_lane(trips: DataFrame) -> DataFrame:
    """Add `LANE_COLUMNS` and the duration in `seconds`, dropping trips that start and end in the same cell."""
    trips_with_cells = trips.withColumns(
        {
            cell_col: map_cell(col(coord_col))
            for cell_col, coord_col in LANE_COLUMNS.items()
        }
    )
    inter_cell_trips = trips_with_cells.filter(
        "from_lat <> to_lat OR from_lon <> to_lon"
    )
    return inter_cell_trips.withColumn("seconds", seconds_between("start_ts", "end_ts"))


def origin_destination_flows(trips: DataFrame) -> DataFrame:
    """Compute trip and vehicle counts, median duration and mean distance per lane."""
    lane_trips, row_count = materialize_with_count(
        with_lane(trips).select(*LANE_COLUMNS, "vin", "seconds", "distance_km")
    )
    flows = aggregate_with_median(
        lane_trips,
        list(LANE_COLUMNS),
        "median_seconds",
        col("seconds"),
        count("*").alias("trips"),
        count_distinct("vin").alias("vehicles"),
        avg("distance_km").alias("mean_km"),
        row_count=row_count,
    )
    return flows.select(*LANE_COLUMNS, "trips", "vehicles", "median_seconds", "mean_km")


def _materialize_lane_edges(flows: DataFrame, *measures: str) -> tuple[DataFrame, int]:
    source, target = (
        struct(
            col(f"{prefix}_lat").alias("cell_lat"),
            col(f"{prefix}_lon").alias("cell_lon"),
        )
        for prefix in ("from", "to")
    )
    return materialize_with_count(
        flows.select(source.alias("source"), target.alias("target"), *measures)
    )


def _sum_trips_by_node(edges: DataFrame, node_col: str, output_col: str) -> DataFrame:
    return edges.groupBy(col(node_col).alias("node")).agg(
        F.sum("trips").alias(output_col)
    )


def hub_rank(flows: DataFrame) -> DataFrame:
    """Compute each cell's PageRank over lanes weighted by trip count, with its arrival and departure counts."""
    edges, edge_count = _materialize_lane_edges(flows, "trips")
    with scaled_parallelism(edges, edge_count):
        scores = page_rank(edges.withColumnRenamed("trips", "weight"))
    ranked = (
        scores.join(_sum_trips_by_node(edges, "target", "arrivals"), "node", "left")
        .join(_sum_trips_by_node(edges, "source", "departures"), "node", "left")
        .fillna({"arrivals": 0, "departures": 0})
        .select("node.*", "score", "arrivals", "departures")
    )
    return materialize_if_large(ranked, edge_count)


def travel_time_from_hubs(flows: DataFrame, num_hubs: int = NUM_HUBS) -> DataFrame:
    """Compute the shortest travel time over the lanes to each reachable cell from the top cells by departures."""
    edges, edge_count = _materialize_lane_edges(flows, "trips", "median_seconds")
    hubs = (
        _sum_trips_by_node(edges, "source", "departures")
        .orderBy(desc("departures"), "node")
        .limit(num_hubs)
    )
    with scaled_parallelism(edges, edge_count):
        distances = shortest_distances(
            edges.withColumnRenamed("median_seconds", "weight"), hubs
        )
    # Trip durations are always positive, so only the hubs are at distance 0.
    return distances.select(
        "node.*",
        col("distance").alias("travel_seconds"),
        (col("distance") == 0).alias("is_hub"),
    )
