"""Tests that more pings increase the number of sort tasks rather than their size. All fleet data is synthetic."""

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    floor,
    input_file_name,
    row_number,
    spark_partition_id,
    when,
)

from roadledger.models.trip_duration import trip_duration_model
from roadledger.operators import graphs, slices
from roadledger.operators.medians import aggregate_with_median
from roadledger.operators.sequences import runs
from roadledger.plans.fuel import audits
from roadledger.plans.fuel.reports import gps_odometer_check
from roadledger.plans.tracks import network, reports, trips
from roadledger.sources.scratch import IterationCheckpointer, materialize
from roadledger.sources.tables import read_table
from tests.building import at, create_df, collect_sorted_rows, write_tables

DAY = 86_400
VEHICLES = 400
TASK_ROWS = 500
TRIP_KM = 10.007543
DEPARTURES = [day * DAY for day in (0, 1, 2, 10, 11, 12)]
LONG_TRIP_SECONDS = 18_000
RING_CELLS = 6_000


def count_sorted_rows_per_task(df, ordering):
    """Return the number of rows each task sorts for the ordering's window."""
    numbered_df = df.withColumn("number", row_number().over(ordering.window(df)))
    counts_df = numbered_df.groupBy(spark_partition_id()).agg(
        count_if(col("number") > 0).alias("rows")
    )
    return [row_count for (row_count,) in collect_sorted_rows(counts_df, "rows")]


def count_output_rows_per_task(df):
    """Return the number of rows each task produced, even if they were since materialized as one file per task."""
    tagged_df = materialize(
        df.withColumns({"task": spark_partition_id(), "file": input_file_name()})
    )
    return [
        row_count
        for (row_count,) in collect_sorted_rows(
            tagged_df.groupBy("task", "file").count(), "count"
        )
    ]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", TASK_ROWS)


@pytest.fixture
def loads(monkeypatch):
    """Record the rows sorted per task for each `runs` call that detects trips or intervals between fills."""
    row_counts = []

    def spy_runs(df, ordering, *args, **kwargs):
        row_counts.extend(count_sorted_rows_per_task(df, ordering))
        return runs(df, ordering, *args, **kwargs)

    for module in (audits, trips):
        monkeypatch.setattr(module, "runs", spy_runs)
    return row_counts


@pytest.fixture
def trip_loads(monkeypatch):
    """Record how many trips each task merges from partial trips, for each `runs` call that detects trips."""
    trip_counts = []

    def spy_runs(*args, **kwargs):
        runs_df = runs(*args, **kwargs)
        trip_counts.extend(
            count
            for (count,) in collect_sorted_rows(
                runs_df.groupBy(spark_partition_id()).count(), "count"
            )
        )
        return runs_df

    monkeypatch.setattr(trips, "runs", spy_runs)
    return trip_counts


@pytest.fixture
def pass_loads(monkeypatch):
    """Record the output rows per task for each iteration of a graph algorithm."""
    row_counts = []
    original_store = IterationCheckpointer.store

    def spy_store(checkpointer, df, **metric_exprs):
        checkpointed_df, metrics = original_store(checkpointer, df, **metric_exprs)
        row_counts.extend(count_output_rows_per_task(checkpointed_df))
        return checkpointed_df, metrics

    monkeypatch.setattr(IterationCheckpointer, "store", spy_store)
    return row_counts


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    """Write a dataset in which each vehicle drives north and returns ten days later, between two fuel fills."""
    track = [(60 * n, 1.005 + 0.01 * n) for n in range(10)] + [
        (10 * DAY + 60 * n, 1.095 - 0.01 * n) for n in range(10)
    ]
    readings = [
        (f"V{v}", lat, at(second)) for v in range(VEHICLES) for second, lat in track
    ]
    pings = [
        (n, "position", vin, "D", lat, 1.005, 60, ts, ts)
        for n, (vin, lat, ts) in enumerate(readings)
    ]
    odometer_readings = [(1_000, at(-DAY)), (1_025, at(11 * DAY))]
    fills = [
        (f"T{v}-{km}", f"V{v}", 5, km, ts, ts.date())
        for v in range(VEHICLES)
        for km, ts in odometer_readings
    ]
    return write_tables(
        tmp_path_factory.mktemp("fleet"), gps_pings=pings, fuel_transactions=fills
    )


@pytest.fixture(scope="module")
def shuttles(tmp_path_factory):
    """Write two-ping trips that alternate north and south, plus one five-hour northbound trip by a hot-key vehicle."""
    endpoints = [
        (n + end, start + 540 * end)
        for n, start in enumerate(DEPARTURES)
        for end in (0, 1)
    ]
    readings = [
        (f"V{v}", (1.005, 1.095)[stop % 2], at(second))
        for v in range(VEHICLES)
        for stop, second in endpoints
    ]
    # The hot-key vehicle sends a burst of pings in its third hour, so its trip is sliced both between and within hours.
    seconds = sorted({*range(0, LONG_TRIP_SECONDS + 1, 30), *range(7_200, 10_800, 5)})
    readings += [
        ("busy", 1.005 + 0.09 * second / LONG_TRIP_SECONDS, at(second))
        for second in seconds
    ]
    pings = [
        (n, "position", vin, vin, lat, 1.005, 60, ts, ts)
        for n, (vin, lat, ts) in enumerate(readings)
    ]
    return write_tables(tmp_path_factory.mktemp("shuttles"), gps_pings=pings)


@pytest.fixture(scope="module")
def ring(tmp_path_factory):
    """Write a ring of grid cells in which each lane is driven twice, ten days apart, by its own vehicle and driver."""
    cells = [
        (1.005 + 0.01 * (n // 100), 1.005 + 0.01 * (n % 100)) for n in range(RING_CELLS)
    ]
    endpoints = [(end, day * DAY + 540 * end) for day in (0, 10) for end in (0, 1)]
    readings = [
        (f"V{v}", cells[(v + end) % RING_CELLS], at(t + 14 * v))
        for v in range(RING_CELLS)
        for end, t in endpoints
    ]
    pings = [
        (n, "position", vin, vin, *cell, 60, ts, ts)
        for n, (vin, cell, ts) in enumerate(readings)
    ]
    return write_tables(tmp_path_factory.mktemp("ring"), gps_pings=pings)


@pytest.mark.parametrize(
    "period", [500, 1_000_000], ids=["over many periods", "in one burst"]
)
def test_all_keys_exceeding_task_size_are_sliced(spark, settings, period):
    settings({"spark.sql.shuffle.partitions": "1"})
    ordering = slices.Ordering(["key"], ["t"])
    df = spark.range(24_000).select((col("id") % 8).alias("key"), col("id").alias("t"))
    sliced_df = slices.slice_hot_keys(df, ordering, floor(col("t") / period))
    row_counts = count_sorted_rows_per_task(sliced_df, ordering)
    assert sliced_df.filter("slice IS NULL").isEmpty()
    assert sum(row_counts) == 24_000 and max(row_counts) < 24_000 / 8


def test_odometer_check_bounds_sort_task_size(spark, fleet, loads):
    rows = collect_sorted_rows(
        gps_odometer_check(spark, fleet), "tracked_intervals", "odometer_km", "gps_km"
    )
    assert rows == [(1, 25, pytest.approx(2 * TRIP_KM))] * VEHICLES
    assert max(loads) < 2 * TASK_ROWS


def test_hub_rank_bounds_sort_task_size(spark, fleet, loads):
    ranks = collect_sorted_rows(
        reports.hub_rank(spark, fleet), "cell_lat", "arrivals", "departures", "score"
    )
    assert ranks == [
        (cell, VEHICLES, VEHICLES, pytest.approx(0.5)) for cell in (100, 109)
    ]
    assert max(loads) < 2 * TASK_ROWS


def test_flow_aggregation_bounds_sort_task_size(spark, fleet, loads):
    flows = collect_sorted_rows(
        reports.origin_destination_flows(spark, fleet),
        "from_lat",
        "trips",
        "median_seconds",
        "mean_km",
    )
    assert flows == [
        (cell, VEHICLES, 540, pytest.approx(TRIP_KM)) for cell in (100, 109)
    ]
    assert max(loads) < 2 * TASK_ROWS


def test_trip_duration_model_bounds_sort_task_size(spark, fleet, loads):
    predictions = collect_sorted_rows(
        trip_duration_model(spark, fleet), "actual_seconds", "predicted_seconds"
    )
    assert predictions == [(540, pytest.approx(540, rel=0.01))] * VEHICLES
    assert max(loads) < 2 * TASK_ROWS


def test_trip_segmentation_bounds_sort_task_size(spark, fleet, loads):
    segments = collect_sorted_rows(
        reports.trip_segments(spark, fleet),
        "start_ts",
        "end_ts",
        "points",
        "distance_km",
    )
    outbound_trip, return_trip = (
        (at(start), at(start + 540), 10, pytest.approx(TRIP_KM))
        for start in (0, 10 * DAY)
    )
    assert segments == [outbound_trip] * VEHICLES + [return_trip] * VEHICLES
    assert max(loads) < 2 * TASK_ROWS


def test_trip_segmentation_bounds_task_size_with_many_short_trips(
    spark, shuttles, trip_loads
):
    segments = collect_sorted_rows(
        reports.trip_segments(spark, shuttles),
        "points",
        "start_ts",
        "end_ts",
        "distance_km",
    )
    short_trips = [
        (2, at(start), at(start + 540), pytest.approx(TRIP_KM))
        for start in DEPARTURES
        for _ in range(VEHICLES)
    ]
    assert segments == [
        *short_trips,
        (1_201, at(0), at(LONG_TRIP_SECONDS), pytest.approx(TRIP_KM)),
    ]
    assert max(trip_loads) < TASK_ROWS


def test_hub_rank_bounds_task_size_with_many_short_trips(spark, shuttles, trip_loads):
    ranks = collect_sorted_rows(
        reports.hub_rank(spark, shuttles), "cell_lat", "arrivals", "departures", "score"
    )
    northbound = 3 * VEHICLES + 1
    southbound = 3 * VEHICLES
    assert ranks == [
        (100, southbound, northbound, pytest.approx(0.5)),
        (109, northbound, southbound, pytest.approx(0.5)),
    ]
    assert max(trip_loads) < TASK_ROWS


def test_flow_aggregation_bounds_task_size_with_many_short_trips(
    spark, shuttles, trip_loads
):
    flows_df = reports.origin_destination_flows(spark, shuttles)
    assert collect_sorted_rows(
        flows_df, "from_lat", "trips", "vehicles", "median_seconds", "mean_km"
    ) == [
        (100, 3 * VEHICLES + 1, VEHICLES + 1, 540, pytest.approx(TRIP_KM)),
        (109, 3 * VEHICLES, VEHICLES, 540, pytest.approx(TRIP_KM)),
    ]
    assert max(trip_loads) < TASK_ROWS


def test_trip_duration_model_bounds_task_size_with_many_short_trips(
    spark, shuttles, trip_loads
):
    predictions = collect_sorted_rows(
        trip_duration_model(spark, shuttles), "actual_seconds", "predicted_seconds"
    )
    assert predictions == [(540, pytest.approx(540, rel=0.01))] * 3 * VEHICLES
    assert max(trip_loads) < TASK_ROWS


def test_ping_scan_parallelism_matches_sort_parallelism(
    spark, ring, settings, monkeypatch
):
    settings({"spark.sql.files.openCostInBytes": "1"})
    partition_counts = []

    def spy_materialize(df):
        partition_counts.append(
            read_table(spark, ring, "gps_pings").rdd.getNumPartitions()
        )
        return materialize(df)

    monkeypatch.setattr(slices, "materialize", spy_materialize)
    assert reports.trip_segments(spark, ring).count() == 2 * RING_CELLS
    assert partition_counts and min(partition_counts) >= 4 * RING_CELLS / TASK_ROWS


def test_flow_aggregation_bounds_task_size_with_many_lanes(spark, ring):
    flows_df = reports.origin_destination_flows(spark, ring)
    assert (
        collect_sorted_rows(flows_df, "trips", "vehicles", "median_seconds")
        == [(2, 1, 540)] * RING_CELLS
    )
    assert max(count_output_rows_per_task(flows_df)) < TASK_ROWS


def test_median_aggregation_bounds_task_size_with_skewed_groups(spark):
    id_col = col("id")
    df = spark.range(9_000).select(
        when(id_col < 6_000, id_col % 3_000).alias("key"), id_col.cast("double")
    )
    medians_df = aggregate_with_median(
        df,
        ["key"],
        "median",
        id_col,
        count_distinct(id_col).alias("values"),
        values_per_group=50,
        row_count=9_000,
    )
    assert collect_sorted_rows(medians_df) == [
        (None, 3_000, 7_499.5),
        *((key, 2, key + 1_500) for key in range(3_000)),
    ]
    assert max(count_output_rows_per_task(medians_df)) < TASK_ROWS


def test_scaled_parallelism_restores_spark_conf_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), slices.scaled_parallelism(
        spark.range(1), 100 * TASK_ROWS
    ):
        assert spark.conf.getAll != original_conf
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_hub_rank_bounds_task_size_with_many_cells(spark, ring, settings, pass_loads):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ranks_df = reports.hub_rank(spark, ring)
    assert (
        collect_sorted_rows(ranks_df, "arrivals", "departures", "score")
        == [(2, 2, pytest.approx(1 / RING_CELLS))] * RING_CELLS
    )
    assert max(pass_loads) < 2 * TASK_ROWS
    assert max(count_output_rows_per_task(ranks_df)) < 2 * TASK_ROWS


def test_travel_time_from_hubs_bounds_task_size_with_many_cells(
    settings, monkeypatch, pass_loads
):
    # Force a shuffle of the lanes to simulate a network that is too large to broadcast.
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(graphs, "broadcast_if_small", materialize)
    spokes = range(1, RING_CELLS + 1)
    ddl = "from_lat int, from_lon int, to_lat int, to_lon int, trips long, median_seconds double"
    travel_times_df = network.travel_time_from_hubs(
        create_df(ddl, [(0, 0, 0, cell, 1, 60.0 * cell) for cell in spokes])
    )
    assert collect_sorted_rows(travel_times_df, "cell_lon", "travel_seconds") == [
        (cell, 60 * cell) for cell in (0, *spokes)
    ]
    assert max(pass_loads) < 2 * TASK_ROWS


def test_pace_training_and_prediction_bound_task_size_with_many_drivers(
    spark, ring, settings, monkeypatch, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    predictions_df = trip_duration_model(spark, ring, str(tmp_path))
    (paces_path,) = tmp_path.glob("*/paces")
    pace_row_counts = count_output_rows_per_task(spark.read.parquet(str(paces_path)))
    assert sum(pace_row_counts) == RING_CELLS and max(pace_row_counts) < TASK_ROWS
    assert max(count_output_rows_per_task(predictions_df)) < TASK_ROWS
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 10 * RING_CELLS)
    baseline = collect_sorted_rows(trip_duration_model(spark, ring))
    assert len(baseline) == RING_CELLS
    assert collect_sorted_rows(predictions_df) == [
        (vin, start, 540, pytest.approx(duration, rel=1e-9))
        for vin, start, _, duration in baseline
    ]
