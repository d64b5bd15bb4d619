"""Tests for model holdout accuracy, data leakage and detection of injected anomalies."""

import os
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import desc

from roadledger.definitions import build_definition
from roadledger.models import drivers, forecasts, fuel_use, routes
from roadledger.models.routes import find_detours
from roadledger.models.store import resolve_model_path
from roadledger.models.tampering import score_vehicle_days
from roadledger.models.trip_duration import trip_duration_model
from roadledger.operators import slices
from roadledger.plans.tracks.points import track_points
from tests.building import (
    at,
    create_df,
    make_message,
    pings,
    collect_sorted_rows,
    table,
)
from tests.comparing import assert_same_rows, run_sql

DAY = 86_400


def to_pandas(df):
    return df.toArrow().to_pandas()


def scalar(sql, data_dir):
    return run_sql(sql, data_dir)[0][0].as_py()


def test_fuel_use_model_beats_fleet_median_baseline(spark, large_dir):
    fills = to_pandas(fuel_use.fuel_use_model(spark, large_dir))
    valid_fills_sql = f"FROM ({build_definition('fuel_efficiency')}) WHERE kmpl > 0 AND distance_km <= 2000"
    median_kmpl = scalar(
        f"SELECT median(kmpl) {valid_fills_sql} AND fill_time < '2024-12-01'", large_dir
    )
    assert len(fills) == scalar(
        f"SELECT count(*) {valid_fills_sql} AND fill_time >= '2024-12-01'", large_dir
    )
    model_error, baseline_error = (
        (prediction - fills.fuel_liters).abs().median()
        for prediction in (fills.predicted_liters, fills.distance_km / median_kmpl)
    )
    assert model_error <= 0.35 * baseline_error


def test_fuel_use_falls_back_from_vehicle_to_model_to_fleet():
    ddl = "vin string, distance_km double, fuel_liters double"
    vehicles = create_df(
        "vin string, model string, baseline_kmpl double",
        [("A", "Van", 5), ("B", "Van", 5), ("C", "Bus", 2)],
    )
    model = fuel_use.fit(
        create_df(ddl, [("A", 100, 10), ("X", 100, 30), ("X", 100, 30)]), vehicles
    )
    predictions = collect_sorted_rows(
        fuel_use.predict(model, create_df(ddl, [(vin, 10, 99) for vin in "ABCZ"])),
        "vin",
        "predicted_liters",
    )
    assert dict(predictions) == pytest.approx({"A": 1, "B": 1, "C": 5, "Z": 3})


def test_speeding_risk_model_meets_holdout_auc_threshold(spark, large_dir, tmp_path):
    driver_days = to_pandas(
        drivers.driver_risk_model(spark, large_dir, str(tmp_path / "model"))
    )
    n_pos = driver_days.sped.sum()
    n_neg = (~driver_days.sped).sum()
    auc = (
        driver_days.risk.rank()[driver_days.sped].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.7 and driver_days.risk.between(0, 1).all()
    (version_dir,) = (tmp_path / "model").glob("trained-*")
    assert PipelineModel.load(str(version_dir)).stages


@pytest.mark.parametrize(
    "model", [fuel_use.fuel_use_model, drivers.driver_risk_model, trip_duration_model]
)
def test_saved_model_scores_without_retraining(spark, small_dir, tmp_path, model):
    expected = model(spark, small_dir, str(tmp_path))
    assert_same_rows(model(spark, small_dir, str(tmp_path), score_only=True), expected)
    assert len(list(tmp_path.glob("trained-*"))) == 1


def test_failed_training_keeps_previous_version_current(spark, tmp_path):
    def fail(_path):
        raise OSError("made-up failure")

    with pytest.raises(ValueError, match="no trained model"):
        resolve_model_path(spark, str(tmp_path), fail, score_only=True)
    first_path, second_path = (
        resolve_model_path(spark, str(tmp_path), os.mkdir, score_only=False)
        for _ in range(2)
    )
    with pytest.raises(OSError, match="made-up"):
        resolve_model_path(spark, str(tmp_path), fail, score_only=False)
    assert (
        first_path
        != second_path
        == resolve_model_path(spark, str(tmp_path), fail, score_only=True)
    )


def test_risk_features_do_not_leak_same_day_data():
    readings = [(vin, 0, 1, 1, 90) for vin in "ab"] + [
        ("a", DAY, 1, 1, 150),
        ("b", DAY, 1, 1, None),
    ]
    driver_days = drivers.build_driver_day_features(pings(readings)).where(
        "event_date = DATE '2024-12-17'"
    )
    (label_a, *features_a), (label_b, *features_b) = collect_sorted_rows(
        driver_days, "sped", *drivers.RISK_FEATURES
    )[::-1]
    assert label_a and not label_b and features_a == features_b


def test_trip_duration_model_beats_median_baseline(spark, large_dir):
    trips = to_pandas(trip_duration_model(spark, large_dir))
    sql = f"SELECT median(epoch(end_ts - start_ts)) FROM ({build_definition('trip_segments')}) WHERE end_ts < '2024-12-25'"
    model_error, baseline_error = (
        (prediction - trips.actual_seconds).abs().median()
        for prediction in (trips.predicted_seconds, scalar(sql, large_dir))
    )
    assert model_error <= 0.8 * baseline_error
    assert (
        np.isfinite(trips.predicted_seconds).all()
        and (trips.predicted_seconds > 0).all()
    )


def test_driving_style_clusters_are_compact_and_converged(spark, large_dir):
    profiles = to_pandas(drivers.driver_style_clusters(spark, large_dir))
    features = profiles[list(drivers.STYLE_FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(profiles.style_id).mean()
    distances = ((standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == profiles.style_id).mean() >= 0.98
    assert (
        distances[np.arange(len(standardized)), profiles.style_id].sum()
        <= 0.45 * (standardized.to_numpy() ** 2).sum()
    )


def test_identical_drivers_are_assigned_to_same_cluster():
    readings = [(vin, second, 1, 1, 50) for vin in "ab" for second in range(30)] + [
        ("rarely seen", 0, 1, 1, 50)
    ]
    styles = collect_sorted_rows(
        drivers.cluster_driving_styles(drivers.build_style_profiles(pings(readings))),
        "style_id",
    )
    assert len(styles) == 2 and len(set(styles)) == 1


def test_odometer_forecast_beats_last_value_baseline(spark, large_dir):
    sql = """
        WITH readings AS (
            SELECT vin, CAST(fill_time AS DATE) AS day, max(odometer_reading) AS km FROM ({})
            WHERE odometer_reading IS NOT NULL GROUP BY ALL
        )
        SELECT vin, max(day) AS forecast_date, arg_max(km, day) AS actual,
               arg_max(km, day) FILTER (day < '2024-12-01') AS known
        FROM readings GROUP BY vin
    """
    actuals = run_sql(
        sql.format(build_definition("united_fuel")), large_dir
    ).to_pandas()
    results = to_pandas(forecasts.odometer_forecast(spark, large_dir)).merge(actuals)
    assert len(results) >= 50
    assert (results.predicted_km - results.actual).abs().median() <= 0.3 * (
        results.known - results.actual
    ).abs().median()


def test_odometer_forecast_ignores_outliers_and_holdout_readings():
    readings = [
        ("steady", date(2024, 11, day), 1_000 + 10 * day) for day in range(20, 30)
    ]
    readings += [
        ("steady", date(2024, 11, 30), 13_000),
        ("steady", date(2024, 12, 1), 5),
    ]
    readings += [("falling", date(2024, 11, day), 100 - day) for day in range(1, 6)]
    readings += [("too few", date(2024, 11, day), day) for day in range(1, 5)]
    odometers = create_df("vin string, reading_date date, highest_km double", readings)
    forecast = forecasts.forecast_odometers(
        odometers, date(2024, 12, 1), date(2024, 12, 2)
    )
    assert collect_sorted_rows(forecast, "vin", "predicted_km") == [
        ("falling", 97),
        ("falling", 97),
        ("steady", 1_310),
        ("steady", 1_320),
    ]


def test_fuel_demand_forecast_beats_four_week_mean_baseline(spark, large_dir):
    sql = f"""
        SELECT fuel_type, sum(fuel_liters) / 28 AS mean_liters
        FROM ({build_definition("united_fuel")}) LEFT JOIN ({build_definition("enriched_registry")}) USING (vin)
        WHERE fuel_liters > 0 AND fill_time >= '2024-11-20' AND fill_time < '2024-12-18' GROUP BY fuel_type
    """
    results = to_pandas(forecasts.fuel_demand_forecast(spark, large_dir)).merge(
        run_sql(sql, large_dir).to_pandas()
    )
    model_error, baseline_error = (
        (prediction - results.actual_liters).abs().sum()
        for prediction in (results.predicted_liters, results.mean_liters)
    )
    assert len(results) == 5 * 14 and model_error <= 0.7 * baseline_error


def test_fuel_demand_forecast_captures_weekly_seasonality_without_leakage():
    mondays = [
        (None, date(2024, 12, day), liters)
        for day, liters in ((2, 70), (9, 70), (16, 9_999))
    ]
    demand = create_df("fuel_type string, day date, liters double", mondays)
    forecast = forecasts.forecast_demand(demand, date(2024, 12, 16), date(2024, 12, 17))
    assert collect_sorted_rows(forecast, "actual_liters", "predicted_liters") == [
        (0, 0),
        (9_999, pytest.approx(70)),
    ]


def test_flags_detour_only_when_trip_deviates_from_all_usual_routes():
    def make_trip(vin, day, lat_step, lon_offset=1.0):
        return [
            (
                vin,
                day * DAY + 120 * n,
                1.005 + lat_step * min(n, 10 - n),
                lon_offset + 0.005 + 0.02 * n,
                60,
            )
            for n in range(11)
        ]

    history = [
        ping
        for day in range(6)
        for ping in make_trip("regular", day, lat_step=0.01 * (day % 2))
    ]
    holdout = (
        make_trip("straight", 10, 0)
        + make_trip("north", 10, 0.01)
        + make_trip("south", 10, -0.02)
    )
    holdout += make_trip("elsewhere", 10, 0, lon_offset=9)
    glitch_trip = [
        ping if n != 5 else (*ping[:2], 30, 30, 60)
        for n, ping in enumerate(make_trip("glitch", 10, 0))
    ]
    round_trips = [
        (*ping[:3], 1.105 - abs(ping[3] - 1.105), 60)
        for ping in make_trip("there and back", 10, 0)
    ]
    round_trips += [(*ping[:3], 1.005, 60) for ping in make_trip("joy ride", 10, -0.02)]
    scored_trips = find_detours(
        track_points(pings(history + holdout + glitch_trip + round_trips)),
        date(2024, 12, 25),
    )
    assert dict(collect_sorted_rows(scored_trips, "vin", "is_detour")) == {
        "straight": False,
        "north": False,
        "glitch": False,
        "south": True,
        "elsewhere": False,
        "there and back": False,
        "joy ride": True,
    }

    return_trip = [
        (*ping[:3], 2.21 - ping[3], 60)
        for ping in make_trip("back by the south", 10, -0.02)
    ]
    scored_trips = find_detours(
        track_points(
            pings(history + holdout + return_trip + make_trip("winding", 10, 0.02, 9))
        ),
        date(2024, 12, 25),
    )
    assert collect_sorted_rows(
        scored_trips.where("is_overlong"), "vin", "is_detour"
    ) == [
        ("back by the south", True),
        ("south", True),
        ("winding", True),
    ]


def test_find_detours_does_not_materialize_trip_cell_pairs(monkeypatch):
    materialized_dfs = []
    original_materialize = routes.materialize

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(routes, "materialize", materialize_spy)
    route = [(600 * n, 1.005, 1.005 + 0.1 * n, 60) for n in range(11)]
    readings = [
        (f"V{v}", v % 2 * 10 * DAY + second, *reading)
        for v in range(40)
        for second, *reading in route
    ]
    scored_trips = find_detours(track_points(pings(readings)), date(2024, 12, 25))
    assert (
        collect_sorted_rows(scored_trips, "basis", "past_trips", "off_route_km")
        == [("lane", 20, 0)] * 20
    )
    # Each of the 40 trips crosses 101 grid cells.
    assert sum(df.count() for df in materialized_dfs) < 40 * 101 / 10


@pytest.mark.parametrize("small_group", [10, 10_000], ids=["in slices", "whole"])
def test_long_trip_spanning_cutoff_is_scored_in_full(monkeypatch, small_group):
    monkeypatch.setattr(slices, "SMALL_GROUP_ROWS", small_group)
    overnight_trip = [
        ("V", 9 * DAY + 600 * (n - 30), 1.005 + 0.1 * n, 1.005, 60) for n in range(61)
    ]
    isolated_ping = ("V", 11 * DAY, 1, 1, 0)
    scored_trips = find_detours(
        track_points(pings([*overnight_trip, isolated_ping])), date(2024, 12, 25)
    )
    expected_km = pytest.approx(667.1696)
    assert collect_sorted_rows(
        scored_trips,
        "start_ts",
        "end_ts",
        "driver_id",
        "from_lat",
        "to_lat",
        "distance_km",
        "off_route_km",
    ) == [
        (
            at(overnight_trip[0][1]),
            at(overnight_trip[-1][1]),
            "driver of V",
            100,
            700,
            expected_km,
            expected_km,
        )
    ]


def test_tampering_scores_rank_combined_signals_above_single_signals():
    normal_vins = [f"honest {n}" for n in range(30)]
    vins = [
        *normal_vins,
        "dark",
        "spoofed",
        "thirsty",
        "two speeds",
        "wrong clock",
        "everything",
    ]
    readings, messages, fills = [], [], []
    for vin in vins:
        untracked_offset, spoofed_offset = (
            0.5 * (vin in (name, "everything")) for name in ("dark", "spoofed")
        )
        readings += [
            (vin, 0, 1, 1, 50),
            (vin, 60, 1 + spoofed_offset, 1, 50),
            (vin, 120, 1, 1, 0),
            (vin, 9_000, 1 + untracked_offset, 1, 0),
        ]
        event_time = at(500).isoformat()
        telemetry_speed = 90 if vin in ("two speeds", "everything") else 50
        messages.append(
            make_message(
                len(messages),
                "gps",
                501,
                vehicle_id=vin,
                speed_kmph=50,
                timestamp=event_time,
            )
        )
        messages.append(
            make_message(
                len(messages),
                "telemetry",
                501,
                vin=vin,
                speed=telemetry_speed,
                event_timestamp=event_time,
            )
        )
        if vin in ("wrong clock", "everything"):
            messages.append(
                make_message(
                    len(messages),
                    "gps",
                    600,
                    vehicle_id=vin,
                    timestamp=at(DAY).isoformat(),
                )
            )
        fill_volumes = [10, 10, 10, 30 if vin in ("thirsty", "everything") else 10]
        fills += [
            (f"{vin} {n}", vin, liters, 100 * n, at(n), date(2024, 12, 16))
            for n, liters in enumerate(fill_volumes)
        ]

    scores = score_vehicle_days(
        pings(readings),
        table("topic_messages", messages),
        table("fuel_transactions", fills),
    )
    ranked = [
        (row.vin, row.main_signal, row.score)
        for row in scores.orderBy(desc("score"), "vin").collect()
    ]
    assert ranked[0][0] == "everything"
    assert [row[:2] for row in ranked[1:6]] == [
        ("dark", "untracked_km"),
        ("spoofed", "jumps"),
        ("thirsty", "excess_liters"),
        ("two speeds", "disagreeing_minutes"),
        ("wrong clock", "wrong_clock_events"),
    ]
    assert {row[1:] for row in ranked[6:]} == {(None, 0)}


def test_tampering_score_accounts_for_ping_volume():
    def make_track(vin, num_points, glitch_interval):
        return [
            (vin, 10 * n, 5 if n % glitch_interval == 1 else 1, 1, 50)
            for n in range(num_points)
        ]

    readings = (
        make_track("fast", 5_000, 500)
        + make_track("spoofed", 30, 10)
        + make_track("sound", 30, 1)
    )
    scores = score_vehicle_days(
        pings(readings), table("topic_messages", []), table("fuel_transactions", [])
    )
    assert [vin for _, vin in collect_sorted_rows(scores, "score", "vin")] == [
        "sound",
        "fast",
        "spoofed",
    ]
