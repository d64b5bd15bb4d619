"""Tests for ingesting files and topics into the source tables used by reports."""

import json
from datetime import date

import pytest

from roadledger.jobs.daily import daily_landing
from roadledger.jobs.loading import load_landed_files, load_table
from roadledger.plans.events.reports import payload_faults
from roadledger.plans.fleet.reports import enrich_registry
from roadledger.plans.tracks.reports import trip_segments
from roadledger.schemas import TABLE_SCHEMAS
from roadledger.sources.landing import TABLE_NAMES
from roadledger.sources.tables import read_table
from roadledger.streaming.jobs import record_topics
from roadledger.streaming.sinks import CATCH_UP
from roadledger.streaming.topics import Source
from tests.building import (
    at,
    append_messages,
    make_message,
    collect_sorted_rows,
    write_file,
)


def test_loads_all_files_landed_by_daily_job(spark, small_dir, tmp_path):
    root = str(tmp_path / "root")
    tables_dir = str(tmp_path / "tables")
    landed = collect_sorted_rows(
        daily_landing(spark, small_dir, root).filter("row_count > 0"),
        "asset",
        "dt",
        "row_count",
    )
    expected = sorted((TABLE_NAMES[asset], day, count) for asset, day, count in landed)
    assert collect_sorted_rows(load_landed_files(spark, root, tables_dir)) == expected


def test_loads_only_new_or_requested_partitions(spark, tmp_path):
    root = tmp_path / "root"
    tables_dir = str(tmp_path / "tables")
    models_path = write_file(
        tmp_path / "models.csv", "model,fuel_type,baseline_kmpl", "Van,Diesel,9"
    )
    load_table(spark, models_path, tables_dir, "vehicle_models")

    def load_and_collect_vehicles(
        snapshots: dict[int, list[str]], **options
    ) -> list[tuple]:
        for day, lines in snapshots.items():
            write_file(
                root / "raw" / "vehicle_registry" / f"dt=2024-03-0{day}" / "a.csv",
                "vin,model,mfg_year",
                *lines,
            )
        load_landed_files(spark, str(root), tables_dir, **options)
        return collect_sorted_rows(
            enrich_registry(spark, tables_dir), "vin", "fuel_type"
        )

    assert load_and_collect_vehicles({1: ["first,Van,2020"]}) == [("first", "Diesel")]
    assert load_and_collect_vehicles(
        {1: ["corrected,Van,2020"], 2: ["second,Bus,2020"]}
    ) == [("second", None)]
    assert load_and_collect_vehicles({2: []}, days=[date(2024, 3, 2)]) == [
        ("first", "Diesel")
    ]
    assert load_and_collect_vehicles({}, days=[date(2024, 3, 1)]) == [
        ("corrected", "Diesel")
    ]


def test_full_load_converts_csv_files_to_typed_tables(spark, tmp_path):
    def load_csv(name: str, *lines: str):
        load_table(
            spark, write_file(tmp_path / f"{name}.csv", *lines), str(tmp_path), name
        )
        return read_table(spark, str(tmp_path), name)

    header = ",".join(TABLE_SCHEMAS["trip_sheets"].names)
    trip_sheets = load_csv(
        "trip_sheets", header, "T,V,D,ten,N,1,2,2024-12-16 00:00:05,2025-01-01"
    )
    assert collect_sorted_rows(trip_sheets, "daily_rate", "fill_time", "run_date") == [
        (None, at(5), date(2025, 1, 1))
    ]
    assignments = load_csv(
        "vehicle_assignments",
        "vin,driver_id,daily_rate,assignment_date",
        "V,D,1.5,soon",
    )
    assert collect_sorted_rows(assignments.filter("dt IS NOT NULL").drop("dt")) == [
        ("V", "D", 1.5, "soon")
    ]
    with pytest.raises(ValueError, match="arrives whole"):
        load_csv("gps_pings", "ping_id")


def test_malformed_zone_file_leaves_table_unchanged(spark, tmp_path):
    zones = [
        {"zone_name": name, "min_lat": 1, "max_lat": 2, "min_long": 3, "max_long": 4}
        for name in "ba"
    ]
    load_table(
        spark,
        write_file(tmp_path / "zones.json", json.dumps(zones)),
        str(tmp_path),
        "restricted_zones",
    )
    # The JSON is intentionally truncated.
    with pytest.raises(ValueError, match="not one JSON array"):
        load_table(
            spark,
            write_file(tmp_path / "zones.json", "[{"),
            str(tmp_path),
            "restricted_zones",
        )
    stored_zones = read_table(spark, str(tmp_path), "restricted_zones")
    assert collect_sorted_rows(stored_zones, "zone_order", "zone_name") == [
        (0, "b"),
        (1, "a"),
    ]


def test_batch_reports_read_ingested_topics(spark, tmp_path):
    source = Source(str(tmp_path / "topics"))
    tables_dir = str(tmp_path / "tables")
    for second in (0, 60):
        ping = make_message(
            second,
            "fixes",
            second,
            vehicle_id="V",
            latitude=1,
            longitude=1,
            timestamp=str(at(second)),
        )
        append_messages(
            [ping, make_message(second + 1, "telemetry", second, vin="V")],
            tmp_path / "topics",
        )
        record_topics(
            spark,
            source,
            tables_dir,
            str(tmp_path / "checkpoint"),
            gps_topic="fixes",
            trigger=CATCH_UP,
        )

    assert (
        read_table(spark, tables_dir, "gps_pings").schema == TABLE_SCHEMAS["gps_pings"]
    )
    assert collect_sorted_rows(
        trip_segments(spark, tables_dir), "vin", "start_ts", "end_ts"
    ) == [("V", at(0), at(60))]
    driver_id_faults = payload_faults(spark, tables_dir).filter("field = 'driver_id'")
    assert collect_sorted_rows(driver_id_faults, "topic", "messages") == [
        ("gps", 2),
        ("telemetry", 2),
    ]
