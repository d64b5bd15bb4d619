"""Tests for the asset and feed assignment histories and the jobs that maintain them."""

from datetime import date

import pytest

from roadledger.jobs import assignments as jobs
from roadledger.plans.assignments.feed import history_from_feed
from roadledger.plans.assignments.history import asset_history, compute_history_upserts
from roadledger.sources import files
from roadledger.sources.partitioned import PartitionedTable
from roadledger.sources.targets import Target
from tests.building import collect_sorted_rows, table, write_file, write_tables
from tests.comparing import assert_matches_sql
from tests.stopping import stopped_at

HEADER = "vin,driver_id,daily_rate,assignment_date"
FEED_HEADER = "vin,driver_id,start_timestamp,end_timestamp,daily_rate,region"


def march(day):
    return date(2024, 3, day)


def test_rerun_overwrites_asset_history_built_from_csv(spark, tmp_path, capsys):
    lines = [
        "V1,D2,200,2024-03-01",
        "V1,D1,100,2024-03-01",
        "V1,D2,200,2024-03-04",
        "V2,D4,150,2024-03-01",
        "V2,D3,150, 2024-03-01 08:00:00",
        "V2,D1,,2024-03-01",
        "V3,a driver with a name too long for a narrow column,90,junk",
        "V3,D2,,2024-03-02",
    ]
    csv_path = write_file(tmp_path / "in.csv", HEADER, *lines, line_end="\r\n")
    target = Target(str(tmp_path / "out"))
    jobs.build_asset_history(spark, csv_path, target)
    assert (
        "a driver with a name too long for a narrow column" in capsys.readouterr().out
    )
    assert collect_sorted_rows(jobs.build_asset_history(spark, csv_path, target)) == [
        ("V1", "D2", 200, march(1), march(4), "ARCHIVED"),
        ("V1", "D2", 200, march(4), None, "IN-TRANSIT"),
        ("V2", "D3", 150, march(1), None, "IN-TRANSIT"),
        ("V3", "D2", None, march(2), None, "IN-TRANSIT"),
        (
            "V3",
            "a driver with a name too long for a narrow column",
            90,
            None,
            march(2),
            "ARCHIVED",
        ),
    ]


def test_asset_history_resolves_columns_by_name(spark, tmp_path):
    target = Target(str(tmp_path / "out"))
    extra_column_csv = write_file(
        tmp_path / "wide.csv",
        "depot,assignment_date,VIN,daily_rate,driver_id",
        "X,2024-03-01,V1,7,D1",
    )
    assert collect_sorted_rows(
        jobs.build_asset_history(spark, extra_column_csv, target)
    ) == [("V1", "D1", 7, march(1), None, "IN-TRANSIT")]
    with pytest.raises(ValueError, match="lacks .*daily_rate"):
        jobs.build_asset_history(
            spark,
            write_file(tmp_path / "narrow.csv", "vin,driver_id,assignment_date"),
            target,
        )
    assert spark.read.parquet(target.path).count() == 1


def test_ingest_quarantines_invalid_rows_and_preserves_output_on_header_mismatch(
    spark, tmp_path
):
    lines = [
        " Vé1 ,D1,10,2024-03-01",
        ",D1,10,x",
        "V1,,10,x",
        "V1,,0,2024-03-01",
        "V1,D1,ten,2024-03-01",
    ]
    targets = Target(str(tmp_path / "typed")), Target(str(tmp_path / "quarantine"))
    jobs.ingest_assignments(
        spark, write_file(tmp_path / "good.csv", HEADER, *lines), *targets
    )
    swapped_header_csv = write_file(
        tmp_path / "swapped.csv", "driver_id,vin,daily_rate,assignment_date", *lines
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        jobs.ingest_assignments(spark, swapped_header_csv, *targets)

    valid_df, quarantined_df = (spark.read.parquet(target.path) for target in targets)
    assert collect_sorted_rows(valid_df, "vin", "assignment_date") == [
        (" Vé1 ", march(1))
    ]
    assert collect_sorted_rows(quarantined_df, "verdict") == [
        ("bad_date",),
        ("bad_rate",),
        ("no_driver",),
        ("no_vin",),
    ]


def test_history_upserts_include_only_affected_rows():
    existing_rows = [
        ("V1", "D1", 10, f"2024-03-{day:02}", march(1)) for day in (1, 5, 9)
    ]
    existing_rows += [("V2", "D1", 10, "2024-03-01", march(1))]
    new_rows = [
        ("V1", "D2", 5, "2024-03-07", march(2)),
        ("V1", "D2", 5, "2024-03-09", march(2)),
    ]
    incoming_df = table("vehicle_assignments", new_rows)
    upserts_df = compute_history_upserts(
        asset_history(table("vehicle_assignments", existing_rows)), incoming_df
    )
    assert collect_sorted_rows(upserts_df, "driver_id", "start_date", "end_date") == [
        ("D1", march(5), march(7)),
        ("D2", march(7), march(9)),
    ]
    assert compute_history_upserts(
        asset_history(table("vehicle_assignments", existing_rows + new_rows)),
        incoming_df,
    ).isEmpty()


def test_interrupted_merge_resumes_from_first_unmerged_day(spark, tmp_path):
    rows = [
        ("V1", "D1", 10, "2024-01-10", march(1)),
        (None, "D1", 10, "2024-02-10", march(1)),
        ("V1", "D2", 10, "2024-03-02", march(2)),
        ("V1", "D3", 20, "2024-01-10", march(3)),
        (None, "D4", 10, "unreadable", march(3)),
    ]
    data_dir = write_tables(tmp_path / "data", vehicle_assignments=rows)
    output_dir = str(tmp_path / "out")
    with stopped_at(PartitionedTable, "_publish", call=2):
        jobs.merge_asset_history(spark, data_dir, output_dir, march(1))
    merged_df = jobs.merge_asset_history(spark, data_dir, output_dir, march(1))
    assert collect_sorted_rows(merged_df, "driver_id", "end_date", "change_kind") == [
        ("D1", None, "unchanged"),
        ("D2", None, "inserted"),
        ("D3", march(2), "updated"),
        ("D4", date(2024, 2, 10), "inserted"),
    ]


def test_feed_history_handles_close_events_conflicts_and_missing_rows():
    rows = [
        ("V1", "D1", 100, 200, 500),
        ("V1", "D2", 200, None, 550),
        ("V1", "D9", 200, None, 510),
        ("V1", "D2", 200, 300, 550),
        ("V1", "D3", 300, None, 450),
        ("V2", "D4", 100, 100, 600),
        ("V2", "D5", 100, None, 420),
        ("V3", "D6", 100, None, 400),
        ("V3", "D7", 250_000, None, 410),
    ]
    history_df = history_from_feed(
        table("assignment_feed", [(*row, "North", march(1)) for row in rows])
    )
    assert collect_sorted_rows(history_df, "driver_id", "end_timestamp", "status") == [
        ("D1", 200, "ARCHIVED"),
        ("D2", 300, "ARCHIVED"),
        ("D3", None, "IN-TRANSIT"),
        ("D5", None, "IN-TRANSIT"),
        ("D6", 250_000, "ARCHIVED"),
        ("D7", None, "IN-TRANSIT"),
    ]


def test_builds_feed_history_from_date_partitions(spark, tmp_path):
    feed_dir = tmp_path / "raw" / "vehicle_assignment"
    write_file(
        feed_dir / "dt=2024-03-01" / "a.csv",
        FEED_HEADER,
        "V1,D1,100,,5.5,North",
        ",D2,100,,1,",
    )
    write_file(
        feed_dir / "dt=2024-03-02" / "a.csv",
        FEED_HEADER,
        "V1,D1,100,200,5.5,North",
        "V1,D2,200,,6,",
        "V2,D3,,,1,",
    )
    target = Target(str(tmp_path / "history"))
    quarantine = Target(str(tmp_path / "quarantine"))
    history_df = jobs.build_feed_history(spark, str(tmp_path), target, quarantine)
    assert collect_sorted_rows(history_df, "driver_id", "end_timestamp", "region") == [
        ("D1", 200, "North"),
        ("D2", None, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(quarantine.path), "driver_id", "dt"
    ) == [("D2", march(1)), ("D3", march(2))]


def test_interrupted_refresh_preserves_history_and_rerun_catches_up(
    spark, small_dir, tmp_path
):
    output_dir = str(tmp_path)
    initial_run_date = date(2024, 12, 20)
    initial_rows = collect_sorted_rows(
        jobs.refresh_feed_history(spark, small_dir, output_dir, initial_run_date).drop(
            "rebuilt"
        )
    )
    with stopped_at(files, "write_marker", call=2):
        jobs.refresh_feed_history(spark, small_dir, output_dir)

    assert (
        collect_sorted_rows(jobs.read_feed_history(spark, output_dir)) == initial_rows
    )
    assert_matches_sql(
        jobs.refresh_feed_history(spark, small_dir, output_dir),
        "feed_history",
        small_dir,
        ["rebuilt"],
    )


def test_refresh_writes_only_changed_versions_and_reprocesses_corrected_day(
    spark, tmp_path
):
    def run_refresh(feed_rows):
        data_dir = write_tables(tmp_path / "data", assignment_feed=feed_rows)
        return jobs.refresh_feed_history(
            spark, data_dir, str(tmp_path / "history"), march(2)
        )

    existing_rows = [
        (f"V{n}", "D", start, None, 1, None, march(1))
        for n in range(10)
        for start in (1, 2, 3)
    ]
    # The driver change writes three rows: a retraction of the open version, its closed replacement and the new version.
    for _ in range(2):
        assert (
            run_refresh([*existing_rows, ("V0", "E", 4, None, 1, None, march(2))])
            .filter("rebuilt")
            .count()
            == 4
        )
        assert (
            spark.read.parquet(str(tmp_path / "history")).count()
            == len(existing_rows) + 3
        )
    assert collect_sorted_rows(
        run_refresh(existing_rows).drop("rebuilt")
    ) == collect_sorted_rows(history_from_feed(table("assignment_feed", existing_rows)))
