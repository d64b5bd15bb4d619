"""Tests for the command-line interface."""

from datetime import date

import pytest

from roadledger.catalog import JOBS, REPORTS
from roadledger.cli import build_parser, main
from roadledger.sources.targets import Target
from roadledger.streaming.topics import Source
from tests.building import collect_sorted_rows, write_file


def test_every_command_has_help(capsys):
    parser = build_parser()
    for command, functions in (("run", JOBS), ("report", REPORTS)):
        for subcommand_args in (
            [],
            *([function.__name__.replace("_", "-")] for function in functions),
        ):
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([command, *subcommand_args, "--help"])
            assert "usage: roadledger" in capsys.readouterr().out


def test_parses_source_and_target_from_key_value_arguments():
    # The broker addresses and resource names are placeholders.
    command = (
        "run watch-violations --source format=kafka kafka.bootstrap.servers=a.invalid:9092,b.invalid:9092"
        " --zones zones.json --target format=bigquery table=fleet.violations --checkpoint state --limit 90"
    )
    args = build_parser().parse_args(command.split())
    assert args.source == Source(
        format="kafka",
        options={"kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092"},
    )
    assert args.target == Target(
        format="bigquery", options={"table": "fleet.violations"}
    )
    assert (args.limit, args.topic, args.trigger) == (90.0, "gps", "0 seconds")


def test_parses_dates_and_boolean_flags():
    args = build_parser().parse_args(
        "run daily-landing --data-dir d --root r --run-date 2025-01-02 --dry-run".split()
    )
    assert (args.run_date, args.dry_run, args.force_maintenance) == (
        date(2025, 1, 2),
        True,
        False,
    )


@pytest.mark.parametrize("target", ["", "--target a b", "--target format=csv"])
def test_rejects_missing_or_invalid_target(target):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(
            f"run build-event-table --data-dir d {target}".split()
        )


def test_runs_job_from_command_line(spark, tmp_path):
    csv_path = write_file(
        tmp_path / "in.csv",
        "vin,driver_id,daily_rate,assignment_date",
        "V1,D1,10,2024-03-01",
    )
    main(
        [
            "run",
            "build-asset-history",
            "--csv-path",
            csv_path,
            "--target",
            str(tmp_path / "history"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "history")), "vin", "status"
    ) == [("V1", "IN-TRANSIT")]


def test_prints_or_saves_report(spark, small_dir, tmp_path, capsys):
    command = [
        "report",
        "daily-roster",
        "--data-dir",
        small_dir,
        "--first-day",
        "2024-12-31",
    ]
    main(command)
    assert "days_carried" in capsys.readouterr().out
    main([*command, "--save", "format=json", f"path={tmp_path / 'roster'}"])
    assert collect_sorted_rows(
        spark.read.json(str(tmp_path / "roster")).select("roster_date").distinct()
    ) == [("2024-12-31",)]
