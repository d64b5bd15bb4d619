"""Tests for file readers, table writers and scratch directories."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from roadledger.jobs.fleet import publish_calendar, registry_as_of
from roadledger.jobs.safety import check_zone_file
from roadledger.sources import csv_files
from roadledger.sources.csv_files import read_csv
from roadledger.sources.landing import REGISTRY, read_landed
from roadledger.sources.partitioned import PartitionedTable
from roadledger.sources.scratch import materialize, create_scratch_folder, scratch_scope
from roadledger.sources.tables import read_table
from roadledger.sources.targets import (
    Target,
    append_table,
    count_rows,
    overwrite_table,
    preview,
)
from roadledger.sources.zone_files import read_zones, write_zones
from tests.building import create_df, collect_sorted_rows, write_file
from tests.comparing import assert_matches_sql
from tests.stopping import stopped_at

KEYED_SCHEMA = "k string, v int, part int"


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    csv_path = write_file(tmp_path / "a.csv", "vin,rate,day", "V1,1.5,2024-03-01")
    assert read_csv(spark, csv_path).dtypes == [
        ("vin", "string"),
        ("rate", "double"),
        ("day", "date"),
    ]


def test_registry_is_read_from_latest_snapshot_as_of_date(spark, tmp_path):
    registry_dir = tmp_path / "raw" / "vehicle_registry"
    write_file(
        registry_dir / "dt=2024-03-01" / "a.csv",
        "vin,model,mfg_year",
        "V1,Van,2020",
        "V2,Van,",
        line_end="\r\n",
    )
    write_file(
        registry_dir / "dt=2024-03-05" / "a.csv",
        "vin,model,mfg_year,fuel_type",
        "V1,Van,2020,CNG",
    )
    # Intentionally malformed: the as-of reads would fail if they opened this later snapshot.
    write_file(registry_dir / "dt=2024-03-09" / "a.csv", "junk")

    days = [date(2024, 2, 1), date(2024, 3, 4), date(2024, 3, 5)]
    assert collect_sorted_rows(
        registry_as_of(spark, str(tmp_path), days),
        "as_of",
        "vin",
        "mfg_year",
        "fuel_type",
    ) == [
        (days[1], "V1", 2020, None),
        (days[1], "V2", None, None),
        (days[2], "V1", 2020, "CNG"),
    ]
    assert collect_sorted_rows(
        read_landed(spark, str(tmp_path), REGISTRY, date(2024, 3, 8)), "dt"
    ) == [(days[2],)]
    with pytest.raises(ValueError, match="none of the headers"):
        read_landed(spark, str(tmp_path), REGISTRY)


def test_publish_calendar_accepts_both_headers_and_overwrites_only_given_year(
    spark, tmp_path
):
    write_file(
        tmp_path / "in" / "new.csv",
        "vin,service_date,service_type",
        "V1,2025-05-01,Tyres",
        "V1,2024-12-31,Oil",
    )
    write_file(
        tmp_path / "in" / "old.csv",
        "vin,maintenance_date,maintenance_type",
        'V1,2025-05-01,"Brakes,\nrear"',
    )
    target = Target(str(tmp_path / "calendar"))
    for year in (2025, 2024, 2025):
        publish_calendar(spark, str(tmp_path / "in"), year, target)
    assert collect_sorted_rows(
        spark.read.parquet(target.path), "year", "service_type"
    ) == [(2024, "Oil"), (2025, "Brakes,\nrear")]


def test_reads_split_csv_with_quoted_mixed_case_header(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = (f"V{i},2025-05-01,Oil" for i in range(500))
    csv_path = write_file(
        tmp_path / "in.csv",
        '\ufeff"VIN","Service_Date",service_type',
        *lines,
        line_end="\r\n",
    )
    assert (
        publish_calendar(
            spark, csv_path, 2025, Target(str(tmp_path / "calendar"))
        ).count()
        == 500
    )


@pytest.mark.parametrize("note", ['"a, ""b"""', '"two\nlines"'])
def test_large_csv_is_split_unless_it_has_multiline_fields(
    spark, settings, monkeypatch, tmp_path, note
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 2_000)
    df = read_csv(
        spark,
        write_file(tmp_path / "in.csv", "vin,note", *[f"V,{note}"] * 500),
        multiline=True,
    )
    assert df.count() == 500
    assert (df.select(spark_partition_id()).distinct().count() == 1) == ("\n" in note)


def test_zone_file_round_trip_preserves_order(spark, rough_dir, tmp_path):
    zone_file = Path(write_file(tmp_path / "zones.json", "[]"))
    write_zones(read_table(spark, rough_dir, "restricted_zones"), str(zone_file))
    assert "zone_order" not in json.loads(zone_file.read_text())[0]
    assert_matches_sql(check_zone_file(spark, str(zone_file)), "zone_audit", rough_dir)


def test_empty_zone_list_and_null_entry_are_accepted(spark, tmp_path):
    assert check_zone_file(
        spark, write_file(tmp_path / "empty.json", "[", "]")
    ).isEmpty()
    zones_df = read_zones(
        spark, write_file(tmp_path / "null.json", '\ufeff[null, {"zone_name": "a"}]')
    )
    assert collect_sorted_rows(zones_df, "zone_order", "zone_name") == [
        (0, None),
        (1, "a"),
    ]


# These files are intentionally malformed.
@pytest.mark.parametrize(
    "lines",
    [
        [],
        [" "],
        ["null"],
        ['[{"zone_name": "a", "min_lat":'],
        ['[{"min_lat": "north"}]'],
        ['{"zone_name": "a"}', '{"zone_name": "b"}'],
        ['{"zones": [{"zone_name": "a"}]}'],
        ["[]", '[{"zone_name": "a"}]'],
        ["[],", '[{"zone_name": "a"}]'],
    ],
)
def test_zone_file_must_be_a_single_json_array(spark, tmp_path, lines):
    with pytest.raises(ValueError, match="not one JSON array"):
        read_zones(spark, write_file(tmp_path / "zones.json", *lines))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_table_overwrite_and_append_in_each_format(spark, tmp_path, file_format):
    target = Target(str(tmp_path / "t"), file_format)
    df = create_df(KEYED_SCHEMA, [("a", 1, 1), ("b", 2, None)])
    assert collect_sorted_rows(count_rows(target.read(spark, df.schema))) == [(0,)]
    overwrite_table(create_df(KEYED_SCHEMA, [("old", 0, 7)]), target, ["part"])
    overwrite_table(df, target, ["part"])
    append_table(df.filter("k = 'b'"), target, ["part"])
    assert collect_sorted_rows(target.read(spark, df.schema)) == [
        ("a", 1, 1),
        ("b", 2, None),
        ("b", 2, None),
    ]


def test_preview_shows_first_rows_in_sort_order(spark, capsys):
    preview(spark.range(100, 200).repartition(4), order=["id"])
    stdout = capsys.readouterr().out
    assert "149" in stdout and "150" not in stdout


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    initial_df = create_df(
        KEYED_SCHEMA, [("a", 1, 1), (None, 1, None), ("b", 1, None), ("c", 1, 2)]
    )
    table = PartitionedTable.open(spark, str(tmp_path), initial_df.schema, "part")
    table.upsert(initial_df, ["k"])
    unaffected_files = list(tmp_path.glob("part=1/*.parquet"))
    table.upsert(create_df(KEYED_SCHEMA, [(None, 2, None), ("d", 2, 3)]), ["k"])
    table.replace(["2"], initial_df.limit(0))

    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        (None, 2, None),
        ("a", 1, 1),
        ("b", 1, None),
        ("d", 2, 3),
    ]
    assert list(tmp_path.glob("part=1/*.parquet")) == unaffected_files
    assert not list(tmp_path.glob("_staging*"))


def test_open_recovers_partition_lost_during_interrupted_overwrite(spark, tmp_path):
    initial_df = create_df(KEYED_SCHEMA, [("a", 1, 1), ("b", 1, 1)])
    table = PartitionedTable.open(spark, str(tmp_path), initial_df.schema, "part")
    table.upsert(initial_df, ["k"])
    with stopped_at(PartitionedTable, "_overwrite"):
        table.upsert(create_df(KEYED_SCHEMA, [("b", 2, 1)]), ["k"])
    initial_df.drop("part").limit(0).write.mode("overwrite").parquet(
        str(tmp_path / "part=1")
    )
    assert collect_sorted_rows(
        PartitionedTable.open(spark, str(tmp_path), initial_df.schema, "part").read()
    ) == [
        ("a", 1, 1),
        ("b", 2, 1),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_dir = create_scratch_folder(spark, "outside")
    with scratch_scope(spark):
        scoped_dir = create_scratch_folder(spark, "inside")
    assert Path(unscoped_dir).exists() and not Path(scoped_dir).exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=stub_context), "rows"
        )
