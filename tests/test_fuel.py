"""Tests for fuel efficiency, duplicate charge detection and fuel file I/O."""

from datetime import UTC, date, datetime

from pyspark.sql.functions import col, lit, timestamp_millis

from roadledger.jobs.fuel import land_fuel_files, unite_fuel
from roadledger.plans.fuel import reports
from roadledger.plans.fuel.audits import double_charges
from roadledger.plans.fuel.mileage import flag_fuel_outliers, fuel_efficiency
from roadledger.plans.fuel.purchases import conform_fuel
from roadledger.sources.tables import read_tables
from roadledger.sources.targets import Target
from tests.building import (
    at,
    create_df,
    collect_sorted_rows,
    table,
    write_file,
    write_tables,
)
from tests.comparing import assert_matches_sql

MONDAY = date(2024, 12, 16)
TUESDAY = date(2024, 12, 17)


def test_flags_efficiency_only_when_over_twelve_percent_below_baseline():
    fills = [
        (1_000, 40),
        (1_250, 50),
        (1_470, 50),
        (1_670, 50),
        (1_800, 0),
        (1_700, 30),
    ]
    transactions = table(
        "fuel_transactions",
        [
            (f"T{n}", "V", liters, km, at(n * 2_000), MONDAY)
            for n, (km, liters) in enumerate(fills)
        ],
    )
    vehicles = create_df(
        "vin string, model string, baseline_kmpl double", [("V", "Van", 5)]
    )
    flagged = collect_sorted_rows(
        flag_fuel_outliers(fuel_efficiency(transactions), vehicles),
        "transaction_id",
        "kmpl",
        "is_outlier",
    )
    assert [row[1:] for row in flagged] == [
        (None, None),
        (5.0, False),
        (4.4, False),
        (4.0, True),
        (None, None),
        (None, None),
    ]


def test_detects_double_charges_across_repeated_transaction_ids(spark, tmp_path):
    charges = [
        ("A", 590),
        ("B", 580),
        ("A", 1_180),
        ("A", 1_181),
        ("A", 5_000),
        ("A", 5_001),
        ("B", 5_601),
        (None, 5_000),
    ]
    rows = [
        (transaction_id, "V", 20, second, at(second), MONDAY)
        for transaction_id, second in charges
    ]
    duplicates = double_charges(table("fuel_transactions", rows))
    assert collect_sorted_rows(duplicates, "odometer_reading") == [
        (580,),
        (590,),
        (1_180,),
        (5_001,),
        (5_601,),
    ]
    data_dir = write_tables(tmp_path, fuel_transactions=rows)
    assert_matches_sql(
        reports.fuel_transaction_audit(spark, data_dir),
        "fuel_transaction_audit",
        data_dir,
    )


def test_double_charges_avoids_pairwise_comparison_on_large_bursts(spark):
    columns = col("id").cast("string"), lit("V"), lit(20.0), timestamp_millis("id")
    charges = (
        spark.range(200_000)
        .select(*columns)
        .toDF("transaction_id", "vin", "fuel_liters", "fill_time")
    )
    assert double_charges(charges).count() == 200_000


def test_fill_keys_are_unique_and_do_not_depend_on_other_rows(spark, rough_dir):
    cards, receipts = read_tables(
        spark, rough_dir, "fuel_transactions", "fuel_receipts"
    )
    conformed = conform_fuel(cards, receipts)
    assert_matches_sql(conformed, "united_fuel", rough_dir, ignoring=["fill_key"])
    assert conformed.select("fill_key").dropna().distinct().count() == conformed.count()
    assert (
        conform_fuel(cards.filter("fuel_liters > 10"), receipts.limit(0))
        .subtract(conformed)
        .isEmpty()
    )


def test_unions_card_and_receipt_csv_files(spark, tmp_path):
    header = "transaction_id,vin,fuel_liters,odometer_reading,timestamp"
    cards_path = write_file(
        tmp_path / "cards.csv", header, "T1,V,1.5,10,2024-12-16 08:00:00"
    )
    receipts_path = write_file(
        tmp_path / "old.csv",
        "vin,transaction_date,fuel_qty_l,fuel_cost,odometer_km",
        "V,2024-12-16,2,3.5,20",
    )
    assert collect_sorted_rows(
        unite_fuel(
            spark, cards_path, receipts_path, Target(str(tmp_path / "out"))
        ).drop("fill_key")
    ) == [
        ("card", "T1", "V", 1.5, 10, datetime(2024, 12, 16, 8, tzinfo=UTC), None),
        ("receipt", None, "V", 2, 20, at(0), 3.5),
    ]


def test_rerun_overwrites_only_the_target_date_partition(spark, tmp_path):
    special_chars_id = ' a,"b"\\\nü '
    rows = [
        (special_chars_id, "#V", 2.675, -0.05, at(0.9), MONDAY),
        (None, None, None, None, None, MONDAY),
        ("T", "V", 1, 1, at(0), TUESDAY),
    ]
    root = str(tmp_path / "root")
    land_fuel_files(spark, write_tables(tmp_path / "all", fuel_transactions=rows), root)
    assert collect_sorted_rows(
        land_fuel_files(spark, write_tables(tmp_path / "none"), root, TUESDAY)
    ) == [
        (MONDAY, None, None, None, None, None),
        (MONDAY, special_chars_id, "#V", 2.68, -0.1, "2024-12-16 00:00:00"),
    ]
