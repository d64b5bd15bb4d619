"""Jobs that maintain the two assignment history tables: asset history and feed history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from roadledger.functions.times import from_epoch, utc_date
from roadledger.operators.joins import lookup_join
from roadledger.periods import OPENING_DAY
from roadledger.plans.assignments import feed, history, revisions
from roadledger.schemas import (
    ASSIGNMENT_FILE_SCHEMA,
    DATE,
    FEED_FILE_SCHEMA,
    HISTORY_REVISION_SCHEMA,
    STRING,
    schema,
)
from roadledger.sources import files, landing
from roadledger.sources.changes import ChangeLog
from roadledger.sources.csv_files import read_csv, read_csv_columns
from roadledger.sources.partitioned import PartitionedTable
from roadledger.sources.scratch import materialize, create_scratch_folder
from roadledger.sources.tables import collect_distinct_dates, read_table
from roadledger.sources.targets import Target, resolve_target, overwrite_table, preview

STORED_HISTORY_SCHEMA = schema(FEED_FILE_SCHEMA, status=STRING, end_month=DATE)
MIN_FEED_DATE = date(1970, 1, 1)
RUNS_PER_DAY = 10**6


def build_asset_history(
    spark: SparkSession, csv_path: str, target: Target, multiline: bool = False
) -> DataFrame:
    """Rebuild the asset history from the assignment CSV and print a preview."""
    assignments = read_csv_columns(
        spark, csv_path, ASSIGNMENT_FILE_SCHEMA, multiline=multiline
    )
    history_df = overwrite_table(history.asset_history(assignments), target)
    preview(history_df)
    return history_df


def ingest_assignments(
    spark: SparkSession,
    csv_path: str,
    target: Target,
    quarantine: Target,
    multiline: bool = False,
) -> DataFrame:
    """Split the assignment CSV into a typed table and a quarantine table, and return their union."""
    # Materialize first so that an invalid header fails the job before either table is written.
    validated = materialize(
        history.screen_assignments(
            read_csv(spark, csv_path, ASSIGNMENT_FILE_SCHEMA, multiline=multiline)
        )
    )
    accepted = overwrite_table(validated.filter("verdict = 'accepted'"), target)
    return accepted.unionByName(
        overwrite_table(validated.filter("verdict <> 'accepted'"), quarantine)
    )


def merge_asset_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    opening_day: date = OPENING_DAY,
) -> DataFrame:
    """Upsert each day's new assignment rows into the history table, resuming after the last merged date.

    The initial load writes the history through `opening_day`. The table is stored at `<output>/history`, and a
    merge rewrites only the `start_month` partitions with changed versions. The returned `change_kind` compares
    each version with the initial load.
    """
    output = output or create_scratch_folder(spark, "asset-history")
    assignments = read_table(spark, data_dir, "vehicle_assignments")
    initial_target, history_target = (
        Target(files.join(output, name)) for name in ("opening", "history")
    )
    marker_path = files.join(output, "_MERGED_THROUGH")

    def with_start_month(versions: DataFrame) -> DataFrame:
        return versions.withColumn("start_month", trunc("start_date", "month"))

    initial_df = history.asset_history(assignments.filter(col("dt") <= opening_day))
    table = PartitionedTable.open(
        spark, history_target.path, with_start_month(initial_df).schema, "start_month"
    )
    if not files.read_marker(spark, marker_path):
        overwrite_table(
            with_start_month(overwrite_table(initial_df, initial_target)),
            history_target,
            ["start_month"],
        )
        files.write_marker(spark, marker_path, str(opening_day))

    last_merged_date = date.fromisoformat(files.read_marker(spark, marker_path))
    for day in collect_distinct_dates(
        assignments.filter(col("dt") > last_merged_date), "dt"
    ):
        upserts = history.compute_history_upserts(
            table.read(), assignments.filter(col("dt") == day)
        )
        table.upsert(materialize(with_start_month(upserts)), history.VERSION_KEY)
        files.write_marker(spark, marker_path, str(day))
    return history.label_changes(
        table.read().drop("start_month"), initial_target.read(spark, initial_df.schema)
    )


def build_history_revisions(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Rebuild the audit trail of daily asset history revisions."""
    audit_trail = revisions.history_revisions(
        read_table(spark, data_dir, "vehicle_assignments")
    )
    return overwrite_table(audit_trail, resolve_target(spark, target))


def history_as_known(spark: SparkSession, trail: Target, day: date) -> DataFrame:
    """Return the asset history as of a past date, using the stored audit trail."""
    return revisions.get_history_as_of(trail.read(spark, HISTORY_REVISION_SCHEMA), day)


def build_feed_history(
    spark: SparkSession, root: str, target: Target, quarantine: Target
) -> DataFrame:
    """Rebuild the feed history from all landed feed files, quarantining invalid rows."""
    landed = materialize(landing.read_landed(spark, root, landing.ASSIGNMENTS))
    overwrite_table(landed.filter(~feed.has_vin_and_start()), quarantine)
    return overwrite_table(
        feed.with_validity_timestamps(feed.history_from_feed(landed)), target
    )


def _feed_history_log(
    spark: SparkSession, output: str
) -> tuple[ChangeLog, list[int], list[int]]:
    """Return the history change log and the sorted IDs of the started and completed refresh runs."""
    change_log = ChangeLog.open(
        spark,
        output,
        STORED_HISTORY_SCHEMA,
        "end_month",
        "vin",
        "start_timestamp",
        "end_timestamp",
    )
    runs_dir = files.join(output, "_runs")
    started_runs, completed_runs = (
        sorted(map(int, files.list_partition_values(spark, runs_dir, status)))
        for status in ("begun", "completed")
    )
    return change_log, started_runs, completed_runs


def read_feed_history(spark: SparkSession, output: str) -> DataFrame:
    """Read the feed history as of the last completed refresh."""
    change_log, _, completed_runs = _feed_history_log(spark, output)
    return change_log.read(before=max(completed_runs, default=0) + 1).drop("end_month")


def refresh_feed_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Incrementally refresh the feed history through a run date (default: the latest) and return it.

    Vehicles with feed rows since the last refresh are recomputed and flagged as `rebuilt`; only their changed
    versions are written. The first run starts with a full load through the previous day. Rerunning a completed
    date rebuilds the vehicles with feed rows from that date onward, which is needed after correcting its files.
    """
    feed_df, output = read_table(
        spark, data_dir, "assignment_feed"
    ), output or create_scratch_folder(spark, "feed-history")
    run_date = run_date or feed_df.agg(F.max("dt")).first()[0] or MIN_FEED_DATE
    change_log, started_runs, completed_runs = _feed_history_log(spark, output)

    def with_end_month(versions: DataFrame) -> DataFrame:
        return versions.withColumn(
            "end_month", trunc(utc_date(from_epoch("end_timestamp")), "month")
        )

    def refresh(day: date, affected_vins: DataFrame | None) -> None:
        # The run ID encodes the date and exceeds that of any interrupted run, so it supersedes that run's rows.
        started_runs.append(max([day.toordinal() * RUNS_PER_DAY, *started_runs]) + 1)
        files.write_marker(
            spark, files.join(output, "_runs", f"begun={started_runs[-1]}")
        )
        landed = feed_df.filter(col("dt") <= day)
        versions = (
            feed.history_from_feed(landed)
            if affected_vins is None
            else feed.rebuild_vehicle_history(landed, affected_vins)
        )
        change_log.revise(
            change_log.read(among=affected_vins),
            with_end_month(versions),
            started_runs[-1],
        )
        files.write_marker(
            spark, files.join(output, "_runs", f"completed={started_runs[-1]}")
        )
        completed_runs.append(started_runs[-1])

    if completed_runs:
        change_log.compact(change_log.table.partitions(), completed_runs[-1] + 1)
    else:
        refresh(run_date - date.resolution, None)
    base_date = min(
        date.fromordinal(completed_runs[-1] // RUNS_PER_DAY), run_date - date.resolution
    )
    end_date = max(date.fromordinal(started_runs[-1] // RUNS_PER_DAY), run_date)
    incoming_vins = (
        feed_df.filter((col("dt") > base_date) & (col("dt") <= end_date))
        .select("vin")
        .distinct()
    )
    rewritten_vins = (
        change_log.table.read()
        .filter(col("version") > (base_date.toordinal() + 1) * RUNS_PER_DAY)
        .select("vin")
    )
    refresh(end_date, materialize(incoming_vins.union(rewritten_vins).distinct()))
    flagged = lookup_join(
        read_feed_history(spark, output),
        incoming_vins.withColumn("rebuilt", lit(True)),
        ["vin"],
    )
    return flagged.fillna(False, ["rebuilt"])
