"""Jobs that process archived messages and pings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadledger.functions.times import on_days, utc_date
from roadledger.plans.events.codecs import (
    TELEMETRY_TOPIC,
    conform_events,
    decode_telemetry,
)
from roadledger.plans.tracks.points import get_accepted_pings, get_rejected_pings
from roadledger.schemas import TOPIC_RECORD_SCHEMA
from roadledger.sources.partitioned import replace_event_days
from roadledger.sources.tables import read_table, read_table_at, table_path
from roadledger.sources.targets import Target, resolve_target, overwrite_table
from roadledger.streaming.topics import as_messages, publish_events


def build_event_table(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Overwrite the typed event table with the decoded messages from both topics."""
    events = conform_events(read_table(spark, data_dir, "topic_messages"))
    return overwrite_table(
        events.drop("message_key", "payload", "received_at"),
        resolve_target(spark, target),
    )


def publish_pings(
    spark: SparkSession, archive: str, target: Target, topic: str = TELEMETRY_TOPIC
) -> None:
    """Publish a Parquet archive of pings as telemetry records to a broker or a topic folder."""
    publish_events(read_table_at(spark, archive, "gps_pings"), target, topic)


def replay_pings(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Publish the ping table to a topic folder, then read back and decode its records as a consumer would."""
    target = resolve_target(spark, target)
    publish_pings(spark, table_path(data_dir, "gps_pings"), target)
    messages = as_messages(target.read(spark, TOPIC_RECORD_SCHEMA))
    return decode_telemetry(
        messages.select(
            col("message_id").alias("ping_id"),
            "message_key",
            col("payload").cast("string"),
        )
    )


def clean_tracks(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    quarantine: Target | None = None,
    days: list[date] | None = None,
) -> DataFrame:
    """Write track points and quarantine rejected pings, partitioned by event date. Return each ping's `verdict`.

    If `days` is set, only those event dates are read and overwritten.
    """
    pings = read_table(spark, data_dir, "gps_pings").filter(on_days("event_ts", days))
    pings = pings.withColumn("event_date", utc_date("event_ts"))

    def write_partitions(df: DataFrame, table: Target | None) -> DataFrame:
        return replace_event_days(
            df.withColumnRenamed("vehicle_id", "vin"),
            resolve_target(spark, table),
            days,
        )

    accepted = write_partitions(get_accepted_pings(pings), target)
    quarantined = write_partitions(get_rejected_pings(pings, accepted), quarantine)
    return accepted.unionByName(quarantined).select(
        "ping_id", "vin", "event_ts", "verdict"
    )
