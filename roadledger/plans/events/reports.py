"""Event reports built from a directory of fleet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadledger.plans.events import codecs, faults, units
from roadledger.plans.events.senders import heavy_senders
from roadledger.sources.tables import read_table


def read_archived_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read the archived messages for a topic."""
    return read_table(spark, data_dir, "topic_messages").filter(col("topic") == topic)


def approx_heavy_senders(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate which trackers send at least `share` of a topic's keyed messages."""
    return heavy_senders(read_table(spark, data_dir, "topic_messages"), share)


def payload_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, mistyped and undeclared payload fields, and when each fault first appeared."""
    return faults.payload_faults(read_table(spark, data_dir, "topic_messages"))


def recovered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with missing values recovered from the raw message."""
    return faults.recovered_events(read_table(spark, data_dir, "topic_messages"))


def unit_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's telemetry speed with its GPS speed across all messages, including late arrivals."""
    gps = codecs.parse_gps_events(
        read_archived_topic(spark, data_dir, codecs.GPS_TOPIC)
    )
    telemetry = codecs.telemetry_events(
        read_archived_topic(spark, data_dir, codecs.TELEMETRY_TOPIC)
    )
    return units.unit_calibration(units.topic_comparison(gps, telemetry))
