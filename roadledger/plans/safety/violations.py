"""Safety violation rules, shared by the streaming job and all batch reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from roadledger.operators.ranking import deduplicate_by_key
from roadledger.plans.events.codecs import parse_gps_events
from roadledger.plans.safety.zones import tag_zones

# Fleet policy speed limit, applied on all roads.
SPEED_LIMIT_KMPH = 110.0

# Fact table columns: the natural key of a reading, and its violation attributes.
FACT_READING_COLUMNS = (
    "vin",
    "driver_id",
    "speed_kmph",
    "latitude",
    "longitude",
    "event_timestamp",
)
FACT_VIOLATION_COLUMNS = (
    "is_overspeeding",
    "is_restricted_zone",
    "zone_name",
    "is_violation",
    "ingestion_time",
)


def is_overspeeding(speed_limit: float = SPEED_LIMIT_KMPH) -> Column:
    """Return whether the speed is strictly above the limit. A NaN speed gives true; a null speed gives null."""
    return col("speed_kmph") > speed_limit


def flag_overspeed(
    events: DataFrame, speed_limit: float = SPEED_LIMIT_KMPH
) -> DataFrame:
    """Add `is_overspeeding`."""
    return events.withColumn("is_overspeeding", is_overspeeding(speed_limit))


def flag_violation(events: DataFrame) -> DataFrame:
    """Add `is_violation`: speeding or in a restricted zone. It is null for a null speed outside all zones."""
    return events.withColumn(
        "is_violation", col("is_overspeeding") | col("is_restricted_zone")
    )


def flag_events(
    events: DataFrame, zones: DataFrame, speed_limit: float = SPEED_LIMIT_KMPH
) -> DataFrame:
    """Add the zone and all three flags to every event."""
    return flag_violation(flag_overspeed(tag_zones(events, zones), speed_limit))


def filter_violations(flagged: DataFrame) -> DataFrame:
    """Keep only events where `is_violation` is true."""
    return flagged.filter("is_violation")


def with_ingestion_time(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add `ingestion_time`, set to `now` if given and to the processing time otherwise."""
    return df.withColumn("ingestion_time", lit(now) if now else current_timestamp())


def build_violation_facts(
    flagged: DataFrame, *id_columns: str, now: datetime | None = None
) -> DataFrame:
    """Build one fact row per violation, with `id_columns` first. Duplicates are retained."""
    facts = with_ingestion_time(filter_violations(flagged), now)
    renamed = facts.withColumnsRenamed(
        {"vehicle_id": "vin", "event_ts": "event_timestamp"}
    )
    return renamed.select(*id_columns, *FACT_READING_COLUMNS, *FACT_VIOLATION_COLUMNS)


def safety_violations(
    messages: DataFrame,
    zones: DataFrame,
    speed_limit: float = SPEED_LIMIT_KMPH,
    now: datetime | None = None,
) -> DataFrame:
    """Build violation facts from a batch or streaming DataFrame of raw GPS messages."""
    return build_violation_facts(
        flag_events(parse_gps_events(messages), zones, speed_limit), now=now
    )


def deduplicate_facts(facts: DataFrame, order_by: str = "ping_id") -> DataFrame:
    """Deduplicate facts by reading, keeping the first row when sorted by `order_by`."""
    return deduplicate_by_key(facts, FACT_READING_COLUMNS, [order_by])
