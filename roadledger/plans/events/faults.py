"""Use raw payload fields to diagnose and recover values that decoding silently converts to null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_keys,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from roadledger.functions.times import parse_event_time
from roadledger.plans.events import codecs
from roadledger.plans.layouts import COLUMN_ALIASES
from roadledger.schemas import GPS_EVENT_SCHEMA, TELEMETRY_EVENT_SCHEMA


def payload_faults(messages: DataFrame) -> DataFrame:
    """Count affected messages and senders per topic, field and `fault`, with first and last seen times.

    A schema field may be 'missing', 'null' or 'unreadable' (e.g. a quoted number or an invalid timestamp).
    Any other field is 'undeclared'. A payload that is not a JSON object is 'broken' and has a null `field`.
    A fault that appears across many senders on the same day is usually caused by a firmware release.
    """
    topic = col("topic")
    gps_faults = _explode_faults(
        codecs.decode_gps(messages.filter(topic == codecs.GPS_TOPIC)),
        GPS_EVENT_SCHEMA,
        "timestamp",
    )
    telemetry = codecs.decode_telemetry(
        messages.filter(topic == codecs.TELEMETRY_TOPIC)
    )
    return (
        gps_faults.union(
            _explode_faults(telemetry, TELEMETRY_EVENT_SCHEMA, "event_timestamp")
        )
        .groupBy("topic", "field", "fault")
        .agg(
            count("*").alias("messages"),
            count_distinct("message_key").alias("senders"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def _explode_faults(
    decoded: DataFrame, event_schema: StructType, time_field: str
) -> DataFrame:
    """Return one row per message and fault."""
    raw = col("raw")
    values = {
        name: parse_event_time(col(name)) if name == time_field else col(name)
        for name in event_schema.names
    }
    may_have_fault = greatest(*map(isnull, values.values())) | (size(raw) > len(values))

    def build_entry(field: Column, fault: Column) -> Column:
        return struct(field.cast("string").alias("field"), fault.alias("fault"))

    def classify_fault(name: str) -> Column:
        missing_or_null = when(~map_contains_key(raw, name), "missing").when(
            raw[name].isNull(), "null"
        )
        return missing_or_null.when(values[name].isNull(), "unreadable")

    undeclared_fields = array_except(map_keys(raw), lit(event_schema.names))
    field_entries = concat(
        array(
            *(
                build_entry(lit(name), classify_fault(name))
                for name in event_schema.names
            )
        ),
        transform(undeclared_fields, lambda name: build_entry(name, lit("undeclared"))),
    )
    entries = when(raw.isNotNull(), field_entries).otherwise(
        array(build_entry(lit(None), lit("broken")))
    )
    candidates = codecs.with_raw_fields(decoded).filter(may_have_fault)
    return candidates.select(
        "topic", "message_key", "received_at", inline(entries)
    ).filter(isnotnull("fault"))


def recovered_events(messages: DataFrame) -> DataFrame:
    """Return events for which lenient parsing recovers values lost in decoding, including many dead letters.

    Accepts quoted numbers, fractional values and the other topic's field names, and falls back to the message
    key for a missing vehicle ID. Decoded values are never overwritten. `recovered` lists the filled columns.
    """
    raw = col("raw")

    def get_field_or_alias(name: str) -> Column:
        return coalesce(raw[name], raw[COLUMN_ALIASES[name]])

    fallbacks = {
        "vehicle_id": coalesce(get_field_or_alias("vehicle_id"), "message_key"),
        **{
            name: get_field_or_alias(name).try_cast("double")
            for name in ("latitude", "longitude", "speed_kmph")
        },
        "event_ts": parse_event_time(get_field_or_alias("timestamp")),
    }
    recovered_names = (
        when(isnull(name) & value.isNotNull(), name)
        for name, value in fallbacks.items()
    )
    incomplete = codecs.conform_events(messages).filter(
        greatest(*map(isnull, fallbacks))
    )
    return (
        codecs.with_raw_fields(incomplete)
        .filter(raw.isNotNull())
        .withColumn("recovered", concat_ws(",", *recovered_names))
        .withColumns({name: coalesce(name, value) for name, value in fallbacks.items()})
        .filter("recovered <> ''")
        .drop("message_key", "payload", "received_at", "raw")
    )
