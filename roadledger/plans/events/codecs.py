"""Decoding and encoding of JSON payloads for the GPS and telemetry topics.

Streamed and archived messages share the same columns: `message_id`, `topic`, `message_key`, `payload`
and `received_at`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    size,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from roadledger.functions.numbers import finite_or_null
from roadledger.functions.times import format_iso, parse_event_time
from roadledger.plans.layouts import conform_to_schema
from roadledger.schemas import (
    DOUBLE,
    GPS_EVENT_SCHEMA,
    STRING,
    TELEMETRY_EVENT_SCHEMA,
    schema,
)

GPS_TOPIC, TELEMETRY_TOPIC = "gps", "telemetry"
COORDINATE_DECIMAL_PLACES = 6

_PAYLOAD_END_MARKER = "_end_of_payload"


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields.

    Using a generator prevents Spark from inlining the struct expression into every downstream filter,
    which would parse each payload repeatedly.
    """
    return df.select(
        *(name for name in df.columns if name != struct_col), inline(array(struct_col))
    )


def _with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    return flatten_struct(df.withColumn("_fields", struct), "_fields")


def _invalidate_quoted_numbers(text: Column, event_schema: StructType) -> Column:
    """Invalidate quoted "NaN" and "Infinity" in double fields, which the parser would otherwise accept as numbers."""
    field_pattern = "|".join(
        field.name for field in event_schema if field.dataType == DOUBLE
    )
    return regexp_replace(text, rf'("(?:{field_pattern})"\s*:\s*")(?=[-+NI\\])', "$1?")


def _with_parsed_payload(
    messages: DataFrame,
    output_col: str,
    payload_type: StructType | MapType,
    topic: str | None = None,
) -> DataFrame:
    """Add the parsed payload, optionally for one topic only. Anything but a single JSON object yields null.

    The parser stops after the first value and ignores trailing content. To detect that, the payload is wrapped
    in an array with a sentinel, and is valid only if the sentinel is parsed as the second and last element.
    """
    text = col("payload").cast("string")
    element_type = payload_type
    payload = get("values", 0)
    if isinstance(payload_type, StructType):
        text = _invalidate_quoted_numbers(text, payload_type)
        element_type = schema(payload_type, **{_PAYLOAD_END_MARKER: STRING})
        payload = payload.dropFields(_PAYLOAD_END_MARKER)
    wrapped_json = concat(
        lit('{"values": ['), text, lit(f', {{"{_PAYLOAD_END_MARKER}": ""}}]}}')
    )
    values = from_json(
        wrapped_json,
        schema(values=ArrayType(element_type)),
        {"allowSingleQuotes": "false"},
    )
    parsed = _with_struct_fields(
        messages, when(col("topic") == topic, values) if topic else values
    )
    is_well_formed = (size("values") == 2) & get("values", 1)[
        _PAYLOAD_END_MARKER
    ].isNotNull()
    return parsed.select(
        *messages.columns, when(is_well_formed, payload).alias(output_col)
    )


def decode_gps(messages: DataFrame) -> DataFrame:
    """Add the GPS event fields. Missing or mistyped fields are null, as are all fields of a malformed payload."""
    return flatten_struct(
        _with_parsed_payload(messages, "event", GPS_EVENT_SCHEMA), "event"
    )


def decode_telemetry(messages: DataFrame) -> DataFrame:
    """Add the telemetry event fields, using the same rules as `decode_gps`."""
    return flatten_struct(
        _with_parsed_payload(messages, "event", TELEMETRY_EVENT_SCHEMA), "event"
    )


def with_raw_fields(messages: DataFrame) -> DataFrame:
    """Add `raw`, a map of top-level payload fields to their string values, or null for a malformed payload."""
    return _with_parsed_payload(messages, "raw", MapType(STRING, STRING))


def _with_event_time(events: DataFrame) -> DataFrame:
    return _with_struct_fields(
        events, F.struct(parse_event_time(col("timestamp")).alias("event_ts"))
    ).drop("timestamp")


def parse_gps_events(messages: DataFrame) -> DataFrame:
    """Add the common event columns to GPS messages, parsing the timestamp into `event_ts`."""
    return _with_event_time(decode_gps(messages))


def telemetry_events(messages: DataFrame) -> DataFrame:
    """Parse telemetry messages into the same columns as `parse_gps_events`."""
    return _with_event_time(
        conform_to_schema(decode_telemetry(messages), "events", *messages.columns)
    )


def conform_events(
    messages: DataFrame,
    gps_topic: str = GPS_TOPIC,
    telemetry_topic: str = TELEMETRY_TOPIC,
) -> DataFrame:
    """Parse each message with its topic's schema and conform it to the common event schema, in a single pass."""
    topic = col("topic")
    filtered = messages.filter(topic.isin(gps_topic, telemetry_topic))
    decoded = flatten_struct(
        _with_parsed_payload(
            filtered, "event", TELEMETRY_EVENT_SCHEMA, telemetry_topic
        ),
        "event",
    )
    combined = _with_parsed_payload(
        conform_to_schema(decoded, "events", *messages.columns),
        "gps",
        GPS_EVENT_SCHEMA,
        gps_topic,
    )
    event = when(topic == gps_topic, col("gps")).otherwise(
        F.struct(*GPS_EVENT_SCHEMA.names)
    )
    return _with_event_time(
        flatten_struct(
            combined.select(*messages.columns, event.alias("event")), "event"
        )
    )


def _round_coordinate(col_name: str) -> Column:
    return F.round(finite_or_null(col(col_name)), COORDINATE_DECIMAL_PLACES)


def encode_events(pings: DataFrame) -> DataFrame:
    """Serialize pings as telemetry records: `ping_id`, plus the vehicle ID as `key` and JSON as `value`, in UTF-8.

    Pings without a vehicle ID have no key and are dropped. Numbers the format cannot represent become null.
    """
    event = F.struct(
        col("vehicle_id").alias("vin"),
        "driver_id",
        F.round(finite_or_null(col("speed_kmph"))).try_cast("int").alias("speed"),
        _round_coordinate("latitude").alias("lat"),
        _round_coordinate("longitude").alias("long"),
        format_iso("event_ts").alias("event_timestamp"),
    )
    return pings.filter(col("vehicle_id").isNotNull()).select(
        "ping_id",
        col("vehicle_id").cast("binary").alias("key"),
        to_json(event, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )
