"""Tests for timestamp parsing and payload decoding and encoding."""

import json
import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, col, expr, lit

from roadledger.functions.times import (
    format_iso,
    format_utc,
    parse_date,
    parse_event_time,
    utc_date,
)
from roadledger.jobs.events import replay_pings
from roadledger.plans.events import senders
from roadledger.plans.events.codecs import decode_gps, decode_telemetry, encode_events
from roadledger.plans.events.faults import payload_faults, recovered_events
from roadledger.plans.events.senders import heavy_senders
from roadledger.plans.layouts import conform_to_schema
from roadledger.schemas import TELEMETRY_EVENT_SCHEMA
from tests.building import at, create_df, make_message, collect_sorted_rows, table
from tests.comparing import assert_matches_sql


def apply_to_values(function, data_type, values):
    return dict(
        collect_sorted_rows(
            create_df(f"v {data_type}", [(value,) for value in values]).withColumn(
                "r", function(col("v"))
            )
        )
    )


def test_parse_event_time_defaults_to_utc_without_offset():
    noon = datetime(2024, 12, 30, 12, tzinfo=UTC)
    expected = {
        "2024-12-30T12:00:00Z": noon,
        "2024-12-30 12:00:00": noon,
        "2024-12-30T17:30:00+05:30": noon,
        "2024-12-30 08:30:00-03:30": noon,
        "2024-12-30T12:00:00.1234567": noon.replace(microsecond=123_456),
        "2024-12-30": noon.replace(hour=0),
        **dict.fromkeys(
            [
                "",
                "now",
                "12:00:00",
                "30/12/2024 12:00",
                "2024-02-30T12:00:00Z",
                "2024-12-30T25:00:00",
                None,
            ]
        ),
    }
    assert apply_to_values(parse_event_time, "string", expected) == expected


def test_parse_date_ignores_whitespace_and_time_component():
    expected = {
        **dict.fromkeys(
            [
                "2024-10-05",
                " 2024-10-05 ",
                "2024-10-05T23:45:10",
                "2024-10-05 06:30:00",
            ],
            date(2024, 10, 5),
        ),
        **dict.fromkeys(["pending", "05/10/2024", "2024-13-01", "2024", "", None]),
    }
    assert apply_to_values(parse_date, "string", expected) == expected


def test_formats_timestamps_in_utc_during_session_dst_gap():
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 5, UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 750_000, UTC)
    formatted = apply_to_values(
        lambda t: array(format_utc(t), format_iso(t), utc_date(t).cast("string")),
        "timestamp",
        [in_dst_gap, before_epoch],
    )
    assert formatted[in_dst_gap] == [
        "2024-03-10 02:30:00",
        "2024-03-10T02:30:00.000005+00:00",
        "2024-03-10",
    ]
    assert formatted[before_epoch] == [
        "1969-12-31 23:59:59",
        "1969-12-31T23:59:59.750000+00:00",
        "1969-12-31",
    ]


def test_type_mismatch_nulls_only_the_affected_field():
    payloads = [
        b'{"vin": "a", "speed": "70", "lat": 5, "unit": {"speed": 1}}',
        b'{"vin": "b", "speed": 70.5, "lat": "5.5", "driver_id": 17}',
        b' {"speed": 70, "VIN": "x", "vin": " c "}\n',
    ]
    decoded = decode_telemetry(
        create_df("payload binary", [(payload,) for payload in payloads])
    )
    assert collect_sorted_rows(decoded, "vin", "driver_id", "speed", "lat") == [
        (" c ", None, 70, None),
        ("a", None, None, 5.0),
        ("b", "17", None, None),
    ]
    assert math.isnan(
        decode_gps(create_df("payload binary", [(b'{"speed_kmph": NaN}',)]))
        .first()
        .speed_kmph
    )


def test_malformed_payload_decodes_to_nulls():
    # These payloads are intentionally malformed.
    payloads = [
        None,
        b"",
        b"modem restart",
        b'{"vin": "a", "spe',
        b'[{"vin": "a"}]',
        b"{'vin': 'a'}",
        b"\xff\xfe}",
    ]
    payloads += [b'{"vin": "a", "unit": {"id": 1}', b"null", b"7"]
    payloads += [
        b'{"driver_id": "a"}' + suffix
        for suffix in (b" junk", b" junk }", b"{}", b", {}", b"]}", b', "x": {}')
    ]
    messages = create_df("payload binary", [(payload,) for payload in payloads])
    assert collect_sorted_rows(
        decode_telemetry(messages), *TELEMETRY_EVENT_SCHEMA.names
    ) == [(None,) * 6] * len(payloads)
    assert collect_sorted_rows(decode_gps(messages), "driver_id") == [(None,)] * len(
        payloads
    )


def test_nan_and_infinity_decode_as_numbers_only_when_unquoted():
    payloads = [
        b'{"driver_id": "NaN", "latitude": "NaN", "lat": "-Infinity", "longitude": Infinity, "long": Infinity}',
        b'{"latitude": {"a": [1]}, "lat": "\\u004eaN", "longitude": [2], "long": "+INF", "driver_id": "b"}',
    ]
    messages = create_df("payload binary", zip(payloads))
    expected = [("NaN", None, math.inf), ("b", None, None)]
    assert (
        collect_sorted_rows(decode_gps(messages), "driver_id", "latitude", "longitude")
        == expected
    )
    assert (
        collect_sorted_rows(decode_telemetry(messages), "driver_id", "lat", "long")
        == expected
    )


def test_classifies_payload_faults_and_recovers_values():
    valid_payload = {
        "vin": "V",
        "driver_id": "D",
        "speed": 5,
        "lat": 1,
        "long": 2,
        "event_timestamp": at(0).isoformat(),
    }
    drifted_payload = {
        name: value for name, value in valid_payload.items() if name != "lat"
    } | {"latitude": 1.5, "driver_id": None}
    # All but the first message are intentionally corrupted.
    messages = [
        make_message(1, "telemetry", 0, **valid_payload),
        make_message(
            2,
            "telemetry",
            1,
            **valid_payload | {"speed": "120.5", "event_timestamp": "soon"},
        ),
        make_message(3, "telemetry", 2, **drifted_payload),
        (4, "telemetry", "V", b'{"vin": "V", "unit": {"id": 1}', at(3)),
    ]
    assert collect_sorted_rows(
        payload_faults(table("topic_messages", messages)),
        "field",
        "fault",
        "messages",
        "first_seen",
    ) == [
        (None, "broken", 1, at(3)),
        ("driver_id", "null", 1, at(2)),
        ("event_timestamp", "unreadable", 1, at(1)),
        ("lat", "missing", 1, at(2)),
        ("latitude", "undeclared", 1, at(2)),
        ("speed", "unreadable", 1, at(1)),
    ]
    recovered = recovered_events(table("topic_messages", messages))
    assert collect_sorted_rows(
        recovered, "message_id", "latitude", "speed_kmph", "recovered"
    ) == [
        (2, 1.0, 120.5, "speed_kmph"),
        (3, 1.5, 5.0, "latitude"),
    ]


def test_encoding_rounds_half_up_and_keeps_null_fields():
    rows = [
        (1, None, 'Ø "1"\n', None, 1.0000005, -2.0000005, 110.5, at(0.25), at(1)),
        (2, None, "b", "d", float("nan"), float("inf"), 3e9, None, at(1)),
        (3, None, None, "d", 1.0, 1.0, 1.0, at(0), at(1)),
    ]
    records = {
        key.decode(): json.loads(value)
        for key, value in collect_sorted_rows(
            encode_events(table("gps_pings", rows)), "key", "value"
        )
    }
    null_fields = dict.fromkeys(TELEMETRY_EVENT_SCHEMA.names)
    numeric_fields = {"speed": 111, "lat": 1.000001, "long": -2.000001}
    assert records == {
        'Ø "1"\n': {
            **null_fields,
            **numeric_fields,
            "vin": 'Ø "1"\n',
            "event_timestamp": "2024-12-16T00:00:00.250000+00:00",
        },
        "b": {**null_fields, "vin": "b", "driver_id": "d"},
    }


def test_published_pings_round_trip(spark, rough_dir):
    assert_matches_sql(
        replay_pings(spark, rough_dir),
        "published_telemetry",
        rough_dir,
        ignoring=["payload"],
    )


def test_conforms_legacy_schemas_to_canonical_columns():
    services = create_df(
        "vin string, maintenance_date string, maintenance_type string",
        [("a", "2025-02-01", "Oil")],
    )
    assert conform_to_schema(services, "maintenance").first().asDict() == {
        "vin": "a",
        "service_date": date(2025, 2, 1),
        "service_type": "Oil",
    }
    registry = create_df("vin string, model string, mfg_year int", [("a", "Van", 2020)])
    assert collect_sorted_rows(conform_to_schema(registry, "registry")) == [
        ("a", "Van", 2020, None)
    ]


@pytest.mark.parametrize("per_merge", [2, senders.SKETCHES_PER_MERGE])
def test_finds_heavy_senders_when_key_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch, per_merge
):
    monkeypatch.setattr(senders, "SKETCHES_PER_MERGE", per_merge)
    key = expr("""
        CASE WHEN id % 3 = 0 THEN 'flood' WHEN id % 300 IN (1, 2, 4) THEN 'at the share'
             WHEN id % 300 IN (5, 7) THEN 'below' ELSE string(id) END
    """)
    messages = spark.range(300_000).select(
        lit("gps").alias("topic"), key.alias("message_key")
    )
    actual = collect_sorted_rows(
        heavy_senders(
            messages.union(
                create_df("topic string, message_key string", [("gps", None)] * 9_000)
            )
        )
    )
    assert [(key, total) for _, key, _, total in actual] == [
        ("at the share", 300_000),
        ("flood", 300_000),
    ]
    assert [estimate for _, _, estimate, _ in actual] == pytest.approx(
        [3_000, 100_000], abs=300
    )
