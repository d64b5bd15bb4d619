"""Declared schemas of every event, file and table that the jobs read."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
BOOLEAN = BooleanType()


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base`, if any, followed by the given nullable columns."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# JSON
GPS_EVENT_SCHEMA = schema(
    event_type=STRING,
    vehicle_id=STRING,
    driver_id=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    speed_kmph=DOUBLE,
    timestamp=STRING,
)
TELEMETRY_EVENT_SCHEMA = schema(
    vin=STRING,
    driver_id=STRING,
    speed=INT,
    lat=DOUBLE,
    long=DOUBLE,
    event_timestamp=STRING,
)
ZONE_SCHEMA = schema(
    zone_name=STRING, min_lat=DOUBLE, max_lat=DOUBLE, min_long=DOUBLE, max_long=DOUBLE
)

# CSV
ASSIGNMENT_FILE_SCHEMA = schema(
    vin=STRING, driver_id=STRING, daily_rate=DOUBLE, assignment_date=STRING
)
FEED_FILE_SCHEMA = schema(
    vin=STRING,
    driver_id=STRING,
    start_timestamp=LONG,
    end_timestamp=LONG,
    daily_rate=DOUBLE,
    region=STRING,
)
REGISTRY_FILE_SCHEMA = schema(vin=STRING, model=STRING, mfg_year=INT, fuel_type=STRING)
FUEL_FILE_SCHEMA = schema(
    transaction_id=STRING,
    vin=STRING,
    fuel_liters=DOUBLE,
    odometer_reading=DOUBLE,
    timestamp=TIMESTAMP,
)
RECEIPT_FILE_SCHEMA = schema(
    vin=STRING,
    transaction_date=DATE,
    fuel_qty_l=DOUBLE,
    fuel_cost=DOUBLE,
    odometer_km=DOUBLE,
)
MAINTENANCE_FILE_SCHEMA = schema(vin=STRING, service_date=DATE, service_type=STRING)

# Headers of the legacy CSV layouts. Their column order matches the current schemas.
LEGACY_REGISTRY_HEADER = ("vin", "model", "mfg_year")
LEGACY_MAINTENANCE_HEADER = ("vin", "maintenance_date", "maintenance_type")

# Parquet
TOPIC_RECORD_SCHEMA = schema(
    key=BINARY, value=BINARY, topic=STRING, offset=LONG, timestamp=TIMESTAMP
)
FACT_SCHEMA = schema(
    vin=STRING,
    driver_id=STRING,
    speed_kmph=DOUBLE,
    latitude=DOUBLE,
    longitude=DOUBLE,
    event_timestamp=TIMESTAMP,
    is_overspeeding=BOOLEAN,
    is_restricted_zone=BOOLEAN,
    zone_name=STRING,
    is_violation=BOOLEAN,
    ingestion_time=TIMESTAMP,
)
ARCHIVED_FACT_SCHEMA = StructType(
    [StructField("ping_id", LONG), *schema(FACT_SCHEMA, event_date=DATE)]
)
HISTORY_REVISION_SCHEMA = schema(
    vin=STRING,
    driver_id=STRING,
    daily_rate=DOUBLE,
    start_date=DATE,
    end_date=DATE,
    status=STRING,
    known_from=DATE,
    known_to=DATE,
    revision=STRING,
)
TABLE_SCHEMAS = {
    "topic_messages": schema(
        message_id=LONG,
        topic=STRING,
        message_key=STRING,
        payload=BINARY,
        received_at=TIMESTAMP,
    ),
    "gps_pings": schema(
        ping_id=LONG,
        event_type=STRING,
        vehicle_id=STRING,
        driver_id=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        speed_kmph=DOUBLE,
        event_ts=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    "restricted_zones": StructType([StructField("zone_order", LONG), *ZONE_SCHEMA]),
    "vehicle_assignments": schema(ASSIGNMENT_FILE_SCHEMA, dt=DATE),
    "assignment_feed": schema(FEED_FILE_SCHEMA, dt=DATE),
    "vehicle_registry": schema(REGISTRY_FILE_SCHEMA, dt=DATE),
    "vehicle_models": schema(model=STRING, fuel_type=STRING, baseline_kmpl=DOUBLE),
    "fuel_transactions": schema(
        transaction_id=STRING,
        vin=STRING,
        fuel_liters=DOUBLE,
        odometer_reading=DOUBLE,
        fill_time=TIMESTAMP,
        dt=DATE,
    ),
    "fuel_receipts": RECEIPT_FILE_SCHEMA,
    "maintenance_schedules": schema(MAINTENANCE_FILE_SCHEMA, dt=DATE),
    "vehicle_state": schema(
        vin=STRING,
        driver_id=STRING,
        daily_rate=DOUBLE,
        region=STRING,
        start_timestamp=LONG,
        odometer_km=DOUBLE,
    ),
    "trip_sheets": schema(
        transaction_id=STRING,
        vin=STRING,
        driver_id=STRING,
        daily_rate=DOUBLE,
        region=STRING,
        distance_km=DOUBLE,
        fuel_liters=DOUBLE,
        fill_time=TIMESTAMP,
        run_date=DATE,
    ),
}
