"""Common schemas for datasets that arrive in two source layouts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField

from roadledger import schemas
from roadledger.functions.times import utc_midnight
from roadledger.schemas import DATE, DOUBLE, STRING, TIMESTAMP

COMMON_SCHEMAS = {
    "events": schemas.GPS_EVENT_SCHEMA,
    "fuel": schemas.schema(
        transaction_id=STRING,
        vin=STRING,
        fuel_liters=DOUBLE,
        odometer_reading=DOUBLE,
        fill_time=TIMESTAMP,
        fuel_cost=DOUBLE,
    ),
    "maintenance": schemas.MAINTENANCE_FILE_SCHEMA,
    "registry": schemas.REGISTRY_FILE_SCHEMA,
}

# Maps common column names to their names in the alternate layout.
COLUMN_ALIASES = {
    "vehicle_id": "vin",
    "latitude": "lat",
    "longitude": "long",
    "speed_kmph": "speed",
    "timestamp": "event_timestamp",
    "fuel_liters": "fuel_qty_l",
    "odometer_reading": "odometer_km",
    "fill_time": "transaction_date",
    "service_date": "maintenance_date",
    "service_type": "maintenance_type",
}


def conform_to_schema(df: DataFrame, dataset: str, *extra_columns: str) -> DataFrame:
    """Conform either layout to the dataset's common schema, keeping `extra_columns`. Missing fields become null."""

    def conform_column(field: StructField) -> Column:
        source_name = next(
            (
                n
                for n in (field.name, COLUMN_ALIASES.get(field.name))
                if n in df.columns
            ),
            None,
        )
        if source_name is None:
            return lit(None).cast(field.dataType)
        if (df.schema[source_name].dataType, field.dataType) == (DATE, TIMESTAMP):
            return utc_midnight(source_name)
        return col(source_name).try_cast(field.dataType)

    return df.select(
        *extra_columns,
        *(conform_column(field).alias(field.name) for field in COMMON_SCHEMAS[dataset])
    )
