"""Test data builders. All vehicles, drivers, locations and messages in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.schemas import TABLE_SCHEMAS, TOPIC_RECORD_SCHEMA
from roadledger.sources.tables import local_table

START = datetime(2024, 12, 16, tzinfo=UTC)

# Non-nullable columns: the unique key of each table, followed by the non-unique columns.
UNIQUE_KEYS = {
    "topic_messages": "message_id",
    "gps_pings": "ping_id",
    "restricted_zones": "zone_order",
    "vehicle_models": "model",
    "vehicle_state": "vin",
}
NON_NULL_COLUMNS = {"dt", "run_date", "received_at", "topic"}


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`, which is midnight UTC on a Monday."""
    return START + timedelta(seconds=seconds)


def create_df(ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    return local_table(SparkSession.active(), rows, StructType.fromDDL(ddl))


def table(table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named fleet table."""
    return local_table(SparkSession.active(), rows, TABLE_SCHEMAS[table_name])


def pings(readings: Iterable[tuple]) -> DataFrame:
    """Create pings from (vin, seconds, latitude, longitude, speed) tuples. Each vehicle has its own driver."""
    rows = [
        (
            ping_id,
            "position",
            vin,
            f"driver of {vin}",
            lat,
            lon,
            speed,
            at(seconds),
            at(seconds + 1),
        )
        for ping_id, (vin, seconds, lat, lon, speed) in enumerate(readings)
    ]
    return table("gps_pings", rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(r.values()) for r in records),
        key=lambda row: [(v is not None, v) for v in row],
    )


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all fleet tables to `folder` and return its path. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_file(path: Path, *lines: str, line_end: str = "\n") -> str:
    """Write the lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path)


def make_message(
    number: int, topic: str, arrival_seconds: float, **payload_fields: object
) -> tuple:
    """Build a `topic_messages` row with the given fields as its JSON payload."""
    return number, topic, None, json.dumps(payload_fields).encode(), at(arrival_seconds)


def append_messages(messages: pa.Table | list[tuple], folder: Path) -> None:
    """Append `topic_messages` rows to a topic directory as a new Parquet file."""
    if isinstance(messages, list):
        messages = table("topic_messages", messages).toArrow()
    records = messages.select(
        ["message_key", "payload", "topic", "message_id", "received_at"]
    )
    folder.mkdir(exist_ok=True)
    final_path = folder / f"delivery-{len(list(folder.iterdir()))}.parquet"
    # Write to a hidden file and rename it so a running stream never sees a partial file.
    temp_path = final_path.with_name(f".{final_path.name}")
    pq.write_table(
        records.rename_columns(TOPIC_RECORD_SCHEMA.names).cast(
            to_arrow_schema(TOPIC_RECORD_SCHEMA)
        ),
        temp_path,
    )
    temp_path.rename(final_path)


def write_corrupted_tables(data_dir: str, folder: Path) -> str:
    """Write a deliberately corrupted copy of the tables, shuffled and split into several files.

    The data is skewed: one vehicle has a third of each table's rows, and one driver a third of the pings.
    Extra nulls and duplicate rows are injected, along with NaN and infinite ping readings.
    """
    rng = np.random.default_rng(7)
    for table_name in TABLE_SCHEMAS:
        arrow_table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
        unique_key = UNIQUE_KEYS.get(table_name)
        for index, field in enumerate(arrow_table.schema):
            if field.name == unique_key or field.name in NON_NULL_COLUMNS:
                continue
            replacement_rates = {None: 0.02}
            if field.name in ("vin", "vehicle_id") or (table_name, field.name) == (
                "gps_pings",
                "driver_id",
            ):
                replacement_rates["busy"] = 1 / 3
            if table_name == "gps_pings" and pa.types.is_floating(field.type):
                replacement_rates |= {float("nan"): 0.003, float("inf"): 0.003}
            for value, rate in replacement_rates.items():
                mask = rng.random(len(arrow_table)) < rate
                arrow_table = arrow_table.set_column(
                    index,
                    field,
                    pc.if_else(mask, pa.scalar(value, field.type), arrow_table[index]),
                )
        duplicate_indices = rng.integers(
            len(arrow_table), size=0 if unique_key else len(arrow_table) // 10
        )
        shuffled_indices = rng.permutation(
            np.concatenate([np.arange(len(arrow_table)), duplicate_indices])
        )
        (folder / f"{table_name}.parquet").mkdir()
        for number, part_indices in enumerate(np.array_split(shuffled_indices, 3)):
            pq.write_table(
                arrow_table.take(part_indices),
                folder / f"{table_name}.parquet" / f"part-{number}.parquet",
            )
    return str(folder)
