"""Helpers to compare Spark results with the SQL definitions or with each other, ignoring row order."""

import io
import math
from collections.abc import Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from roadledger.definitions import build_definition


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query on in-process DuckDB, with the tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql))


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _type_name(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Float columns go last and are rounded in the sort key so floating-point error does not affect the order.
    names = sorted(
        table.column_names,
        key=lambda name: (pa.types.is_floating(table[name].type), name),
    )
    columns = (
        table[n].cast(pa.int64()) if pa.types.is_timestamp(table[n].type) else table[n]
        for n in names
    )
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(
        rows,
        key=lambda row: [
            f"{v + 0:.7g}" if isinstance(v, float) else repr(v) for v in row
        ],
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-10) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, in any order."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    schemas = [
        {field.name: _type_name(field.type) for field in table.schema}
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]}, expected {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(
    actual: DataFrame, definition_name: str, data_dir: str, ignoring: Sequence[str] = ()
) -> None:
    """Assert that `actual` matches the result of the named SQL definition on the tables in `data_dir`."""
    expected = run_sql(build_definition(definition_name), data_dir)
    assert expected.num_rows, f"The tables give no {definition_name} to compare."
    assert_same_rows(actual.drop(*ignoring), expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final adaptive plan if `df` has been collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
