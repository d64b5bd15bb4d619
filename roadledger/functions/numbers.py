"""Numeric rounding and formatting. Ties always round away from zero (HALF_UP)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def to_tenths(value: Column) -> Column:
    """Scale a value to a whole number of tenths so that sums are exact regardless of order."""
    return rint(F.round(value, 1) * 10)


def format_fixed_point(value: Column, scale: int) -> Column:
    """Format a value with `scale` decimal places, falling back to scientific notation beyond 38 digits."""
    return coalesce(
        value.try_cast(f"decimal(38,{scale})").cast("string"), value.cast("string")
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))
