"""Date and timestamp expressions. All use UTC regardless of the session time zone."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    rtrim,
    sequence,
    timestamp_add,
    timestamp_seconds,
    transform,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE, HOUR, DAY = 60, 3_600, 86_400

_DATE = r"^\s*\d{4}-\d{1,2}-\d{1,2}"
_DATE_AND_TIME = _DATE + r"[T ]\d{1,2}:\d{1,2}:[\d.]+"


def parse_date(text: Column) -> Column:
    """Parse `yyyy-MM-dd`, ignoring surrounding whitespace and any time component. Return null if invalid."""
    return when(text.cast("string").rlike(_DATE), text.try_cast("date"))


def parse_event_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    text_with_tz = (
        when(text.rlike(_DATE_AND_TIME + r" *[A-Z+-]"), text)
        .when(text.rlike(_DATE_AND_TIME), concat(rtrim(text), lit("Z")))
        .when(text.rlike(_DATE + " *$"), concat(rtrim(text), lit("T00:00:00Z")))
    )
    return text_with_tz.try_cast("timestamp")


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    # date_format uses the session time zone and shifts timestamps that fall in its DST gap.
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", to_epoch(timestamp), epoch).cast("string")


def format_iso(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 with microsecond precision, e.g. `2024-12-16T08:05:09.000000+00:00`."""
    micros = lpad(pmod(unix_micros(timestamp), lit(1_000_000)).cast("string"), 6, "0")
    whole_seconds = replace(format_utc(timestamp), lit(" "), lit("T"))
    return concat(whole_seconds, lit("."), micros, lit("+00:00"))


def to_epoch(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, rounding down."""
    return unix_seconds(timestamp)


def from_epoch(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp."""
    return timestamp_seconds(seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def time_slot(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp."""
    return floor(to_epoch(timestamp) / bucket_seconds)


def slot_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Truncate a timestamp to the start of its `time_slot` bucket."""
    return from_epoch(time_slot(timestamp, bucket_seconds) * bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def midnight_epoch(day: Column | str) -> Column:
    """Return the start of a day in epoch seconds."""
    return unix_date(day).cast("long") * DAY


def utc_midnight(day: Column | str) -> Column:
    """Return the start of a day as a timestamp."""
    return from_epoch(midnight_epoch(day))


def on_days(
    timestamp_col: str, days: Sequence[date] | None, lead_in_seconds: int = 0
) -> Column:
    """Match timestamps on any of `days` or up to `lead_in_seconds` before one. Always true if no days are given.

    Compares the raw timestamp column so that Parquet predicate pushdown can skip files for other days.
    """
    if not days:
        return lit(True)
    ts = col(timestamp_col)
    day_starts = [midnight_epoch(lit(day)) for day in days]
    return reduce(
        or_,
        (
            (ts >= from_epoch(s - lead_in_seconds)) & (ts < from_epoch(s + DAY))
            for s in day_starts
        ),
    )


def date_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of dates from `start` to `end` inclusive, or null if the range is empty."""
    start, end = unix_date(start), unix_date(end)
    return when(start <= end, transform(sequence(start, end), date_from_unix_date))
