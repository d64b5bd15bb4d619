"""Column expressions for words and spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    collect_list,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<begin: int, end: int>>"


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), func)[0]


def collect_merged_spans(begin_col: str = "begin", end_col: str = "end") -> Column:
    """Aggregate a group's half-open spans into a sorted array, merging overlapping and adjacent spans.

    With begins and ends sorted separately, there is a gap wherever a begin exceeds the previous end.
    """

    def merge_spans(bounds: Column) -> Column:
        begins, ends = bounds["begins"], bounds["ends"]
        merged_begins = F.filter(
            begins, lambda begin, i: (i == 0) | (begin > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(begins, i + 1) > end, lit(True))
        )
        return arrays_zip(merged_begins, merged_ends).cast(SPANS_TYPE)

    begins, ends = (sort_array(collect_list(name)) for name in (begin_col, end_col))
    return bind(struct(begins.alias("begins"), ends.alias("ends")), merge_spans)


def spans_or_empty(spans: str) -> Column:
    """Return the spans column, replacing null with an empty array."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def total_span_length(spans: Column | str) -> Column:
    """Return the sum of the span lengths."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["begin"],
    )
