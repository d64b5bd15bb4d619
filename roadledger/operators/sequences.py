"""Skew-resistant window operators: lag/lead, runs (gaps and islands) and running aggregates.

Input must come from `slices.slice_hot_keys` or `slices.slice_and_deduplicate`. Each operator runs per slice,
then corrects for slice boundaries using one or two rows per slice. Results match a plain window partitioned
by key regardless of the slicing, and if there are no hot keys only that plain window runs.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from roadledger.operators.joins import broadcast_if_small, lookup_join
from roadledger.operators.slices import Ordering, is_sliced, repartition_like

Aggregate = Callable[[Column | str], Column]
PairPredicate = Callable[[Column, Column], Column]


def with_previous(
    df: DataFrame, ordering: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Add `previous`: a struct of the preceding row's columns, null on a key's first row."""
    sortable_row = struct(*ordering.order, struct(*columns).alias("_row"))
    joined, prev_slice_last = _aggregate_across_slices(
        df, ordering, F.max, sortable_row
    )
    prev_row = coalesce(
        _adjacent_row(lag, columns, ordering.window(df)), prev_slice_last["_row"]
    )
    return joined.select(*df.columns, prev_row.alias("previous"))


def with_next(df: DataFrame, ordering: Ordering, columns: Sequence[str]) -> DataFrame:
    """Add `next`: a struct of the following row's columns, null on a key's last row."""
    sortable_row = struct(*ordering.order, struct(*columns).alias("_row"))
    joined, next_slice_first = _aggregate_across_slices(
        df, ordering, F.min, sortable_row, backwards=True
    )
    next_row = coalesce(
        _adjacent_row(lead, columns, ordering.window(df)), next_slice_first["_row"]
    )
    return joined.select(*df.columns, next_row.alias("next"))


def with_running_sum(
    df: DataFrame, ordering: Ordering, output_col: str, value: Column
) -> DataFrame:
    """Add the running sum of a non-null `value` per key, including the current row."""
    joined, preceding_sum = _aggregate_across_slices(df, ordering, F.sum, value)
    running_sum = coalesce(preceding_sum, lit(0)) + F.sum(value).over(
        _cumulative_window(ordering.window(df))
    )
    return joined.select(*df.columns, running_sum.alias(output_col))


def with_running_max(
    df: DataFrame, ordering: Ordering, output_col: str, value: Column
) -> DataFrame:
    """Add the running maximum of `value` per key, including the current row."""
    joined, preceding_max = _aggregate_across_slices(df, ordering, F.max, value)
    running_max = greatest(
        preceding_max, F.max(value).over(_cumulative_window(ordering.window(df)))
    )
    return joined.select(*df.columns, running_max.alias(output_col))


def with_reverse_running_min(
    df: DataFrame, ordering: Ordering, output_col: str, value: Column
) -> DataFrame:
    """Add the minimum of `value` per key over the current row and all following rows."""
    joined, following_min = _aggregate_across_slices(
        df, ordering, F.min, value, backwards=True
    )
    reverse_window = Window.partitionBy(*ordering.parts(df)).orderBy(
        *map(desc, ordering.order)
    )
    running_min = least(
        following_min, F.min(value).over(_cumulative_window(reverse_window))
    )
    return joined.select(*df.columns, running_min.alias(output_col))


def runs(
    df: DataFrame,
    ordering: Ordering,
    columns: Sequence[str] = (),
    *,
    of: Column | None = None,
    continues: PairPredicate | None = None,
    measures: Mapping[str, tuple[Aggregate, Column]] | None = None,
    step_sums: Mapping[str, PairPredicate] | None = None,
) -> DataFrame:
    """Aggregate each maximal run of consecutive rows into one row (gaps and islands).

    Every row in a run satisfies `of`, and every adjacent pair satisfies `continues`. The callbacks
    receive two adjacent rows as structs of the order columns and `columns`. The result has the keys, the
    run's `first` and `last` structs, its `length` and a column for each entry in `measures` (`F.sum`,
    `F.min` or `F.max` of a per-row value) and in `step_sums` (the sum of a value over adjacent
    pairs, 0 for a single-row run).
    """
    step_sums = step_sums or {}
    measures = {
        "length": (F.sum, lit(1)),
        **(measures or {}),
        **{name: (F.sum, lit(0.0)) for name in step_sums},
    }
    prev = col("_before")
    curr = col("first")
    is_linked = col("_linked")
    same_run = (
        prev["_belongs"]
        & curr["_belongs"]
        & (continues(prev, curr) if continues else True)
    )
    step_cols = {
        name: col(name) + when(is_linked, fn(prev, curr)).otherwise(0.0)
        for name, fn in step_sums.items()
    }
    agg_exprs = [
        F.min("first").alias("first"),
        *(F.max(name).alias(name) for name in ("last", "_at_start", "_at_end")),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()),
    ]

    def merge_segments(
        segments: DataFrame,
        group_cols: list[str],
        window: WindowSpec,
        condition: Column,
    ) -> DataFrame:
        flagged = segments.withColumn("_linked", coalesce(condition, lit(False)))
        # The aggregation sorts again, so keep the structs only on each run's first and last segments.
        has_next = lead(is_linked, default=False).over(window)
        bounds = {
            "first": when(~is_linked, col("first")),
            "last": when(~has_next, col("last")),
        }
        numbered = flagged.withColumns(
            {
                "_run": count_if(~is_linked).over(_cumulative_window(window)),
                **step_cols,
                **bounds,
            }
        )
        return numbered.groupBy(*group_cols, "_run").agg(*agg_exprs)

    # Start with one segment per row. Keep a slice's last row even if it fails `of`, so runs cannot merge across it.
    fields = [*ordering.order, *columns, "_belongs"]
    slice_window = ordering.window(df)
    is_slice_end = lead(lit(True)).over(slice_window).isNull()
    row_segments = (
        df.withColumn("_belongs", lit(True) if of is None else of)
        .withColumns(
            {
                "_before": _adjacent_row(lag, fields, slice_window),
                "_at_end": is_slice_end,
            }
        )
        .filter("_belongs OR _at_end")
        .withColumns(
            {
                "first": struct(*fields),
                "last": struct(*fields),
                "_at_start": prev.isNull(),
            }
        )
        .withColumns({name: value for name, (_, value) in measures.items()})
    )
    segments = merge_segments(row_segments, ordering.parts(df), slice_window, same_run)

    if is_sliced(df):
        # Only segments at a slice boundary can continue into another slice. The rest stay partitioned by slice.
        group_cols = [*ordering.keys, "_spread"]
        cross_slice_window = Window.partitionBy(*group_cols).orderBy("slice", "_piece")
        salt = when(~col("_at_start") & ~col("_at_end"), col("slice"))
        salted = repartition_like(
            segments.withColumns({"_spread": salt, "_piece": col("_run")}),
            df,
            group_cols,
        )
        lagged = salted.withColumn("_before", lag("last").over(cross_slice_window))
        segments = merge_segments(
            lagged, group_cols, cross_slice_window, col("_at_start") & same_run
        )
    return segments.filter("first._belongs").select(
        *ordering.keys, "first", "last", *measures
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _adjacent_row(
    offset_fn: Callable[..., Column], columns: Sequence[str], window: WindowSpec
) -> Column:
    """Return the previous (`F.lag`) or next (`F.lead`) row as a struct, or null at the window boundary."""
    # Build the struct after the window to avoid shuffling a second copy of the columns.
    values = struct(*(offset_fn(name).over(window).alias(name) for name in columns))
    return when(offset_fn(lit(True)).over(window), values)


def _aggregate_across_slices(
    df: DataFrame,
    ordering: Ordering,
    agg_fn: Aggregate,
    value: Column,
    backwards: bool = False,
) -> tuple[DataFrame, Column]:
    """Return the rows and a column aggregating `value` over the key's preceding slices (following, if `backwards`)."""
    if not is_sliced(df):
        typed_null = when(lit(False), value)
        return df, typed_null
    partition_cols = ordering.parts(df)
    key_window = Window.partitionBy(*ordering.keys).orderBy(
        desc("slice") if backwards else asc("slice")
    )
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    slice_aggs = (
        df.filter(isnotnull("slice"))
        .groupBy(*partition_cols)
        .agg(agg_fn(value).alias("_carried"))
    )
    prefix_aggs = slice_aggs.withColumn(
        "_carried", agg_fn("_carried").over(preceding_window)
    )
    return lookup_join(
        df, broadcast_if_small(prefix_aggs), partition_cols, nulls_match=True
    ), col("_carried")
