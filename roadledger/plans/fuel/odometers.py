"""Detection of mistyped odometer readings and their repair by interpolation."""

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from roadledger.functions.times import seconds_between, utc_date
from roadledger.operators.joins import broadcast_if_small, lookup_join
from roadledger.operators.sequences import (
    with_reverse_running_min,
    with_running_max,
    with_running_sum,
)
from roadledger.operators.slices import (
    Ordering,
    slice_and_deduplicate,
    materialize_if_sliced,
)
from roadledger.plans.fuel import chains
from roadledger.schemas import BOOLEAN, DOUBLE, LONG, STRING, schema
from roadledger.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_count,
)

MAX_KM_PER_DAY = 2_000.0
READINGS_PER_BLOCK = 2**20
READING_ORDER = Ordering(["vin"], ["fill_time", "odometer_reading"])


def repair_odometers(
    readings: DataFrame,
    max_km_per_day: float = MAX_KM_PER_DAY,
    block_readings: int = READINGS_PER_BLOCK,
) -> DataFrame:
    """Add `is_trusted` and `repaired_km` to each distinct `vin`, `fill_time` and finite `odometer_reading`.

    Trusted readings form a vehicle's longest non-decreasing chain, ordered by time and value, in which no step
    exceeds `max_km_per_day` per UTC day it spans. Ties are broken by lowest last value, then highest first
    value, then earliest readings. Other readings are linearly interpolated by time between the surrounding
    trusted readings; `repaired_km` is null before the chain starts and after it ends.

    Vehicles with more than `block_readings` readings are split into blocks of that size, and no task holds more
    than two blocks. The block size does not affect the result.
    """
    flagged = _flag_trusted_readings(readings, max_km_per_day, block_readings)
    trusted_reading = when(col("is_trusted"), struct(*READING_ORDER.order))
    with_bounds = with_running_max(flagged, READING_ORDER, "before", trusted_reading)
    with_bounds = with_reverse_running_min(
        with_bounds, READING_ORDER, "after", trusted_reading
    )
    elapsed, duration = (
        seconds_between("before.fill_time", end)
        for end in ("fill_time", "after.fill_time")
    )
    low = col("before.odometer_reading")
    high = col("after.odometer_reading")
    interpolated = low + (high - low) * coalesce(
        try_divide(elapsed, duration), lit(0.0)
    )
    return with_bounds.select(
        *READING_ORDER.columns, "is_trusted", interpolated.alias("repaired_km")
    )


def _flag_trusted_readings(
    readings: DataFrame, max_km_per_day: float, block_readings: int
) -> DataFrame:
    """Return the distinct readings with `is_trusted`, plus the block index as `slice` if any vehicle was split."""
    hot_keys, hot_key_count = materialize_with_count(
        readings.groupBy("vin").count().filter(col("count") > block_readings)
    )
    if not hot_key_count:
        return _flag_trusted_unsliced(readings, max_km_per_day)
    hot_keys = broadcast_if_small(hot_keys)
    unsliced = _flag_trusted_unsliced(
        lookup_join(readings, hot_keys, ["vin"], "left_anti"), max_km_per_day
    )
    blocks = _settle_blocks(
        _split_into_blocks(
            lookup_join(readings, hot_keys, ["vin"], "left_semi"), block_readings
        ),
        max_km_per_day,
    )
    return _flag_trusted_in_blocks(blocks).unionByName(
        unsliced, allowMissingColumns=True
    )


def _flag_trusted_unsliced(readings: DataFrame, max_km_per_day: float) -> DataFrame:
    sorted_readings = sort_array(collect_list(struct(*READING_ORDER.order))).alias(
        "readings"
    )
    output_schema = schema(
        readings.select(*READING_ORDER.columns).schema, is_trusted=BOOLEAN
    )
    flag_batches = partial(chains.mark_whole_vehicles, max_km_per_day=max_km_per_day)
    return (
        readings.distinct()
        .groupBy("vin")
        .agg(sorted_readings)
        .mapInArrow(flag_batches, output_schema)
    )


def _split_into_blocks(readings: DataFrame, block_readings: int) -> DataFrame:
    """Assign each distinct reading a per-vehicle index (`place`), a block (`slice`) and a chain of length one."""
    sliced = materialize_if_sliced(
        slice_and_deduplicate(readings, READING_ORDER, unix_date(utc_date("fill_time")))
    )
    return with_running_sum(sliced, READING_ORDER, "number", lit(1)).select(
        "vin",
        unix_micros("fill_time").alias("micros"),
        "odometer_reading",
        expr(f"(number - 1) DIV {block_readings} AS slice"),
        expr("number - 1 AS place"),
        lit(1).cast("long").alias("length"),
        col("odometer_reading").alias("last_km"),
        lit(chains.NO_READING).cast("long").alias("following"),
    )


def _settle_blocks(pending: DataFrame, max_km_per_day: float) -> list[DataFrame]:
    """Return finalized blocks in order. Each pass finalizes the last pending block and extends all earlier ones."""

    def finalize(block: pa.Table) -> pa.Table:
        return chains.settle_block(block, max_km_per_day)

    def extend(block: pa.Table, later_block: pa.Table) -> pa.Table:
        return chains.extend_block(block, later_block, max_km_per_day)

    checkpointer = IterationCheckpointer()
    block_index = col("slice")
    finalized = []
    while True:
        pending, metrics = checkpointer.store(pending, last=F.max(block_index))
        is_last = block_index == metrics["last"]
        finalized.append(
            materialize(
                pending.filter(is_last)
                .groupBy("vin")
                .applyInArrow(finalize, pending.schema)
            )
        )
        if not metrics["last"]:
            return finalized[::-1]
        candidates = finalized[-1].withColumn(
            "slice", explode(sequence(lit(0).cast("long"), block_index - 1))
        )
        cogrouped = (
            pending.filter(~is_last)
            .groupBy("vin", "slice")
            .cogroup(candidates.groupBy("vin", "slice"))
        )
        pending = cogrouped.applyInArrow(extend, pending.schema)


def _flag_trusted_in_blocks(blocks: list[DataFrame]) -> DataFrame:
    """Flag trusted readings by traversing each vehicle's best chain across the finalized blocks."""
    sort_key = struct(-col("length"), "last_km", -col("odometer_reading"), "place")
    entries = (
        reduce(DataFrame.union, blocks)
        .groupBy("vin")
        .agg(F.min(sort_key)["place"].alias("entry"))
    )
    output_schema = schema(
        vin=STRING,
        micros=LONG,
        odometer_reading=DOUBLE,
        slice=LONG,
        is_trusted=BOOLEAN,
        entry=LONG,
    )
    flagged = []
    for block in blocks:
        flagged.append(
            materialize(
                block.join(entries, "vin")
                .groupBy("vin")
                .applyInArrow(chains.follow_block, output_schema)
            )
        )
        entries = flagged[-1].select("vin", "entry").distinct()
    return (
        reduce(DataFrame.union, flagged)
        .withColumn("fill_time", timestamp_micros("micros"))
        .drop("micros", "entry")
    )
