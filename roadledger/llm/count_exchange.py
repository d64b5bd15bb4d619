"""Compute corpus-wide key counts and return them to each block that contains the keys.

Each block sends its distinct 64-bit keys and local counts to range-partitioned buckets. A bucket sums the
counts and responds in request order, so keys are not shuffled back. Even a hot key costs only one entry
per block, and nothing that grows with the corpus is broadcast.

A block writes to at most `MAX_FAN_OUT` buckets to avoid small messages. If more buckets are needed, relays
pre-aggregate the requests of several blocks over a wide key range and act as blocks for the next level.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from roadledger.llm.arrays import sizes_to_offsets, compress_ints, unpack

COUNT_COLUMNS = ("target", "background")
STAT_COLUMNS = ("common_keys", "rare_target", "rare_background")
REQUEST_SCHEMA = (
    "block long, bucket long, keys binary, target binary, background binary"
)
ANSWER_COLUMNS = ("block", "bucket", *COUNT_COLUMNS)
ENTRIES_PER_BUCKET = 2**20
MAX_FAN_OUT = 2048

_ANSWER_SCHEMA = "block long, bucket long, target binary, background binary" + "".join(
    f", {t} long" for t in STAT_COLUMNS
)


def _compress_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [compress_ints(values[start:end]) for start, end in pairwise(offsets)],
        pa.binary(),
    )


def _decompress_column(table: pa.Table, name: str) -> Iterator[np.ndarray]:
    return map(unpack, table[name].to_pylist())


def read_counts(table: pa.Table) -> np.ndarray:
    """Decompress the two `COUNT_COLUMNS` of a request or response table, concatenated in row order."""
    return np.stack(
        [
            np.concatenate([np.zeros(0, np.int64), *_decompress_column(table, name)])
            for name in COUNT_COLUMNS
        ]
    )


class _Requests:
    """The requests routed to one bucket or relay, and their distinct `keys`."""

    def __init__(self, table: pa.Table) -> None:
        key_arrays = [
            np.cumsum(deltas).view(np.uint64)
            for deltas in _decompress_column(table, "keys")
        ]
        self._rows = table
        self._bounds = sizes_to_offsets([len(keys) for keys in key_arrays])
        self.keys, self._asked = np.unique(
            np.concatenate(key_arrays), return_inverse=True
        )

    def sums(self) -> list[np.ndarray]:
        return [
            np.bincount(self._asked, counts).astype(np.int64)
            for counts in read_counts(self._rows)
        ]

    def answers(self, totals: list[np.ndarray], stats: list[int]) -> pa.Table:
        counts = (
            _compress_segments(total[self._asked], self._bounds) for total in totals
        )
        is_first = np.arange(len(self._rows)) == 0
        columns = [
            self._rows["block"],
            self._rows["bucket"],
            *counts,
            *(is_first * stat for stat in stats),
        ]
        return pa.table(columns, [*ANSWER_COLUMNS, *STAT_COLUMNS])


class Exchange(NamedTuple):
    """The shuffle topology: `buckets` initial key ranges, split `fan_out` ways at each of `relays` relay levels."""

    buckets: int
    fan_out: int
    relays: int

    @classmethod
    def sized(cls, num_entries: int, num_tasks: int) -> "Exchange":
        """Create an exchange with enough buckets to use all tasks and keep each bucket small."""
        min_buckets = max(num_tasks, num_entries // ENTRIES_PER_BUCKET, 2)
        levels = math.ceil(math.log(min_buckets, MAX_FAN_OUT))
        fan_out = math.ceil(min_buckets ** (1 / levels))
        return cls(fan_out, fan_out, levels - 1)

    def ask(
        self, block_id: int, keys: np.ndarray, counts: list[np.ndarray]
    ) -> pa.RecordBatch:
        """Build a block's requests from its unsigned keys, sorted ascending, and their two count arrays."""
        bucket_ids, starts = np.unique(
            (keys >> 32) * np.uint64(self.buckets) >> 32, return_index=True
        )
        offsets = np.append(starts, len(keys))
        deltas = keys - np.roll(keys, 1)
        deltas[starts] = keys[starts]
        compressed = [
            _compress_segments(values, offsets)
            for values in (deltas.view(np.int64), *counts)
        ]
        columns = [
            np.full(len(bucket_ids), block_id),
            bucket_ids.astype(np.int64),
            *compressed,
        ]
        return pa.record_batch(columns, ["block", "bucket", "keys", *COUNT_COLUMNS])

    def answer(self, requests: DataFrame, min_count: int = 0) -> DataFrame:
        """Return a response row with the `ANSWER_COLUMNS` for each request.

        Summed over all rows, the `STAT_COLUMNS` give the number of common keys and the total counts of the
        rare keys. A key is rare if its target count is below `min_count`.
        """
        next_level = self._replace(
            buckets=self.buckets * self.fan_out, relays=self.relays - 1
        )

        def aggregate_bucket(table: pa.Table) -> pa.Table:
            merged = _Requests(table)
            totals = merged.sums()
            is_rare = totals[0] < min_count
            return merged.answers(
                totals, [np.sum(~is_rare), *(total[is_rare].sum() for total in totals)]
            )

        def forward_requests(table: pa.Table) -> pa.Table:
            merged = _Requests(table)
            return pa.table(
                next_level.ask(table["relay"][0].as_py(), merged.keys, merged.sums())
            )

        def route_responses(table: pa.Table, responses: pa.Table) -> pa.Table:
            stats = [responses[name].to_numpy().sum() for name in STAT_COLUMNS]
            return _Requests(table).answers(
                list(read_counts(responses.sort_by("bucket"))), stats
            )

        if not self.relays:
            return requests.groupBy("bucket").applyInArrow(
                aggregate_bucket, _ANSWER_SCHEMA
            )
        relays_per_bucket = lit(self.fan_out**self.relays)
        relay_id = col("bucket") * relays_per_bucket + pmod(
            xxhash64("block"), relays_per_bucket
        )
        by_relay = requests.withColumn("relay", relay_id).groupBy("relay")
        relay_responses = next_level.answer(
            by_relay.applyInArrow(forward_requests, REQUEST_SCHEMA), min_count
        )
        return by_relay.cogroup(relay_responses.groupBy("block")).applyInArrow(
            route_responses, _ANSWER_SCHEMA
        )
