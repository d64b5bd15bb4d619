"""Deduplicate runs of lines using a suffix array over line hashes, keeping the first occurrence."""

from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    btrim,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from roadledger.llm.documents import (
    KEY,
    join_results,
    select_with_key,
    with_struct_fields,
)
from roadledger.llm.expressions import WHITE_SPACE, spans_or_empty
from roadledger.llm.suffix_arrays import find_longest_previous_matches
from roadledger.sources.scratch import materialize

_RESULT_TYPE_TEMPLATE = "struct<text: {text}, n_lines: long, n_removed_lines: long>"


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its `position` among those lines and a 128-bit hash as `symbol`."""

    def hash_line(line: Column) -> Column:
        return struct(xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low"))

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)))
    line_hashes = transform(array_remove(trimmed, ""), hash_line)
    return (
        select_with_key(docs)
        .select(*KEY, posexplode(line_hashes).alias("position", "symbol"))
        .distinct()
    )


def _maximal_runs(matches: DataFrame) -> DataFrame:
    """Collect each document's `repeated_runs`: the duplicate runs not contained in the preceding run."""
    begin = col("position")
    runs = matches.groupBy(*KEY, (begin + col("copied")).alias("end")).agg(
        F.min(begin).alias("begin")
    )
    return runs.groupBy(*KEY).agg(
        sort_array(collect_list(struct("begin", "end"))).alias("repeated_runs")
    )


def _delete_runs(
    text: bytes | None, runs: list[dict], min_lines: int, min_bytes: int
) -> tuple[bytes | None, int, int]:
    if text is None:
        return None, 0, 0
    lines = text.split(b"\n")
    non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
    cumulative_bytes = [
        0,
        *accumulate(len(lines[i].strip()) for i in non_blank_indices),
    ]
    keep_mask, delete_end = [True] * len(lines), 0
    for begin, end in ((run["begin"], run["end"]) for run in runs):
        if (
            end - begin >= min_lines
            and cumulative_bytes[end] - cumulative_bytes[begin] >= min_bytes
        ):
            delete_begin = max(non_blank_indices[begin], delete_end)
            delete_end = non_blank_indices[end - 1] + 1
            keep_mask[delete_begin:delete_end] = [False] * (delete_end - delete_begin)
    return (
        b"\n".join(compress(lines, keep_mask)),
        len(non_blank_indices),
        sum(not keep_mask[i] for i in non_blank_indices),
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_bytes: int = 0
) -> DataFrame:
    """Remove from each `text` the runs of lines that also start earlier in the same or a preceding document.

    Lines are split on \\n and trimmed for comparison. Blank lines are ignored when matching and are removed only
    from inside a deleted run. By default every maximal run is removed; set `min_lines` or `min_bytes` to keep
    shorter ones. Runs are detected on the original input.

    Adds `n_lines` and `n_removed_lines`, which exclude blank lines, and `repeated_runs`, the half-open spans of
    all maximal runs in non-blank line positions. A fully duplicated document is left with no words, and a null
    text stays null.
    """

    @arrow_udf(_RESULT_TYPE_TEMPLATE.format(text="binary"))
    def delete_runs_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        pairs = zip(texts, runs, strict=True)
        rows = [
            _delete_runs(text.as_py(), doc_runs.as_py(), min_lines, min_bytes)
            for text, doc_runs in pairs
        ]
        return pa.array(
            rows,
            pa.struct(
                {
                    "text": pa.binary(),
                    "n_lines": pa.int64(),
                    "n_removed_lines": pa.int64(),
                }
            ),
        )

    runs = _maximal_runs(find_longest_previous_matches(materialize(_hash_lines(docs))))
    docs_with_runs = join_results(docs, runs).withColumn(
        "repeated_runs", spans_or_empty("repeated_runs")
    )
    cleaned = delete_runs_udf(col("text").cast("binary"), "repeated_runs").cast(
        _RESULT_TYPE_TEMPLATE.format(text="string")
    )
    return with_struct_fields(
        docs_with_runs, cleaned, "text", "n_lines", "n_removed_lines"
    )
