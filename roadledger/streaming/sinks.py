"""Idempotent streaming sinks: replaying a micro-batch after a restart produces the same table."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadledger.sources import files
from roadledger.sources.scratch import cached, scratch_scope
from roadledger.sources.targets import (
    Target,
    append_table,
    count_rows,
    overwrite_partitions,
)
from roadledger.streaming.topics import has_started

CONSOLE_ROWS = 20
POLL_SECONDS = 60
WITHOUT_PAUSE, CATCH_UP = "0 seconds", "catch-up"

log = logging.getLogger(__name__)


def with_checkpoint(writer: DataStreamWriter, checkpoint_dir: str) -> DataStreamWriter:
    """Set the checkpoint location so the stream resumes from its saved offsets and state."""
    return writer.option("checkpointLocation", checkpoint_dir)


def run_stream(
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger: str = WITHOUT_PAUSE,
    meanwhile: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Run a stream until it is stopped, starting a batch every `trigger` interval, such as '30 seconds'.

    With the `CATCH_UP` trigger, the query ends after processing the data available at startup. The
    `meanwhile` callback is invoked every `POLL_SECONDS` while the query runs.
    """
    trigger_options = (
        {"availableNow": True} if trigger == CATCH_UP else {"processingTime": trigger}
    )
    query = with_checkpoint(writer, checkpoint_dir).trigger(**trigger_options).start()
    try:
        while not query.awaitTermination(POLL_SECONDS):
            meanwhile()
    finally:
        query.stop()
    return query


def validate_checkpoint_output(
    spark: SparkSession, checkpoint_dir: str, *targets: Target
) -> None:
    """Raise if a new checkpoint is used with existing output, which its batch IDs would overwrite."""
    for target in targets:
        if (
            target.is_folder
            and files.list_child_names(spark, target.path)
            and not has_started(spark, checkpoint_dir)
        ):
            raise ValueError(
                f"{target.path} is not empty, and was not written with checkpoint {checkpoint_dir}."
            )


def console_sink(
    stream_df: DataFrame, num_rows: int = CONSOLE_ROWS
) -> DataStreamWriter:
    """Print the first rows of each micro-batch, untruncated."""
    return stream_df.writeStream.format("console").options(
        numRows=num_rows, truncate=False
    )


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Call `process_batch` on each micro-batch, caching it so multiple actions read the source only once."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession), cached(batch_df):
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_cached_batch)


def write_batch(
    df: DataFrame,
    target: Target,
    batch_id: int,
    partition_by: Sequence[str] = (),
    row_count: int | None = None,
) -> int:
    """Append a micro-batch to a table, skipping empty batches, and return the row count.

    For directory targets, each batch writes its own `batch_id=` partition, which a replay overwrites. Connector
    targets use a plain append, so stopping between the write and the checkpoint commit duplicates the batch.
    Pass `row_count`, if known, to avoid an extra pass over the data.
    """
    num_rows = count_rows(df).first().row_count if row_count is None else row_count
    if not num_rows:
        return 0
    if not target.is_folder:
        append_table(df, target)
    elif partition_by:
        overwrite_partitions(
            df.withColumn("batch_id", lit(batch_id)),
            target,
            [*partition_by, "batch_id"],
        )
    else:
        replace_batch(df, target, batch_id)
    log.info("batch_id=%d rows=%d target=%s", batch_id, num_rows, target)
    return num_rows


def batch_partition_path(table_path: str, batch_id: int) -> str:
    """Return the path of a micro-batch's `batch_id=` partition."""
    return files.join(table_path, f"batch_id={batch_id}")


def replace_batch(df: DataFrame, target: Target, batch_id: int) -> None:
    """Overwrite one `batch_id=` partition of a directory target, even if `df` is empty."""
    target.writer(df).mode("overwrite").save(
        batch_partition_path(target.path, batch_id)
    )


def batch_sink(stream_df: DataFrame, target: Target) -> DataStreamWriter:
    """Append each micro-batch's new and updated rows to a table using `write_batch`."""
    return for_each_batch(
        stream_df, lambda batch_df, batch_id: write_batch(batch_df, target, batch_id)
    ).outputMode("update")
