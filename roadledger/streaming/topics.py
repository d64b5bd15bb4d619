"""Read and write topics backed by a Kafka broker or a directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, shiftleft
from pyspark.sql.streaming import StreamingQuery

from roadledger.plans.events.codecs import encode_events
from roadledger.schemas import TOPIC_RECORD_SCHEMA
from roadledger.sources import files
from roadledger.sources.targets import Target, append_table

EARLIEST, LATEST = "earliest", "latest"

# A Kafka record's ID packs the partition into the high bits and the offset into this many low bits.
_OFFSET_BITS = 48


@dataclass(frozen=True)
class Source:
    """Configuration for a message source.

    - `kafka`: a broker, set by the `kafka.bootstrap.servers` option.
    - `parquet`: a directory of `schemas.TOPIC_RECORD_SCHEMA` files, as written by `publish_events`.
    - `text`: a directory of files with one payload per line, all from a single topic.

    Options are passed through to the reader; `maxOffsetsPerTrigger` or `maxFilesPerTrigger` limits batch size.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format not in ("kafka", "parquet", "text"):
            raise ValueError(
                f"Messages come from kafka, parquet or text, not from {self.format}."
            )
        if self.format != "kafka" and not self.path:
            raise ValueError(f"A {self.format} source needs a path.")


def starting_position_options(source: Source, start: str) -> dict[str, str]:
    """Return the reader options that start a new query at the `earliest` or `latest` offset.

    File sources have no such option; see `skip_backlog`.
    """
    if start not in (EARLIEST, LATEST):
        raise ValueError(
            f"A stream starts at '{EARLIEST}' or '{LATEST}', not at '{start}'."
        )
    return {"startingOffsets": start} if source.format == "kafka" else {}


def reader_options(
    source: Source, topics: tuple[str, ...], start: str
) -> dict[str, str]:
    """Merge the subscription, starting position and source options for the stream reader."""
    subscription = {"subscribe": ",".join(topics)} if source.format == "kafka" else {}
    return {
        **subscription,
        **starting_position_options(source, start),
        **source.options,
    }


def as_messages(records_df: DataFrame) -> DataFrame:
    """Convert broker records to the message archive schema."""
    message_id = col("offset")
    if "partition" in records_df.columns:
        message_id += shiftleft(col("partition").cast("long"), _OFFSET_BITS)
    return records_df.select(
        message_id.alias("message_id"),
        "topic",
        col("key").cast("string").alias("message_key"),
        col("value").alias("payload"),
        col("timestamp").alias("received_at"),
    )


def read_event_stream(
    spark: SparkSession, source: Source, *topics: str, start: str = EARLIEST
) -> DataFrame:
    """Read messages from the given topics as a streaming DataFrame."""
    reader = spark.readStream.format(source.format).options(
        **reader_options(source, topics, start)
    )
    if source.format == "kafka":
        return as_messages(reader.load())
    if source.format == "parquet":
        return as_messages(
            reader.schema(TOPIC_RECORD_SCHEMA)
            .load(source.path)
            .filter(col("topic").isin(*topics))
        )
    if len(topics) != 1:
        raise ValueError(
            "Lines of text do not say which topic they belong to, so only one can be read."
        )
    lines_df = reader.load(source.path).select(
        lit(None).cast("binary"),
        col("value").cast("binary"),
        lit(topics[0]),
        lit(None).cast("long"),
        "_metadata.file_modification_time",
    )
    return as_messages(lines_df.toDF(*TOPIC_RECORD_SCHEMA.names))


def has_started(spark: SparkSession, checkpoint_dir: str) -> bool:
    """Return whether a stream has ever run with this checkpoint."""
    return files.exists(spark, files.join(checkpoint_dir, "metadata"))


def skip_backlog(messages_df: DataFrame, checkpoint_dir: str) -> None:
    """On the first run, mark existing source files as processed so that only new files are read."""
    if not has_started(messages_df.sparkSession, checkpoint_dir):
        writer = messages_df.writeStream.foreachBatch(lambda batch_df, batch_id: None)
        writer.option("checkpointLocation", checkpoint_dir).trigger(
            availableNow=True
        ).start().awaitTermination()


def publish_events(
    pings_df: DataFrame, target: Target, topic: str, checkpoint_dir: str | None = None
) -> StreamingQuery | None:
    """Publish pings to a topic as telemetry records keyed by vehicle.

    Streaming input requires a checkpoint and returns the running query. For directory targets, the ping ID
    is used as the record offset.
    """
    records_df = encode_events(pings_df).withColumn("topic", lit(topic))
    if target.is_folder:
        records_df = records_df.withColumns(
            {"offset": col("ping_id"), "timestamp": current_timestamp()}
        )
    records_df = records_df.drop("ping_id")
    if not pings_df.isStreaming:
        append_table(records_df, target)
        return None
    writer = records_df.writeStream.format(target.format).options(**target.options)
    return writer.start(target.path, checkpointLocation=checkpoint_dir)
