"""Message volume per sender and topic."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, inline, spark_partition_id

SKETCHES_PER_MERGE = 512


def heavy_senders(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the keys that account for at least `share` of their topic's keyed messages, with estimated counts.

    Each task builds one frequent-items sketch per topic to avoid a per-key shuffle. Sketches are merged in
    two stages so that no single task receives them all. A sketch of m items has an error of at most 3.5 / m
    of the total, and is sized to keep this under 10% of `share`. The threshold is lowered by that margin, so
    no key that reaches `share` is missed and none below 80% of it is reported.
    """
    threshold = 0.9 * share
    sketch_size = math.ceil(50 / share)
    sketch = expr(f"approx_top_k_accumulate(message_key, {sketch_size})")
    top_keys = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {math.ceil(2 / share)})"
    )
    return (
        messages.filter(col("message_key").isNotNull())
        .withColumn("merger", floor(spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy("topic", "merger")
        .agg(sketch.alias("sketch"), count("*").alias("messages"))
        .groupBy("topic")
        .agg(top_keys.alias("leaders"), F.sum("messages").alias("topic_total"))
        .select(
            "topic",
            inline("leaders").alias("message_key", "est_messages"),
            "topic_total",
        )
        .filter(col("est_messages") >= threshold * col("topic_total"))
    )
