"""Collect Spark execution metrics from the test session's event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the block's `stages`, `rows_read`, `rows_shuffled` and `rows_written`, populated on exit."""
    (event_log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob(
        f"{spark.sparkContext.applicationId}*"
    )
    listener_bus = spark._jsc.sc().listenerBus()
    metrics = Counter()
    listener_bus.waitUntilEmpty()
    start_offset = event_log_path.stat().st_size
    yield metrics
    listener_bus.waitUntilEmpty()
    with event_log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for line in log_file:
            metrics["stages"] += line.startswith(
                b'{"Event":"SparkListenerStageCompleted"'
            )
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and (
                task_metrics := json.loads(line).get("Task Metrics")
            ):
                metrics["rows_read"] += task_metrics["Input Metrics"]["Records Read"]
                metrics["rows_shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["rows_written"] += task_metrics["Output Metrics"][
                    "Records Written"
                ]
