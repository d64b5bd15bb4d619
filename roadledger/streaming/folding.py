"""Compact the streaming job's small micro-batch files into a query-optimized fact table."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from roadledger.functions.times import utc_date
from roadledger.plans.safety.violations import deduplicate_facts
from roadledger.schemas import DATE, FACT_SCHEMA, schema
from roadledger.sources import files
from roadledger.sources.partitioned import PartitionedTable
from roadledger.sources.scratch import materialize
from roadledger.streaming.sinks import batch_partition_path

log = logging.getLogger(__name__)


def fold_live_violations(spark: SparkSession, batches: str, output: str) -> DataFrame:
    """Deduplicate and compact the streaming job's new facts into a table partitioned by event date.

    `batches` is the streaming job's Parquet output directory. It is never modified, so the stream can keep
    running. Each run reads only new batches and the dates they affect. The latest batch may be incomplete, so
    the next run reprocesses it. Its ID is recorded in `<output>/_FOLDED_THROUGH`; older batches can be expired.
    """
    fact_table = PartitionedTable.open(
        spark, output, schema(FACT_SCHEMA, event_date=DATE), "event_date"
    )
    progress_path = files.join(output, "_FOLDED_THROUGH")
    # Track progress per directory: a stream with a new checkpoint writes to a new one and restarts batch IDs at 0.
    high_water_marks = json.loads(files.read_marker(spark, progress_path) or "{}")
    start_batch_id = high_water_marks.get(batches, 0)
    pending_ids = [
        batch_id
        for batch_id in map(
            int, files.list_partition_values(spark, batches, "batch_id")
        )
        if batch_id >= start_batch_id
    ]
    if pending_ids:
        new_facts = spark.read.schema(FACT_SCHEMA).parquet(
            *(batch_partition_path(batches, batch_id) for batch_id in pending_ids)
        )
        dated_facts = materialize(
            new_facts.withColumn("event_date", utc_date("event_timestamp"))
        )
        affected_days = fact_table.partitions_of(dated_facts)
        fact_table.replace(
            affected_days,
            deduplicate_facts(
                fact_table.read(affected_days).unionByName(dated_facts),
                "ingestion_time",
            ),
        )
        files.write_marker(
            spark,
            progress_path,
            json.dumps(high_water_marks | {batches: max(pending_ids)}),
        )
        log.info(
            "batches=%d..%d days=%d table=%s",
            min(pending_ids),
            max(pending_ids),
            len(affected_days),
            output,
        )
    return fact_table.read().drop("event_date")
