"""Run pipeline stages in sequence, resuming an interrupted run after its last completed stage.

Each stage attempt writes to a new directory under `<work_dir>/<stage>/`, then writes a marker recording that
directory and the input version. Output is never overwritten, and partial output is never read.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from roadledger.llm.tables import COLUMNS, read_corpus_table
from roadledger.schemas import INT, LONG, STRING, schema
from roadledger.sources import files
from roadledger.sources.tables import local_table, table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_PROGRESS_SCHEMA = schema(
    step=INT, stage=STRING, rows_in=LONG, rows_out=LONG, folder=STRING
)

log = logging.getLogger(__name__)


def _fingerprint_tables(spark: SparkSession, data_dir: str) -> str:
    """Hash the paths, sizes and modification times of the corpus table files without opening them."""
    existing_paths = [
        path
        for name in COLUMNS
        if files.exists(spark, path := table_path(data_dir, name))
    ]
    file_listing = spark.read.load(
        existing_paths, "binaryFile", recursiveFileLookup=True
    )
    return str(
        file_listing.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def _marker_path(work_dir: str, stage_name: str) -> str:
    return files.join(work_dir, stage_name, "_FINISHED")


def _read_stage_marker(spark: SparkSession, work_dir: str, stage_name: str) -> dict:
    return json.loads(
        files.read_marker(spark, _marker_path(work_dir, stage_name)) or "{}"
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str,
) -> DataFrame:
    """Run the named stages on the documents in `data_dir` and return the last stage's stored output.

    A stage is skipped if `work_dir` already has its output for the same input. Changing any table file reruns
    all stages. Code changes are not detected, so they require a new work directory or stage name.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    version = _fingerprint_tables(spark, data_dir)
    for name, stage in stages:
        marker = _read_stage_marker(spark, work_dir, name)
        if marker.get("input") != version:
            marker = {
                "input": version,
                "output": uuid.uuid4().hex,
                "rows_in": docs.count(),
            }
            output_dir = files.join(work_dir, name, marker["output"])
            stage(spark, docs, data_dir).write.parquet(output_dir)
            marker["rows_out"] = spark.read.parquet(output_dir).count()
            files.write_marker(spark, _marker_path(work_dir, name), json.dumps(marker))
        log.info(
            "stage=%s rows_in=%d rows_out=%d",
            name,
            marker["rows_in"],
            marker["rows_out"],
        )
        docs = spark.read.parquet(files.join(work_dir, name, marker["output"]))
        version = marker["output"]
    return docs


def finished_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], work_dir: str
) -> DataFrame:
    """Return the `step`, `rows_in`, `rows_out` and output `folder` of each `stage` completed by the latest run."""
    rows = []
    version = _read_stage_marker(spark, work_dir, stages[0][0]).get("input")
    for step, (name, _) in enumerate(stages, 1):
        marker = _read_stage_marker(spark, work_dir, name)
        if not marker or marker["input"] != version:
            break
        version = marker["output"]
        rows.append(
            (
                step,
                name,
                marker["rows_in"],
                marker["rows_out"],
                files.join(work_dir, name, version),
            )
        )
    return local_table(spark, rows, _PROGRESS_SCHEMA)
