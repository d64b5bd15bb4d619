"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from roadledger.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make a new folder under `spark.checkpoint.dir`. It is removed when the application ends."""
    folder = files.join(
        _get_scratch_root(spark), f"roadledger-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if (tracked_folders := _scoped_scratch_folders.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        tracked_folders.append(folder)
    return folder


@contextmanager
def _track_scratch_folders(made: list[str] | None) -> Iterator[None]:
    token = _scoped_scratch_folders.set(made)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)


def _remove_scratch_folders(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders created by `create_scratch_folder` in this run."""
    for folder in folders:
        fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in this context so they do not accumulate in streaming jobs."""
    tracked_folders: list[str] = []
    try:
        with _track_scratch_folders(tracked_folders):
            yield
    finally:
        _remove_scratch_folders(spark, tracked_folders)


def persistent_scratch_scope() -> AbstractContextManager[None]:
    """Exclude scratch folders created in this context from cleanup by the enclosing `scratch_scope`."""
    return _track_scratch_folders(None)


def _materialize_to(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _materialize_with_metrics_to(
    folder: str, rows: DataFrame, measures: dict[str, Column]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    df = _materialize_to(
        folder,
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        ),
    )
    return df, observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet, and return the stored copy.

    This truncates the lineage like a checkpoint, but later reads can prune columns and the planner sees
    the actual data size instead of an estimate.
    """
    return _materialize_to(create_scratch_folder(rows.sparkSession, "rows"), rows)


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with the global aggregate metrics observed during the write."""
    return _materialize_with_metrics_to(
        create_scratch_folder(rows.sparkSession, "rows"), rows, measures
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    df, metrics = materialize_with_metrics(rows, rows_written=count("*"))
    return df, metrics["rows_written"]


class IterationCheckpointer:
    """Checkpoints an iterative computation, keeping only the latest result on storage."""

    def __init__(self) -> None:
        self._latest: list[str] = []

    def store(self, rows: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
        """Like `materialize_with_metrics`, but also delete the previous checkpoint, invalidating its DataFrame."""
        previous_folders, self._latest = self._latest, [
            create_scratch_folder(rows.sparkSession, "pass")
        ]
        result = _materialize_with_metrics_to(self._latest[0], rows, measures)
        _remove_scratch_folders(rows.sparkSession, previous_folders)
        return result


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this context instead of waiting for garbage collection."""
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
