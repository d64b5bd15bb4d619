"""Model persistence, so that every increment of a growing corpus is scored by the same model.

A model is stored as a Parquet table of named arrays. Nothing is pickled, so loading a model executes no code.
"""

from collections.abc import Callable
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from roadledger.models.store import resolve_model_path
from roadledger.sources import files

Arrays = dict[str, np.ndarray]


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def save_arrays(spark: SparkSession, arrays: Arrays, path: str) -> None:
    """Write a model's arrays to a new directory."""
    table = pa.table(
        {"name": list(arrays), "array": list(map(_serialize_array, arrays.values()))}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> Arrays:
    """Load the arrays written by `save_arrays`."""
    return {
        row["name"]: np.load(BytesIO(row["array"]))
        for row in spark.read.parquet(path).collect()
    }


def train_or_load_arrays(
    spark: SparkSession,
    name: str,
    train: Callable[[], Arrays],
    model_dir: str | None,
    score_only: bool,
) -> Arrays:
    """Train a model and, if `model_dir` is set, save it as the current version of `name`.

    With `score_only`, load the current version instead of training.
    """
    if not model_dir:
        if score_only:
            raise ValueError("Scoring without training needs a folder of models.")
        return train()
    root = files.join(model_dir, name)
    return load_arrays(
        spark,
        resolve_model_path(
            spark, root, lambda path: save_arrays(spark, train(), path), score_only
        ),
    )
