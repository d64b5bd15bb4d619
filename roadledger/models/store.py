"""Versioned model storage. A version becomes current only once saved, so a failed run leaves the others intact."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from roadledger.sources import files
from roadledger.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)


def resolve_model_path(
    spark: SparkSession,
    model_dir: str | None,
    train: Callable[[str], None],
    score_only: bool,
) -> str:
    """Return the current model version's path. Unless `score_only`, first call `train(path)` to save a new version."""
    model_dir = model_dir or create_scratch_folder(spark, "model")
    marker_path = files.join(model_dir, "_CURRENT")
    if not score_only:
        version = f"trained-{datetime.now(UTC):%Y%m%d-%H%M%S-%f}"
        train(files.join(model_dir, version))
        files.write_marker(spark, marker_path, version)
    version = files.read_marker(spark, marker_path)
    if not version:
        raise ValueError(f"{model_dir} holds no trained model to score with.")
    log.info("model=%s version=%s", model_dir, version)
    return files.join(model_dir, version)
