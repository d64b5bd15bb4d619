"""Quality classifier: an additive model trained on surface features of the text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, struct, xxhash64

from roadledger.llm.additive_models import AdditiveModel, fit_additive_model
from roadledger.llm.documents import bounded_sample, with_struct_fields
from roadledger.llm.text_features import FEATURES, text_features
from roadledger.llm.texts import text_chunk_slices

FEATURE_BATCH_BYTES = 2**20


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.vstack(
        [
            text_features(texts[chunk])
            for chunk in text_chunk_slices(texts, FEATURE_BATCH_BYTES)
        ]
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    num_pairs: int = 8,
    seed: int = 0,
) -> AdditiveModel:
    """Train on a sample of at most `max_rows` labels (`doc_id`, `quality`) joined to their documents' texts.

    Labels other than 0 and 1, or with no matching document, are ignored. If none remain, every score is 0.5.
    Feature indices in the model's terms follow `text_features.FEATURES`.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = _build_feature_matrix(texts)
        return pa.ListArray.from_arrays(
            np.arange(0, matrix.size + 1, len(FEATURES), dtype=np.int32), matrix.ravel()
        )

    valid_labels = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).distinct()
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = bounded_sample(
        valid_labels, max_rows, valid_labels.count(), seed, "doc_id", "quality"
    )
    examples = docs.select("doc_id", col("text").cast("binary")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample_hash = xxhash64(lit(seed), "doc_id", "quality", "text").alias("draw")
    features_df = examples.select(
        sample_hash, "quality", extract_features("text").alias("features")
    )
    sample = features_df.distinct().orderBy("draw").limit(max_rows).toArrow()
    matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        matrix, sample["quality"].to_numpy().astype(np.float64), num_pairs
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score`, the probability of label 1, based only on the full `text`. Null is scored as empty text."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_build_feature_matrix(texts)))

    return with_struct_fields(
        docs, struct(score(col("text").cast("binary")).alias("score")), "score"
    )
