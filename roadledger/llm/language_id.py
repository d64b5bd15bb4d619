"""Two-stage language identification: predict the language family, then apply one-vs-one SVMs within it."""

import json
from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from roadledger.llm.arrays import (
    sizes_to_offsets,
    repeat_indices,
    chunk_slices,
    concat_ranges,
    segment_sums,
)
from roadledger.llm.documents import with_struct_fields
from roadledger.llm.expressions import bind, split_words
from roadledger.llm.svm import SparseRows, fit_svm
from roadledger.llm.texts import Texts, text_chunk_slices

# ISO 639-1 codes of closely related languages. Any other label forms its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
}
UNDETERMINED = "und"
MAX_LANGUAGES = 256
FEATURE_BITS = 16
NGRAM_BYTES = (2, 3, 4)
PASSAGE_WORDS = (1, 1, 2, 3, 5, 10, 40)
CHUNK_BYTES = 128
TRAINING_BATCH_BYTES = 2**15
SCORING_BATCH_BYTES = 2**18
# With this slope, a text exactly on the SVM margin gets a confidence of 0.98.
CONFIDENCE_SLOPE = 4.0
# UTF-8 lead bytes of symbols, punctuation and emoji, which are not specific to any script.
COMMON_LEAD_BYTES = [0xC2, 0xE2, 0xF0]

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


def _normalize_texts(texts: Texts) -> Texts:
    """Lowercase ASCII letters and replace all other ASCII characters with spaces."""
    return Texts(
        np.frombuffer(texts.data.tobytes().translate(_LETTERS_ONLY), np.uint8),
        texts.bounds,
    )


def _ngram_vectors(texts: Texts) -> SparseRows:
    """Return L2-normalized vectors of square-root-scaled counts of hashed byte n-grams."""
    # Pad each text with spaces to mark its boundaries and keep n-grams from crossing into the next text.
    padded = np.insert(texts.data, np.repeat(texts.bounds, 3), ord(" "))
    four_grams = np.ndarray(len(padded) - 3, "<u4", padded, strides=1).copy()
    row_bits = (repeat_indices(texts.sizes + 3) << FEATURE_BITS).astype(
        np.uint32 if len(texts.bounds) < 2**15 else np.uint64
    )
    flat_indices = []
    for size in NGRAM_BYTES:
        ngrams = four_grams << (32 - 8 * size)
        hashed = (ngrams + np.uint32(size)) * np.uint32(0x9E3779B1)
        hashed = (hashed ^ (hashed >> 15)) * np.uint32(0x9E3779B1) >> (
            32 - FEATURE_BITS
        )
        flat_indices.append(
            (row_bits | hashed)[ngrams != np.uint32(0x20202020) << (32 - 8 * size)]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    bounds = np.searchsorted(
        flat_indices,
        (np.arange(len(texts.bounds)) << FEATURE_BITS).astype(flat_indices.dtype),
    )
    values = np.sqrt(
        counts / np.repeat(segment_sums(counts, bounds), np.diff(bounds)),
        dtype=np.float32,
    )
    return SparseRows(flat_indices.astype(np.uint16), values, bounds)


def _confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(CONFIDENCE_SLOPE * margins / 2)) / 2


class FamilyClassifier(NamedTuple):
    """A one-vs-rest SVM for the family (`machine`) and a one-vs-one SVM for each pair of its languages (`duels`)."""

    languages: list[str]
    machine: np.ndarray
    duels: dict[tuple[int, int], np.ndarray]

    def decide(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the language with the most votes and its lowest pairwise confidence, which breaks ties."""
        shape = len(vectors.bounds) - 1, len(self.languages)
        votes = np.zeros(shape)
        min_confidence = np.ones(shape)
        for pair, svm in self.duels.items():
            margins = vectors.margins(svm)[:, None] * [1, -1]
            votes[:, pair] += margins > 0
            min_confidence[:, pair] = np.minimum(
                min_confidence[:, pair], _confidence(margins)
            )
        winner = np.argmax(2 * votes + min_confidence, axis=1)
        return winner, min_confidence[np.arange(len(winner)), winner]


class LanguageModel(NamedTuple):
    """Trained family classifiers for at most `MAX_LANGUAGES` languages. Each SVM takes 256 kB.

    `known_bytes` marks the byte values seen in training. A character's lead byte roughly identifies its script.
    """

    families: list[FamilyClassifier]
    known_bytes: np.ndarray

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> "LanguageModel":
        """Deserialize a model from the output of `to_arrays`."""

        def load_family(family_index: int, members: list[str]) -> FamilyClassifier:
            pairwise_svms = {
                (a, b): arrays[f"duel_{family_index}_{a}_{b}"]
                for a, b in combinations(range(len(members)), 2)
            }
            return FamilyClassifier(
                members, arrays[f"family_{family_index}"], pairwise_svms
            )

        families = [
            load_family(*entry)
            for entry in enumerate(json.loads(arrays["languages"].item()))
        ]
        return cls(families, arrays.get("known_bytes", np.ones(256, bool)))

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Serialize the model to the named arrays that `model_files` stores."""
        arrays = {
            "languages": np.array(
                json.dumps([family.languages for family in self.families])
            )
        }
        for family_index, family in enumerate(self.families):
            arrays[f"family_{family_index}"] = family.machine
            arrays |= {
                f"duel_{family_index}_{a}_{b}": svm
                for (a, b), svm in family.duels.items()
            }
        return arrays | {"known_bytes": self.known_bytes}

    @property
    def languages(self) -> list[str]:
        return [language for family in self.families for language in family.languages]

    def decide(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted index into `languages` and the product of both stages' confidences."""
        margins = np.stack(
            [vectors.margins(family.machine) for family in self.families]
        )
        runner_up, best = np.sort(
            np.vstack([margins, np.full(margins.shape[1], -np.inf)]), axis=0
        )[-2:]
        predicted_families = np.argmax(margins, axis=0)
        confidence = _confidence((best - runner_up) / 2)
        language_indices = sizes_to_offsets(
            [len(family.languages) for family in self.families]
        )[predicted_families]
        for family_index in np.unique(predicted_families):
            rows = np.flatnonzero(predicted_families == family_index)
            member_indices, member_confidence = self.families[family_index].decide(
                vectors.only(rows)
            )
            language_indices[rows] += member_indices
            confidence[rows] *= member_confidence
        return language_indices, confidence

    def predict(self, column: pa.Array) -> pa.StructArray:
        """Predict each text's `lang_pred` and `score` by classifying its chunks and weighting votes by letter count."""
        normalized = _normalize_texts(Texts.of(column))
        chunk_counts = np.maximum(normalized.sizes // CHUNK_BYTES, 1)
        text_indices = repeat_indices(chunk_counts)
        begins = (
            normalized.bounds[text_indices]
            + concat_ranges(0 * chunk_counts, chunk_counts)
            * normalized.sizes[text_indices]
            // chunk_counts[text_indices]
        )
        chunks = Texts(normalized.data, np.append(begins, len(normalized.data)))
        is_letter_start = (normalized.data != ord(" ")) & (normalized.data >> 6 != 0b10)
        weights = segment_sums(
            is_letter_start & self.known_bytes[normalized.data], chunks.bounds
        )
        votes = np.zeros((len(column), len(self.languages) + 1))
        for batch in (
            chunk_slices(chunks.sizes + 1, SCORING_BATCH_BYTES) if self.families else ()
        ):
            language_indices, confidence = self.decide(
                _ngram_vectors(chunks.part(batch))
            )
            np.add.at(
                votes,
                (text_indices[batch], language_indices),
                confidence * weights[batch],
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(votes.argmax(axis=1))
        scores = np.minimum(
            votes.max(axis=1)
            / np.maximum(segment_sums(is_letter_start, normalized.bounds), 1),
            1,
        )
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _sample_training_passages(
    labelled: DataFrame, max_rows: int, seed: int
) -> pa.Table:
    """Sample texts with an equal quota per language and extract passages of several lengths to cover short inputs."""
    usable = labelled.select("lang", "text").filter(
        col("lang").isNotNull() & _has_letter()
    )
    counts = usable.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    quota = max(max_rows // max(len(counts), 1), 1)
    modulus_by_lang = create_map(
        *(lit(item) for lang, n in counts for item in (lang, max(1, n // (2 * quota))))
    )
    sample_hash = xxhash64(lit(seed), "text")
    downsampled = usable.filter(
        pmod(sample_hash, modulus_by_lang.cast("map<string, long>")[col("lang")]) == 0
    )

    def extract_passages(words: Column) -> Column:
        def slice_passage(index: int, size: int) -> Column:
            start = pmod(
                xxhash64(lit(index), sample_hash),
                greatest(F.size(words) - size + 1, lit(1)),
            )
            return array_join(F.slice(words, start.cast("int") + 1, size), " ")

        return array(
            *(slice_passage(index, size) for index, size in enumerate(PASSAGE_WORDS))
        )

    candidates = downsampled.select(
        "lang",
        sample_hash.alias("draw"),
        bind(split_words("text"), extract_passages).alias("passages"),
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = candidates.withColumn("place", row_number).filter(col("place") <= quota)
    passages = sample.select(
        "lang", explode(col("passages").cast("array<binary>")).alias("text")
    )
    return passages.toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])


def train_language_model(
    labelled: DataFrame,
    max_rows: int = 4000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    seed: int = 0,
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `max_rows` sampled rows that have a label and contain a letter."""
    passages = _sample_training_passages(labelled, max_rows, seed)
    labels = np.array(passages["lang"].to_pylist(), object)
    normalized = _normalize_texts(Texts.of(passages["text"]))
    vectors = [
        _ngram_vectors(normalized.part(batch))
        for batch in chunk_slices(normalized.sizes + 1, TRAINING_BATCH_BYTES)
    ]
    languages = sorted(set(labels))
    family_groups = [
        [language for language in languages if language in members]
        for members in families.values()
    ]
    singletons = [
        [language]
        for language in languages
        if not any(language in members for members in family_groups)
    ]

    def fit_pair(positive: str, negative: str) -> np.ndarray:
        return fit_svm(
            vectors,
            np.select([labels == positive, labels == negative], [1.0, -1.0]),
            2**FEATURE_BITS,
        )

    def fit_family(members: list[str]) -> FamilyClassifier:
        pairwise_svms = {
            (a, b): fit_pair(members[a], members[b])
            for a, b in combinations(range(len(members)), 2)
        }
        return FamilyClassifier(
            members,
            fit_svm(
                vectors, np.where(np.isin(labels, members), 1.0, -1.0), 2**FEATURE_BITS
            ),
            pairwise_svms,
        )

    known_bytes = np.zeros(256, bool)
    known_bytes[normalized.data] = known_bytes[COMMON_LEAD_BYTES] = True
    return LanguageModel(
        [fit_family(members) for members in family_groups + singletons if members],
        known_bytes,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` between 0 and 1, using the full `text` and no other column.

    A mixed-language text is assigned the language with the most letters, scored as their fraction of all letters
    times their confidence. Letters from a script unseen in training count toward no language, so a text with only
    those gets the model's first language and a score of 0. The result is `und` with a score of 0 if the text is
    null or has no letters, or if the model was trained without any labels.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                model.predict(texts[batch])
                for batch in text_chunk_slices(texts, SCORING_BATCH_BYTES)
            ]
        )

    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    predicted = when(_has_letter(), predict(col("text").cast("binary"))).otherwise(
        undetermined
    )
    return with_struct_fields(docs, predicted, "lang_pred", "score")
