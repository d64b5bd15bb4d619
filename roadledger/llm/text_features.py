"""Language-independent structural text features for the quality classifier."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadledger.llm.arrays import repeat_indices, mix64, segment_sums
from roadledger.llm.expressions import WHITE_SPACE
from roadledger.llm.texts import SPACED_WORDS, Texts, Tokens, tokenize

CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": WHITE_SPACE.encode(),
    "stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@^_~",
    "separators": b"|/\\",
    "brackets": b"()[]{}",
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *CHARACTER_CLASSES,
    "words",
    "word_bytes",
    "short_words",
    "long_words",
    "commonest_word",
    "stuttered_words",
    "repeated_words",
    "repeated_pairs",
    "repeated_triples",
    "words_per_line",
    "repeated_lines",
)

_LINE_BYTE_MASK = bytes(byte not in b"\r\n" for byte in range(256))
_CLASS_BY_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(CHARACTER_CLASSES.values(), 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)


def _ngram_repetition_stats(tokens: Tokens, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of n-grams that repeat an earlier one and the count of the most frequent n-gram."""
    text_ids = repeat_indices(tokens.sizes)
    starts = np.flatnonzero(np.arange(len(text_ids)) + n <= tokens.bounds[text_ids + 1])
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(n):
        hashes = mix64(hashes + tokens.codes[starts + offset].astype(np.uint64) + 1)
    packed_keys, counts = np.unique(
        text_ids[starts] << 42 | (hashes >> 22).astype(np.int64), return_counts=True
    )
    max_counts = np.zeros(len(tokens.sizes), np.int64)
    np.maximum.at(max_counts, packed_keys >> 42, counts)
    return np.bincount(packed_keys >> 42, counts - 1, len(max_counts)), max_counts


def text_features(column: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text: byte, word and line ratios, and sizes. Null texts produce zeros."""
    texts = Texts.of(column)
    words = tokenize(texts, SPACED_WORDS)
    lines = tokenize(texts, _LINE_BYTE_MASK)
    n_bytes, n_words, n_lines = (
        np.maximum(unit.sizes, 1) for unit in (texts, words, lines)
    )

    class_ids = np.frombuffer(texts.data.tobytes().translate(_CLASS_BY_BYTE), np.uint8)
    width = len(CHARACTER_CLASSES) + 1
    counts = np.bincount(
        repeat_indices(texts.sizes) * width + class_ids, minlength=len(column) * width
    ).reshape(-1, width)
    word_lengths = pc.binary_length(words.terms).to_numpy()[words.codes]
    repeats_previous = np.diff(words.codes, prepend=-1, append=-1) == 0
    repeats_previous[words.bounds] = False
    repeat_counts, top_word_counts = _ngram_repetition_stats(words, 1)
    features = {
        **dict(zip(CHARACTER_CLASSES, counts.T[1:] / n_bytes, strict=True)),
        "words": words.sizes,
        "word_bytes": segment_sums(word_lengths, words.bounds) / n_words,
        "short_words": segment_sums(word_lengths <= 3, words.bounds) / n_words,
        "long_words": segment_sums(word_lengths >= 20, words.bounds) / n_words,
        "commonest_word": top_word_counts / n_words,
        "stuttered_words": segment_sums(repeats_previous[:-1], words.bounds) / n_words,
        "repeated_words": repeat_counts / n_words,
        "repeated_pairs": _ngram_repetition_stats(words, 2)[0] / n_words,
        "repeated_triples": _ngram_repetition_stats(words, 3)[0] / n_words,
        "words_per_line": words.sizes / n_lines,
        "repeated_lines": _ngram_repetition_stats(lines, 1)[0] / n_lines,
    }
    return np.column_stack([features[name] for name in FEATURES])
