"""Quality rules with adaptive thresholds per language and source. Everything runs in the JVM."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from roadledger.llm.documents import KEY, join_results, select_with_key
from roadledger.llm.expressions import WORD_PATTERN, bind, split_words
from roadledger.llm.quantile_sketches import (
    bucket_value,
    merge_sketches,
    estimate_quantiles,
    build_sketch,
)
from roadledger.operators.joins import broadcast_if_small, lookup_join
from roadledger.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3
WIDE_TAIL = 0.05
GROUP_COLUMNS = ["lang", "source"]
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class Rule(NamedTuple):
    """A ratio of two counts. `least_spread` is the minimum interquartile range used for the outer fences."""

    part: str
    whole: str
    least_spread: float
    has_lower_limit: bool = False


RULES = {
    "word_length": Rule("word_chars", "n_words", 0.3, has_lower_limit=True),
    "symbols": Rule("n_symbols", "word_chars", 0.005),
    "capitals": Rule("n_capitals", "word_chars", 0.03),
    "non_letters": Rule("n_non_letters", "word_chars", 0.03),
    "duplicate_lines": Rule("n_dup_lines", "n_lines", 0.08),
    "repeated_words": Rule("n_repeat_words", "n_words", 0.06),
}


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must also order them by that key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, index - 1)), key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind(sort_array(items), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting integers that pack each n-gram's hash and start finds a few candidates, which are then compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + step] for step in range(WINDOW_WORDS)]

    def decode_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    packed_keys = transform(
        starts, lambda start: shiftleft(xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = _find_duplicates(packed_keys, lambda key: shiftright(key, 32))
    repeats = _find_duplicates(
        transform(candidates, decode_ngram), lambda ngram: ngram["words"]
    )
    covered = transform(
        repeats["start"],
        lambda start: array(*(start + step for step in range(WINDOW_WORDS))),
    )
    return when(
        size(words) > WINDOW_WORDS, size(array_distinct(flatten(covered)))
    ).otherwise(0)


def _compute_text_stats(docs: DataFrame) -> DataFrame:
    """Replace the `text` column with the counts used by the rules."""

    def pack_counts(**values: Column) -> Column:
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    def compute_word_stats(words: Column) -> Column:
        word_chars = length(array_join(words, ""))
        return pack_counts(
            n_words=size(words),
            word_chars=word_chars,
            n_repeat_words=_count_repeated_words(words),
        )

    def compute_line_stats(lines: Column) -> Column:
        return pack_counts(
            n_lines=size(lines), n_dup_lines=size(lines) - size(array_distinct(lines))
        )

    stats = {
        "words": bind(split_words("text"), compute_word_stats),
        "lines": bind(
            F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
            compute_line_stats,
        ),
        "characters": pack_counts(
            n_symbols=regexp_count("text", lit("[#*$%&|<>]")),
            n_capitals=regexp_count("text", lit(r"\p{Lu}")),
            n_non_letters=regexp_count("text", lit(r"[^\p{L}\p{M}\s]")),
        ),
    }
    return docs.withColumns(stats).select(
        *docs.drop("text").columns, *(f"{name}.*" for name in stats)
    )


def _ratio(rule: Rule) -> Column:
    return try_divide(rule.part, rule.whole)


def _compute_thresholds(
    text_stats: DataFrame, fence_multiplier: float, min_group_size: int
) -> DataFrame:
    """Compute `limits` per language and source: a map of each rule to its quartiles and `inner` and `outer` margins."""
    ratios = create_map(
        *(
            column
            for name, rule in RULES.items()
            for column in (lit(name), _ratio(rule))
        )
    )
    values = text_stats.select(*GROUP_COLUMNS, explode(ratios).alias("rule", "ratio"))
    sketches = materialize(build_sketch(values, ["rule", *GROUP_COLUMNS], "ratio"))
    min_iqr = coalesce(
        *(when(col("rule") == name, rule.least_spread) for name, rule in RULES.items())
    )
    q1, q3 = col("low"), col("high")
    outer_margin = fence_multiplier * greatest(q3 - q1, min_iqr)

    def compute_margins(level: str, *keys: str) -> DataFrame:
        merged = merge_sketches(sketches, keys)
        quartiles = estimate_quantiles(
            merged, keys, {"low": 0.25, "high": 0.75}
        ).withColumnRenamed("count", "documents")
        # Exclude values beyond the outer fences: low-quality text is common enough to dominate the tail quantiles.
        inliers = lookup_join(merged, quartiles, keys, nulls_match=True)
        inliers = inliers.filter(
            bucket_value().between(q1 - outer_margin, q3 + outer_margin)
        )
        quantiles = estimate_quantiles(
            inliers,
            quartiles.columns,
            {"wide_low": WIDE_TAIL, "wide_high": 1 - WIDE_TAIL},
        )
        inner_margin = fence_multiplier * greatest(
            q3 - q1, col("wide_high") - col("wide_low")
        )
        level_limits = struct(
            "documents",
            q1,
            q3,
            inner_margin.alias("inner"),
            outer_margin.alias("outer"),
        )
        return quantiles.select(*keys, level_limits.alias(level))

    levels = compute_margins("own", "rule", *GROUP_COLUMNS)
    for level, keys in (("language", ["rule", "lang"]), ("corpus", ["rule"])):
        levels = lookup_join(
            levels, compute_margins(level, *keys), keys, nulls_match=True
        )
    candidates = (
        when(col(level)["documents"] >= min_group_size, col(level))
        for level in ("own", "language")
    )
    limits = coalesce(*candidates, "corpus")
    return levels.groupBy(*GROUP_COLUMNS).agg(
        map_from_entries(collect_list(struct("rule", limits))).alias("limits")
    )


def apply_quality_rules(
    docs: DataFrame, fence_multiplier: float = 6.0, min_group_size: int = 30
) -> DataFrame:
    """Add `COUNT_COLUMNS`, `base_failed`, `failed_rules` and `kept` to documents with `lang` and `source` columns.

    A document fails the base check if it has fewer than 50 words or more than half of them are in repeated
    3-grams, so empty and null texts fail. It fails one of the `RULES` if its ratio is more than `fence_multiplier`
    spreads outside the quartiles for its language and source; bounds are inclusive. The spread is the 5th to 95th
    percentile range of the group's values within the outer fences. These lie `fence_multiplier` interquartile
    ranges (each at least `least_spread`) outside the quartiles. A ratio over n items gets an extra tolerance of
    1 / sqrt(n) for sampling noise, but values beyond the outer fences always fail.
    Quartiles are estimated from sketches of all documents that contain words. A group with fewer than
    `min_group_size` such documents falls back to the merged sketches of its language, then of the whole corpus.
    A null language or source is treated as a regular group.
    """
    text_stats = materialize(
        _compute_text_stats(select_with_key(docs, *GROUP_COLUMNS))
    ).distinct()
    limits = broadcast_if_small(
        _compute_thresholds(text_stats, fence_multiplier, min_group_size)
    )

    def check_rule(name: str, rule: Rule) -> Column:
        limit = col("limits")[name]
        margin = least(
            limit["inner"] + try_divide(lit(1), sqrt(rule.whole)), limit["outer"]
        )
        lower_bound = limit["low"] - margin if rule.has_lower_limit else lit(0.0)
        return when(
            ~_ratio(rule).between(lower_bound, limit["high"] + margin), lit(name)
        )

    failed_rules = array_compact(
        array(*(check_rule(name, rule) for name, rule in RULES.items()))
    )
    num_words = col("n_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )
    results = lookup_join(text_stats, limits, GROUP_COLUMNS, nulls_match=True).select(
        *KEY,
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        failed_rules.alias("failed_rules"),
        (~base_failed & (size(failed_rules) == 0)).alias("kept"),
    )
    return join_results(docs, results, *GROUP_COLUMNS)
