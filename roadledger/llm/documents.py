"""Document key helpers that let operators work on narrow rows and join their results back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode_outer,
    isnull,
    length,
    lit,
    pmod,
    to_json,
    xxhash64,
)

from roadledger.operators.ranking import deduplicate_by_key

KEY = ["id", "digest"]
KEY_SCHEMA = "id long, digest long"
MISSING_ID = 2**63 - 1
NUM_FOLDS = 5


def document_key(*columns: str) -> list[Column]:
    """Build the `KEY` columns from `doc_id`, `text` and the given columns."""
    hash_inputs = [
        expr for name in ("text", *columns) for expr in (col(name), isnull(name))
    ]
    return [
        coalesce(col("doc_id").cast("long"), lit(MISSING_ID)).alias("id"),
        xxhash64(*hash_inputs).alias("digest"),
    ]


def select_with_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Select the document key, `text` (never null) and the given columns, which are also hashed into the key."""
    return docs.select(
        *document_key(*columns), coalesce("text", lit("")).alias("text"), *columns
    )


def join_results(
    docs: DataFrame,
    results: DataFrame,
    *columns: str,
    how: str = "left",
    once: bool = False,
) -> DataFrame:
    """Join results computed from `select_with_key(docs, *columns)` back to their source rows.

    If `once` is set, deduplicate to one row per document key, using a hash of the other columns as the tiebreaker.
    """
    name_by_alias = {f"input_{i}": name for i, name in enumerate(docs.columns)}
    keyed_docs = docs.select(*document_key(*columns), "*").toDF(*KEY, *name_by_alias)
    if once:
        non_text_struct = F.struct(
            *(alias for alias, name in name_by_alias.items() if name != "text")
        )
        keyed_docs = deduplicate_by_key(
            keyed_docs, KEY, [xxhash64(to_json(non_text_struct))]
        )
    result_columns = [name for name in results.columns if name not in KEY]
    input_columns = [
        col(alias).alias(name)
        for alias, name in name_by_alias.items()
        if name.lower() not in result_columns
    ]
    return keyed_docs.join(results, KEY, how).select(*input_columns, *result_columns)


def with_struct_fields(docs: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add or replace columns with the named fields of an expensive struct expression.

    Wrapping the struct in a generator prevents Spark from re-evaluating it for a downstream filter.
    """
    with_struct = docs.withColumn(field_names[0], explode_outer(array(struct)))
    return with_struct.withColumns(
        {name: col(field_names[0])[name] for name in field_names}
    )


def with_length(docs: DataFrame) -> DataFrame:
    """Set `n_chars` to the current length of `text`."""
    return docs.withColumn("n_chars", length("text").cast("long"))


def is_held_out() -> Column:
    """Return whether a row is in the holdout fold, the fifth of ids excluded from training. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def bounded_sample(
    df: DataFrame, limit: int, row_count: int, seed: int, *columns: str
) -> DataFrame:
    """Deterministically sample at most `limit` of the `row_count` rows by hashing the given columns.

    A pre-filter downsamples to about twice the limit, which keeps the input to the final sort small.
    """
    sample_hash = xxhash64(lit(seed), *columns)
    downsampled = df.filter(
        pmod(sample_hash, lit(max(1, row_count // (2 * limit)))) == 0
    )
    return downsampled.orderBy(sample_hash).limit(limit)
