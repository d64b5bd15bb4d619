"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from roadledger.sources.tables import local_table

SYLLABLES = {
    "en": "th ing er and ou wh st ly ea sh".split(),
    "de": "sch ung ein ach ü ß tz ge er ie".split(),
    "fr": "eau é oi que è ment ou aux ç er".split(),
    "es": "ción ñ os ado ll que ez í ra er".split(),
    "ja": "の に は を た が で て と し".split(),
}
# Column names that collide with the operators' intermediate columns or require quoting.
CONFLICTING_COLUMNS = (
    "id",
    "digest",
    "rank",
    "position",
    "count",
    "draw",
    "place",
    "input_0",
    "words",
    "a.b",
    "`",
)


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate a deterministic sequence of synthetic words that is unique to the seed."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    return local_table(spark, rows, StructType.fromDDL(ddl))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, any `extra_ddl` columns and the `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        table(spark, rows, f"doc_id long, text string{extra_ddl and ', '}{extra_ddl}")
    )


def collect_and_check_passthrough(df: DataFrame) -> list[Row]:
    """Assert that the conflicting columns are unchanged and return the rows sorted by `doc_id`, nulls last."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sorted(rows, key=lambda row: (row[0] is None, row[0]))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return, in ID order: null, empty, blank and very long texts, a duplicate row, a duplicate ID and a null ID."""
    duplicate_text = generate_text("repeated", 60)
    long_text = "\n".join(generate_text(seed, 100) for seed in range(7000, 7300))
    texts = [None, "", " \t\n\x0b\x0c\r", "é\u00a0ñ \x00 😀", long_text]
    duplicate_id_rows = [
        (5, duplicate_text),
        (5, duplicate_text),
        (6, generate_text("one", 60)),
        (6, generate_text("other", 60)),
    ]
    return [
        (first_id + n, text) for n, text in [*enumerate(texts), *duplicate_id_rows]
    ] + [(None, generate_text("nameless", 60))]


def collect_by_document(rows: Sequence[Row], *columns: str) -> dict[tuple, tuple]:
    """Map each (`doc_id`, `text`) pair to its values for `columns`, asserting that duplicate rows agree."""
    values_by_doc = {}
    for row in rows:
        values = tuple(row[column] for column in columns)
        assert values_by_doc.setdefault((row.doc_id, row.text), values) == values
    return values_by_doc
