"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventmart.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate columns, plus two that need quoting.
CLASHING_NAMES = (
    *"row id path version bucket count spans verdict label tokens partition cut epochs size norm".split(),
    "a.b",
    "back`tick",
)


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ids starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def preserves_clashing_columns(df: DataFrame) -> bool:
    """Return whether ``df`` is non-empty and the columns added by ``with_clashing_columns`` are unchanged."""
    return {tuple(row[name] for name in CLASHING_NAMES) for row in df.collect()} == {
        CLASHING_NAMES
    }


def words(num_words: int, seed: int, alphabet: str = ascii_lowercase) -> list[str]:
    """Generate a list of random words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, alphabet: str = ascii_lowercase) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(num_words, seed, alphabet))


def evaluate_expression(
    spark: SparkSession, texts: Iterable[str | None], expression
) -> list:
    """Evaluate ``expression(text)`` for each text and return the results in input order."""
    rows = (
        create_texts_df(spark, texts)
        .repartition(2)
        .select("doc_id", expression(col("text")))
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]
