"""Synthetic text and edge-case rows that every corpus operator must handle."""

import random
from collections.abc import Iterable
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ka lo mi ren tu só wez bra un dil for ü".split()
_VOCABULARY = [
    "the",
    "of",
    "and",
    *("".join(parts) for n in (2, 3, 4) for parts in product(_SYLLABLES, repeat=n)),
]
_ZIPF = list(accumulate(1 / rank for rank in range(1, len(_VOCABULARY) + 1)))

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id row doc count first digest spans label words key part host path template n_removed score
fingerprint""".split()


def words(count: int, seed: object) -> list[str]:
    return random.Random(str(seed)).choices(_VOCABULARY, cum_weights=_ZIPF, k=count)


def random_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with random vocabulary words."""
    rng = random.Random(str(seed))
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = rng.choice(_VOCABULARY)
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows)).repartition(
        3
    )


def ascii_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
