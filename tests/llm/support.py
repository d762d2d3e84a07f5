"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

# Column names that the operators use internally.
CLASHING_COLUMNS = "row size shard slot start length ids pool score node seed item count site tokens turn first".split()

_SYLLABLES = "ka lo mi ne su ra té vö xi zu ba do fe gi hu".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` tuples, with extra columns to expose name collisions."""
    return with_clashing_columns(
        frame(spark, "doc_id bigint, text string", rows).coalesce(3)
    )


EDGE_CASE_ROWS = [
    (-7, None),
    (900, ""),
    (901, " \n\t "),
    (902, "Ünï\xa0cödé 😀 <|endoftext|>  two  spaces.\r\n\n\x00end "),
    (903, text(903, 30_000)),
    (904, "a repeated row"),
    (904, "a repeated row"),
    (None, "a row without an id"),
]
