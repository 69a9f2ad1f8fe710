"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from blotter.frames import create_literal_df

SYLLABLES = "ba co di fu ga he ki lo mu ne po ré sa tü vo wi".split()
COMMON_WORDS = "the of and to in is that it".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key document spans kept stays matches node size first row length piece offset score words count".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.choice([2, 3, 3])))

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new tokens."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "Word"),
    (5, "É\u00a0x\u2003y \U0001f600\x00z \x1c <|endoftext|> İ’s"),
    (6, generate_text(6, 80)),
    (6, generate_text(6, 80)),
    (6, generate_text(7, 90)),
    (None, generate_text(8, 70)),
    (None, None),
    (9, generate_text(9, 200_000)),
    (10, "a" * 30_000 + " " + "7" * 30_000),
]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema)).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in [*CONFLICTING_COLUMNS, "a.b"]})


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return df.toArrow().sort_by("doc_id")[column].to_pylist()
