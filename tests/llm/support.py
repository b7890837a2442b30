"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rxtally.llm.tokenizing import resolve_tokenizer_path

SYLLABLES = "ba ko li mu ne ra so ti vu za".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "?!",
    "naïve ÉCLAIR 語 😀",
    "x" * 5000,
    "a\x00b c",
]


def words(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate `count` random words of one to four syllables."""
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate a text of `count` space-separated random words."""
    return " ".join(words(rng, count, syllables))


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with two partitions from the given rows."""
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def sort_by_key(df: DataFrame, key: str = "doc_id") -> list:
    """Collect the rows and sort them by the `key` column, nulls first."""
    return sorted(df.collect(), key=lambda row: (row[key] is not None, row[key]))


def build_end_of_word_vocabulary() -> str:
    """Return the path to a BPE vocabulary with end-of-word markers."""
    return resolve_tokenizer_path("word_bpe_49k.json")
