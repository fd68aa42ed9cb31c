"""Synthetic text corpora and shared helpers for the tests."""

import random
from collections.abc import Iterable, Sequence

from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from celltrail.sources.tables import create_small_dataframe

deterministic_settings = settings(deadline=None, derandomize=True, database=None)

SYLLABLES = "th er an in on re ed ble tion ing ou ha st é ñ ü".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "\x00nul\x00 and\u00a0no-break\u2028space\x85 \x1c",
    "ÀÉÎ İstanbul ΣΊΣΥΦΟΣ e\u0301 日本語 😀😀",
    "a\n\na\na \n  \n  \na\r\na",
    "#*$%&|<> it's <|endoftext|> 12,345",
]

# Column names that collide with the operators' intermediate columns or require quoting
CLASHING_NAMES = (
    "id row key count size node tree root unit copy label rank spans bucket vector features probability prediction "
    "content point place rows copies text_hash _salt _lanes with.dot with`tick"
).split()


def generate_prose(rng: random.Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ", ", ".\n"], [30, 3, 2, 1])[0] for word in words
    ).strip()


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in [*CLASHING_NAMES, *extra_names])
    )


def clashing_columns_preserved(rows: Sequence) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
