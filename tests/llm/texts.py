"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

# Column names that the operators use internally, plus some that need escaping in SQL.
CONFLICTING_COLUMN_NAMES = """
    document key rank mark size row identity others n score verdict kept keep_id component_id bucket piece shard draw
    before origin lines words spans seeds digest label quality n_tokens n_words host path stack a.b `c`
    line word item first place epoch
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def prose(seed, n_words: int) -> str:
    """Generate sentences of random words in which even short word sequences are unlikely to repeat."""
    rng = random.Random(seed)

    def make_word(index: int) -> str:
        if index % 3 == 1:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(
            rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 9))
        ) + "." * (index % 12 == 11)

    return " ".join(map(make_word, range(n_words)))


def documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, with extra columns to test name collisions."""
    rows_with_source = (row if len(row) == 3 else (*row, "web") for row in rows)
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string, source string", *rows_with_source)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    ).repartition(3)


def sort_distinct_by_id(rows) -> list[tuple]:
    """Return distinct rows sorted by ascending ID, with nulls last."""
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0]))


LONG_TEXT = prose("long", 150_000)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r", "a"),
    (4, prose(4, 80), "b"),
    (4, prose(4, 80), "b"),
    (None, prose(4, 80), None),
    (None, prose("no id", 70), "c"),
    (5, "x" * 300_000, "c"),
    (6, LONG_TEXT, "a"),
    (7, LONG_TEXT, "b"),
    (-8, "no\xa0break \x00 \x1c\x85 Ünï 😀\u2028end", "é"),
]
