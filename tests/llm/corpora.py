"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

LONG_TEXT = " ".join(f"w{i * i % 9973}" for i in range(120_000))

# Covers nulls in every column, blank and very long texts, duplicate ids and a duplicate row.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c", None),
    (4, "One", "b"),
    (5, "ÉCOLE École two 😀 İ", "b"),
    (6, "the same five words here", "é"),
    (6, "the same five words here", "é"),
    (7, "THE same\tfive  words\nhere", None),
    (8, "first text under a shared id", "a"),
    (8, "second one, nothing like it", "b"),
    (None, "a text without any id at all", "b"),
    (None, None, None),
    (-(2**63), LONG_TEXT, "a"),
    (2**63 - 1, "x" * 50_000, "c"),
]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "score",
    "fingerprint",
    "size",
    "rank",
    "line",
    "site",
    "times",
    "_place",
    "a.b `c`",
)


def create_documents_df(spark, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string, source string", rows)


def create_documents_from_texts(spark, texts: Iterable[str]) -> DataFrame:
    return create_documents_df(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def create_edge_case_documents(spark) -> DataFrame:
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeiklmnost", k=rng.randint(2, 5)))
        for _ in range(num_words)
    )
