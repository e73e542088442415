"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.runtime import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "one two",
    "12 34 !!",
    "ÉCOLE Straße ΟΔΟΣ İ e\u0301 \u00a0\x1f 😀\0 末",
    "a" * 700,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "id",
    "block",
    "words",
    "size",
    "score",
    "spans",
    "path",
    "blob",
    "tokens",
    "node",
    "rank",
)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    return create_literal_df(spark, list(rows), schema).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def make_documents_df(spark: SparkSession, texts, ids=None) -> DataFrame:
    return make_df(
        spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
    )


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", lower_ascii(text))
