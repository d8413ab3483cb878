"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Temporary column names used internally by the operators or their underlying joins.
CLASHING_NAMES = (
    "key",
    "value",
    "row",
    "spread",
    "count",
    "first",
    "draw",
    "label",
    "start",
    "a.b",
    "_salt",
    "_salt_count",
    "_key_hash",
    "_place",
    "_slice",
    "_group",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "no\u00a0break\u3000here \x00 nul",
    "ÉCOLE École 雪が降る 🙂🙂 e\u0301",
    "12345 !!! ???",
]


def random_text(seed: int, word_count: int) -> str:
    """Generate reproducible random words; different seeds give different texts."""
    rng = random.Random(seed)
    letters = "abcdefghilmnoprstu"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(word_count)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (doc_id, text, lang, source) DataFrame; omitted trailing values are null."""
    padded = [(*row, None, None)[:4] for row in rows]
    return make_df(spark, padded, DOCUMENT_SCHEMA).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CLASHING_NAMES``, with the name as its literal value."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def assert_clashing_columns_preserved(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)
