"""Synthetic texts and DataFrames for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordertrail.session import create_local_dataframe

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["th", "er", "on", "an", "ing", "st", "wh", "ly", "ea", "ble"],
    "bb": ["é", "ou", "ai", "que", "ment", "eau", "ç", "tre", "vi", "on"],
    "cc": ["ко", "на", "ст", "ри", "ло", "ви", "ще", "ны", "да", "ю"],
}

# Column names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "key",
    "start",
    "end",
    "count",
    "doc",
    "node",
    "digest",
    "content",
    "hash",
    "a.b c",
]


def generate_text(seed: object, n_words: int, lang: str = "aa") -> str:
    """Generate text in a synthetic language, deterministically for a given seed."""
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) pairs."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Append `CONFLICTING_COLUMNS` and `extra_columns`, each filled with its own name."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_extra_columns_preserved(rows: Iterable) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, long or duplicate texts and null or duplicate ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, generate_text("long", 150_000)),
        (5, generate_text("repeated", 60)),
        (5, generate_text("repeated", 60)),
        (5, generate_text("same id", 60, "cc")),
        (None, generate_text("no id", 60, "bb")),
        (None, None),
        (-6, "nul\0 📦 é" + "z" * 5000),
    ]
