"""Synthetic test documents and helpers for checking that transformations preserve rows."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketvane.frames import create_local_df
from tests.rows import values

_SYLLABLES = "ba ke di lo mu na pe ri so tu va we".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate a reproducible text of ``num_words`` synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def collect_in_doc_order(df: DataFrame, *columns: str) -> list:
    """Collect the given columns, ordered by ``doc_id``."""
    return values(df.orderBy("doc_id"), *columns)


LONG_TEXT = generate_text(1, 200_000)
EDGE_CASE_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \n\t ", "en", None),
    (4, "?! 42 \0 🙂", "en", "a"),
    (5, LONG_TEXT, "en", "a"),
    (6, "x" * 100_000, "en", "b"),
    (7, generate_text(2, 30), "en", "b"),
    (7, generate_text(2, 30), "en", "b"),
    (8, generate_text(2, 30), None, None),
    (None, generate_text(3, 30), "de", "b"),
    (-(2**63), "日本語のテキストです", "ja", "b"),
]
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "_result",
        "count",
        "rank",
        "bin",
        "fraction",
        "total",
        "owner",
        "window",
        "version",
    ),
    *("label", "bucket", "digest", "word", "a.b"),
]


def assert_rows_preserved(
    input_df: DataFrame, output_df: DataFrame, *ignored_columns: str
) -> None:
    """Assert that the output has the same rows, comparing all input columns except ``ignored_columns``."""
    compared_columns = [
        f"`{name}`" for name in input_df.columns if name not in ignored_columns
    ]
    assert len(set(output_df.columns)) == len(output_df.columns)
    output_rows = (
        output_df.toArrow()
        .select([name.strip("`") for name in compared_columns])
        .to_pylist()
    )
    assert Counter(tuple(row.values()) for row in output_rows) == Counter(
        values(input_df, *compared_columns)
    )
