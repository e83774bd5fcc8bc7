"""Read corpus tables from a data directory and locate tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketvane.session import configure

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` using its declared schema."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    return configure(spark).read.schema(CORPUS_SCHEMAS[name]).parquet(path)


def is_held_out() -> Column:
    """Return a predicate selecting the third of documents held out from training for testing."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)
