from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from marketvane.frames import create_local_df
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA
from tests.rows import sample_dir


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(params=["odd", "empty"])
def odd_docs(request, spark: SparkSession) -> DataFrame:
    """Return edge-case or empty input with extra columns that collide with operators' own columns."""
    rows = [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in EDGE_CASE_ROWS
        if request.param == "odd"
    ]
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    return create_local_df(spark, rows, f"{EDGE_CASE_SCHEMA}, {extra_schema}")
