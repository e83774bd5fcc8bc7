"""Helpers for building small test DataFrames and collecting results."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import DataFrame, SparkSession

from marketvane import schemas
from marketvane.frames import create_local_df

MARKET_OPEN = datetime(2024, 1, 2, 10, 0, tzinfo=UTC)
MINUTES_PER_DAY = 1440


def sample_dir(scale: str) -> str:
    """Return the sample data directory for ``scale``, or skip the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(minutes: float, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from market open."""
    return MARKET_OPEN + timedelta(minutes=minutes, seconds=seconds)


def make_quotes_df(
    spark: SparkSession, prices: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Create one quote per symbol per minute from market open, skipping ``None`` prices."""
    rows = [
        (at(minute), at(minute), symbol, float(price))
        for symbol, series in prices.items()
        for minute, price in enumerate(series)
        if price is not None
    ]
    return create_local_df(spark, rows, schemas.QUOTES)


def make_universe_df(
    spark: SparkSession, **instruments: tuple[int, float]
) -> DataFrame:
    """Create an instrument universe DataFrame from ``SYMBOL=(orientation, weight)`` arguments."""
    rows = [
        (n, symbol, symbol, *params, "equity")
        for n, (symbol, params) in enumerate(instruments.items())
    ]
    return create_local_df(spark, rows, schemas.UNIVERSE)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as scalars or several as tuples, preserving row order. Timestamps are in UTC."""
    table = df.select(*columns).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return (
        column_values[0]
        if len(column_values) == 1
        else list(zip(*column_values, strict=True))
    )
