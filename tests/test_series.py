"""Tests that windowing a series in blocks matches a single window over the whole series."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketvane.frames import create_local_df
from marketvane.operators.series import (
    Series,
    RunningAggregate,
    row_count,
    make_shift_transform,
)
from tests.compare import assert_same_rows
from tests.rows import MINUTES_PER_DAY, at

SCHEMA = "key string, minute_ts timestamp, value double"


def make_skewed_rows(skew_type: str) -> list[tuple]:
    """Generate 3,000 rows, a third of which share a key, a key and minute, or all columns."""
    rng = random.Random(1)
    rows = [
        (f"k{rng.randrange(60)}", at(rng.randrange(500)), rng.random())
        for _ in range(2000)
    ]
    for _ in range(1000):
        minute = rng.randrange(500) if skew_type == "key" else 250
        rows.append(("k0", at(minute), 0.5 if skew_type == "copies" else rng.random()))
    return rows


@pytest.mark.parametrize("crowd", ["key", "minute", "copies"])
def test_skewed_data_is_balanced_without_changing_results(strained, crowd):
    df = create_local_df(strained, make_skewed_rows(crowd), SCHEMA).repartition(3)
    series = Series.balanced(df, ["key"], ["minute_ts", "value"])

    def with_partition_size(df, window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumn("size", F.count("*").over(unbounded_window))

    assert (
        series.with_windows(with_partition_size).frame().agg(F.max("size")).first()[0]
        < 150
    )

    # A lag of 200 rows exceeds the block size.
    shift = make_shift_transform(
        far=("value", -200), near=("value", -1), ahead=("value", 3)
    )
    aggregates = {
        "position": row_count(),
        "peak": RunningAggregate(F.max, F.col("value")),
    }
    key_window = Window.partitionBy("key").orderBy("minute_ts", "value")
    running = key_window.rowsBetween(Window.unboundedPreceding, 0)
    expected_cols = {
        "position": F.count("*").over(running),
        "peak": F.max("value").over(running),
    }
    expected = shift(df.withColumns(expected_cols), key_window)
    assert_same_rows(series.with_windows(shift, 200, 3, aggregates).frame(), expected)


def test_short_series_are_not_split(spark):
    df = create_local_df(spark, make_skewed_rows("key"), SCHEMA)
    assert Series.balanced(df, ["key"], ["minute_ts", "value"]).is_cut is None


def test_block_boundaries_handle_edge_case_sort_keys(strained):
    texts = ["", " ", '"', "\\", "é", "\U0001d400", "Ａ", "null", "1"]
    numbers = [float("-inf"), -1e-300, -0.0, 0.1 + 0.2, 1e300, float("inf"), None]
    rows = [
        (text, number, copy)
        for text in texts
        for number in numbers
        for copy in range(3)
    ]
    rows = create_local_df(strained, rows, "text string, number double, copy int")
    numbered = (
        Series.balanced(rows, [], rows.columns).with_running(n=row_count()).frame()
    )
    expected = F.row_number().over(Window.orderBy(*rows.columns)).cast("long")
    assert_same_rows(numbered, rows.withColumn("n", expected))


@pytest.mark.parametrize("newest_first", [False, True])
def test_calendar_block_windows_span_sparse_and_missing_days(spark, newest_first):
    minutes = [
        *range(830, 850),
        3 * MINUTES_PER_DAY,
        9 * MINUTES_PER_DAY,
        9 * MINUTES_PER_DAY + 1,
        -20_000 * MINUTES_PER_DAY,
    ]
    df = create_local_df(spark, [("k", at(m), float(m % 7)) for m in minutes], SCHEMA)
    window = Window.orderBy(F.desc("minute_ts") if newest_first else "minute_ts")
    shift = make_shift_transform(behind=("value", -4), ahead=("value", 4))
    aggregates = {"earlier": RunningAggregate(F.sum, F.col("value"), inclusive=False)}

    series = Series.by_calendar(df, newest_first=newest_first)
    preceding_sum = F.sum("value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = shift(df.withColumn("earlier", preceding_sum), window)
    assert_same_rows(series.with_windows(shift, 4, 4, aggregates).frame(), expected)
