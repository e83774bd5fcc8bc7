"""Tests for returns and rolling statistics."""

import math
import random
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketvane import ScoreSettings, schemas
from marketvane.frames import create_local_df
from marketvane.operators.features import build_features, build_latest_features
from tests.compare import assert_same_rows
from tests.rows import at, make_quotes_df, values


def collect_features(spark, prices, *columns, **windows):
    features = build_features(
        make_quotes_df(spark, {"A": prices}), ScoreSettings(**windows)
    )
    return values(features.orderBy("minute_ts"), *columns)


def compute_expected_features(
    prices: list[float], z_window: int, vol_window: int
) -> np.ndarray:
    """Compute return, volatility and z-score in exact arithmetic for each row with a return."""
    returns = [None] + [
        b / a - 1 if a else None for a, b in zip(prices, prices[1:], strict=False)
    ]
    expected = []
    for index, ret in enumerate(returns):
        vol_rets, z_rets = (
            [r for r in returns[max(index - n, 0) : index + 1] if r is not None]
            for n in (vol_window, z_window)
        )
        if ret is not None:
            vol = statistics.stdev(vol_rets) if len(vol_rets) > 1 else None
            has_variance = len(set(z_rets)) > 1
            z = (
                (ret - statistics.mean(z_rets)) / statistics.stdev(z_rets)
                if has_variance
                else None
            )
            expected += [ret, vol, z]
    return np.array(expected, dtype=float)


def compute_actual_features(
    spark, prices: list[float], z_window: int, vol_window: int
) -> np.ndarray:
    columns = ("ret_1m", "vol_15m", "zret_60m")
    rows = collect_features(
        spark, prices, *columns, z_window=z_window, vol_window=vol_window
    )
    return np.array(rows, dtype=float).ravel()


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    prices=st.lists(
        st.sampled_from([0.0, -1.0, 3.0, 100.0, 100.01, 99.97]), max_size=80
    ),
    z_window=st.integers(0, 70),
    vol_window=st.integers(0, 70),
)
def test_features_match_reference_for_any_window_size(
    spark, prices, z_window, vol_window
):
    expected = compute_expected_features(prices, z_window, vol_window)
    np.testing.assert_allclose(
        compute_actual_features(spark, prices, z_window, vol_window),
        expected,
        1e-9,
        1e-15,
    )


@pytest.mark.parametrize("z_window", [60, 399, 450])
def test_price_spike_causes_no_precision_loss_in_later_windows(spark, z_window):
    rng = random.Random(3)
    prices = [100 + rng.random() * 1e-5 for _ in range(500)]
    prices[20] = 1e9
    expected = compute_expected_features(prices, z_window, 15)
    np.testing.assert_allclose(
        compute_actual_features(spark, prices, z_window, 15), expected, rtol=1e-9
    )


def test_default_windows_span_16_and_61_rows(spark):
    rows = collect_features(spark, [10] * 70 + [11] * 70, "vol_15m", "zret_60m")
    assert sum(bool(vol) for vol, _ in rows) == 16
    assert sum(z is not None for _, z in rows) == 61


def test_constant_returns_have_zero_volatility_and_null_z_score(spark):
    rows = collect_features(
        spark, [3**power for power in range(30, 0, -1)], "vol_15m", "zret_60m"
    )
    assert rows == [(None, None)] + [(0.0, None)] * 28


def test_quote_after_zero_price_has_no_feature_row(spark):
    assert collect_features(spark, [10, 0, 5, 10], "minute_ts", "ret_1m") == [
        (at(1), -1),
        (at(3), 1),
    ]


def test_z_score_is_null_until_overflowed_return_leaves_window(spark):
    z_scores = collect_features(
        spark, [1, 1e-300, 1e300, 2, 3, 5, 6], "zret_60m", z_window=1
    )
    assert z_scores[:3] == [None] * 3
    assert [abs(value) for value in z_scores[3:]] == pytest.approx([math.sqrt(0.5)] * 3)


def test_ticks_are_ordered_by_minute_then_timestamp_then_price(spark):
    ticks = [
        (at(5), at(0), "A", 1.0),
        (at(1), at(1), "A", 8.0),
        (at(1), at(1), "A", 2.0),
    ]
    features = build_features(create_local_df(spark, ticks, schemas.QUOTES))
    assert sorted(values(features, "ret_1m")) == [1.0, 3.0]


def test_features_are_invariant_to_price_scale(spark):
    quotes = make_quotes_df(spark, {"A": [100 + math.sin(step) for step in range(90)]})
    doubled = quotes.withColumn("price", F.col("price") * 2).orderBy(F.desc("ts"))
    assert_same_rows(build_features(doubled), build_features(quotes))


def test_latest_features_can_lag_latest_quotes(spark):
    quotes = make_quotes_df(
        spark, {"A": [1, 2, 3], "ZERO": [None, None, 0, 5], "NEW": [None] * 4 + [7]}
    )
    expected = build_features(quotes).where(F.col("minute_ts") == at(2))
    assert_same_rows(build_latest_features(quotes), expected)
