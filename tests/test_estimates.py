"""Tests for approximate or nondeterministic outputs against exact reference values."""

import json
import math
import random

import numpy as np
import pytest

from marketvane.frames import create_local_df
from marketvane.operators.quantiles import compute_exact_medians
from marketvane.operators.risk import TAIL_LEVELS, compute_ewma_volatility
from marketvane.plans.common_sql import HISTORY_REGIME
from tests.compare import as_pandas, run_sql
from tests.rows import make_quotes_df, values

on_both_markets = pytest.mark.parametrize("market", ["sample", "awkward"])


def table(data_dir: str, name: str):
    return as_pandas(run_sql(data_dir, f"WITH {HISTORY_REGIME} SELECT * FROM {name}"))


def assert_near_rank(
    estimate: float, population, level: float, tolerance: float
) -> None:
    """Assert that the estimate is in the population and within tolerance of the target rank."""
    ranks = (
        np.flatnonzero(np.isclose(np.sort(population), estimate, rtol=1e-9, atol=1e-12))
        + 1
    )
    assert (
        np.abs(ranks - level * len(population)).min() <= tolerance * len(population) + 1
    )


@on_both_markets
@pytest.mark.parametrize("plan", ["threshold_calibration"])
def test_score_quantiles(result, data_dir):
    scores = table(data_dir, "regime").score
    actual = as_pandas(result).sort_values("pct")
    assert list(actual.pct) == [1, 5, 10, 20, 50, 80, 90, 95, 99]
    assert actual.threshold.is_monotonic_increasing and set(actual.minute_count) == {
        len(scores)
    }
    for row in actual.itertuples():
        assert_near_rank(row.threshold, scores, row.pct / 100, 0.002)


@on_both_markets
@pytest.mark.parametrize("plan", ["return_tail_quantiles"])
def test_return_quantiles(result, data_dir):
    groups = table(data_dir, "features").groupby("symbol").ret_1m
    actual = as_pandas(result).set_index("symbol")
    assert actual.return_count.to_dict() == groups.size().to_dict()
    for symbol, returns in groups:
        for name, level in TAIL_LEVELS.items():
            assert_near_rank(actual.loc[symbol, name], returns, level, 0.002)


@on_both_markets
@pytest.mark.parametrize("plan", ["arrival_delay_quantiles"])
def test_delay_quantiles(result, data_dir):
    history = table(data_dir, "quote_history")
    actual = as_pandas(result).set_index("hour_ts")
    delay_seconds = (history.arrived_at - history.minute_ts).dt.total_seconds()
    groups = delay_seconds.groupby(history.minute_ts.dt.floor("h"))
    assert actual.row_count.to_dict() == groups.size().to_dict()
    assert actual.max_delay.to_dict() == pytest.approx(groups.max().to_dict())
    for hour, delays in groups:
        for name, level in {"p50": 0.5, "p99": 0.99, "p999": 0.999}.items():
            assert_near_rank(actual.loc[hour, name], delays, level, 0.0005)


@on_both_markets
@pytest.mark.parametrize("plan", ["active_symbol_counts"])
def test_distinct_counts(result, data_dir):
    quotes = table(data_dir, "usable")
    periods = {("all", quotes.minute_ts.min()): quotes}
    for grain, unit in (("hour", "h"), ("day", "D")):
        groups = quotes.groupby(quotes.minute_ts.dt.floor(unit))
        periods |= {(grain, start): rows for start, rows in groups}
    assert result.num_rows == len(periods)
    for row in as_pandas(result).itertuples():
        rows = periods[row.grain, row.period_start]
        exact_counts = rows.symbol.nunique(), len(
            rows.drop_duplicates(["symbol", "minute_ts"])
        )
        assert row.quote_count == len(rows)
        assert (row.symbol_count, row.symbol_minutes) == pytest.approx(
            exact_counts, rel=0.05
        )


@on_both_markets
@pytest.mark.parametrize("plan", ["quotes_republish"])
def test_republished_messages_match_source_quotes(result, data_dir):
    expected = [
        (
            row.symbol,
            f"{row.ts.isoformat()}+00:00",
            f"{row.minute_ts.isoformat()}+00:00",
            row.price,
        )
        for row in table(data_dir, "usable").itertuples()
    ]
    actual = list(as_pandas(result).itertuples(index=False))
    assert sorted(row[:4] for row in actual) == sorted(expected)
    for *quote, payload in actual:
        fields = dict(zip(["symbol", "ts", "minute_ts", "price"], quote, strict=True))
        assert json.loads(payload) == fields | {"provider": "replay"}


def test_medians_are_exact_for_any_group_size(strained):
    rng = random.Random(8)
    groups = [
        [rng.expovariate(1) for _ in range(size)] for size in (1, 2, 1999, 2000, 30_001)
    ]
    groups += [[0.0] * 5000 + [1.0] * 5000, [0.0] * 9000 + groups[2]]
    rows = [(key, value) for key, group in enumerate(groups) for value in group]
    medians = compute_exact_medians(
        create_local_df(strained, rows, "key int, x double"), ["key"], "x"
    )
    assert values(medians.orderBy("key"), "median") == [
        np.median(group) for group in groups
    ]


@pytest.mark.parametrize("decay", [0.94, 0.3])
def test_ewma_volatility_matches_recursion_over_long_flat_period(strained, decay):
    prices = [100 + math.sin(step) for step in range(4000)] + [90.0] * 4500
    variance, expected = None, []
    for prev_price, price in zip(prices, prices[1:], strict=False):
        squared_ret = (price / prev_price - 1) ** 2
        variance = (
            squared_ret
            if variance is None
            else decay * variance + (1 - decay) * squared_ret
        )
        expected.append(math.sqrt(variance))
    quotes = make_quotes_df(strained, {"A": prices}).repartition(3)
    actual = compute_ewma_volatility(quotes, decay).orderBy("minute_ts")
    np.testing.assert_allclose(
        values(actual, "ewma_vol"), expected, rtol=1e-9, atol=1e-150
    )
