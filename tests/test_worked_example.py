"""End-to-end pipeline tests on 23 quotes, checked against hand-calculated values."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from marketvane import ScoreSettings, Store, schemas
from marketvane.frames import create_local_df
from marketvane.jobs.backfill import bootstrap
from marketvane.jobs.reports import write_dashboard, write_ranking
from marketvane.operators.baskets import compute_anchored_returns
from marketvane.operators.regimes import build_spans
from marketvane.operators.scoring import regime_label
from tests.rows import at, make_quotes_df, make_universe_df, values

PRICES = {
    "SPY": [100, 101, 103, 102, 102, 106],
    "TLT": [50, 50.5, 50, 51, None, 50],
    "EURUSD": [1.25] * 6,
    "XTRA": [10, 11, 10, 12, 12, 9],
}


def close_to(expected):
    return pytest.approx(expected, abs=1e-6)


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("example")))
    universe = make_universe_df(spark, SPY=(1, 0.5), TLT=(-1, 0.3), EURUSD=(1, 0.2))
    bootstrap(
        store,
        make_quotes_df(spark, PRICES),
        universe,
        ScoreSettings(z_window=3, vol_window=2),
    )
    return store


@pytest.fixture(scope="module")
def members(spark):
    return create_local_df(
        spark, [("SPY", "risk_on"), ("TLT", "risk_off")], schemas.BASKET_MEMBERS
    )


@pytest.mark.parametrize(
    ("symbol", "column", "expected"),
    [
        ("SPY", "ret_1m", [0.01, 0.019802, -0.009709, 0.0, 0.039216]),
        ("SPY", "vol_15m", [None, 0.006931, 0.015030, 0.015040, 0.025903]),
        ("SPY", "zret_60m", [None, 0.707107, -1.091586, -0.394895, 1.237464]),
        ("TLT", "zret_60m", [None, -0.707107, 0.873800, -1.090308]),
        ("EURUSD", "vol_15m", [None, 0, 0, 0, 0]),
        ("TLT", "contrib", [None, 0.212132, -0.262140, 0.327093]),
        ("EURUSD", "contrib", [None] * 5),
        ("XTRA", "contrib", [None, 0, 0, 0, 0]),
    ],
)
def test_features_and_contributions(filled, symbol, column, expected):
    table = filled.contributions if column == "contrib" else filled.features
    df = table.read().where(F.col("symbol") == symbol).orderBy("minute_ts")
    assert values(df, column) == close_to(expected)


def test_scores_and_labels(filled):
    regime = filled.regime.read().orderBy("minute_ts")
    assert values(regime, "score") == close_to(
        [0, 0.565685, -0.807933, -0.197447, 0.945825]
    )
    assert values(regime, "label") == [
        "NEUTRAL",
        "RISK_ON",
        "RISK_OFF",
        "NEUTRAL",
        "RISK_ON",
    ]


def test_last_minute_has_no_span(filled):
    spans = values(build_spans(filled.regime.read()).orderBy("start_ts"), "*")
    assert spans == [(at(2), at(3), "RISK_ON"), (at(3), at(4), "RISK_OFF")]


def test_ranking_puts_nulls_last(filled):
    ranking = values(write_ranking(filled), "place", "symbol")
    assert ranking == [(1, "SPY"), (2, "TLT"), (3, "XTRA"), (4, "EURUSD")]


def test_basket_returns_are_anchored_at_first_scored_minute(filled, members):
    returns = compute_anchored_returns(filled.quotes.read(), members).orderBy(
        "minute_ts"
    )
    assert values(returns, "ret_risk_off") == close_to(
        [None, -0.009901, 0.02, None, -0.019608]
    )
    assert values(returns, "ret_fx") == close_to([None, -0.045455, 0.1, 0, -0.125])


def test_dashboard_curves(filled, members):
    view = write_dashboard(filled, members)
    assert values(view, "ret_risk_on") == close_to(
        [0, 0.019802, 0.009901, 0.009901, 0.049505]
    )
    assert values(view, "ret_fx") == close_to([0, -0.045455, 0.05, 0.05, -0.08125])


def test_dashboard_time_range_is_inclusive_and_not_rebased(filled, members):
    view = write_dashboard(filled, members, as_of=at(4), length=timedelta(minutes=1))
    assert values(view, "minute_ts") == [at(3), at(4)]
    assert values(view, "ret_fx") == close_to([0.05, 0.05])


@pytest.mark.parametrize(
    ("score", "settings", "label"),
    [
        (0.5, ScoreSettings(), "RISK_ON"),
        (0.4999, ScoreSettings(), "NEUTRAL"),
        (-0.5, ScoreSettings(), "RISK_OFF"),
        (0.0, ScoreSettings(hi_threshold=-0.1, lo_threshold=0.1), "RISK_ON"),
    ],
)
def test_thresholds_are_inclusive_and_upper_takes_precedence(
    spark, score, settings, label
):
    assert (
        spark.range(1).select(regime_label(F.lit(score), settings)).first()[0] == label
    )
