"""Report tests on small inputs, checked against hand-calculated values."""

import pytest
from pyspark.sql import functions as F

from marketvane import ScoreSettings
from marketvane.frames import create_local_df
from marketvane.operators import (
    attribution,
    baskets,
    evaluation,
    quality,
    regimes,
    risk,
)
from marketvane.operators.scoring import regime_label
from tests.rows import MINUTES_PER_DAY, at, make_quotes_df, make_universe_df, values


def make_minute_df(spark, columns_ddl: str, rows):
    """Build a DataFrame with one row per minute, starting at ``at(0)``."""
    timestamped_rows = [(at(minute), *row) for minute, row in enumerate(rows)]
    return create_local_df(
        spark, timestamped_rows, f"minute_ts timestamp, {columns_ddl}"
    )


@pytest.fixture
def regime(spark):
    scores = make_minute_df(
        spark, "score double", zip([0.6, 1.0, 0.3, 0.1, 0.3, -0.5, -0.2])
    )
    return scores.withColumn("label", regime_label(F.col("score")))


def test_episodes(regime):
    episodes = regimes.find_episodes(regime).orderBy("first_minute")
    assert values(episodes, "first_minute", "last_minute", "label", "minute_count") == [
        (at(0), at(1), "RISK_ON", 2),
        (at(2), at(4), "NEUTRAL", 3),
        (at(5), at(5), "RISK_OFF", 1),
        (at(6), at(6), "NEUTRAL", 1),
    ]
    assert values(episodes, "mean_score") == pytest.approx([0.8, 0.7 / 3, -0.5, -0.2])


def test_hysteresis_label_resets_at_exit_threshold_and_stays_neutral_below_entry(
    regime,
):
    labels = values(
        regimes.with_hysteresis_label(regime).orderBy("minute_ts"), "held_label"
    )
    assert labels == [*["RISK_ON"] * 3, *["NEUTRAL"] * 2, *["RISK_OFF"] * 2]


def test_backtest_applies_each_label_to_next_minute_return(spark):
    rows = [
        ("RISK_ON", 9, 9),
        ("RISK_OFF", 0.1, 9),
        ("NEUTRAL", 9, -0.5),
        ("RISK_ON", 9, 9),
    ]
    minutes = make_minute_df(
        spark, "label string, ret_risk_on double, ret_risk_off double", rows
    )
    result = evaluation.backtest(minutes).orderBy("minute_ts")
    assert values(result, "holding") == ["cash", "risk_on", "risk_off", "cash"]
    assert values(result, "equity") == pytest.approx([1, 1.1, 0.55, 0.55])


def test_walk_forward_selects_profile_without_lookahead(spark):
    times = [at(0), at(1), at(MINUTES_PER_DAY), at(2 * MINUTES_PER_DAY)]
    label_by_profile = {"bold": "RISK_ON", "calm": "NEUTRAL", "calm too": "NEUTRAL"}
    labels = [
        (name, time, label)
        for name, label in label_by_profile.items()
        for time in times
    ]
    returns = zip(times, [9.0, 0.1, -0.5, 0.2], [0.0] * 4, strict=True)
    result = evaluation.backtest_walk_forward(
        create_local_df(
            spark, labels, "profile_name string, minute_ts timestamp, label string"
        ),
        create_local_df(
            spark,
            returns,
            "minute_ts timestamp, ret_risk_on double, ret_risk_off double",
        ),
    ).orderBy("trade_date")
    bold_profile = result.where("profile_name = 'bold'")
    assert values(bold_profile, "past_return") == pytest.approx([0.1, -0.45])
    assert values(bold_profile, "day_return") == pytest.approx([-0.5, 0.2])
    assert values(result.where("chosen"), "profile_name") == ["bold", "calm"]


def test_drawdowns(spark):
    rows = [(ret, 0.0, None) for ret in (1.0, -0.5, 0.5, 1.0, -0.1)]
    returns = make_minute_df(
        spark, "ret_risk_on double, ret_risk_off double, ret_fx double", rows
    )
    drawdowns = baskets.find_drawdowns(
        baskets.build_curves_with_peaks(returns)
    ).orderBy("first_minute")
    assert values(drawdowns, "basket", "first_minute", "last_minute", "recovered") == [
        ("risk_on", at(1), at(2), True),
        ("risk_on", at(4), at(4), False),
    ]
    assert values(drawdowns, "depth") == pytest.approx([0.5, 0.1])


def test_value_at_risk_breaches_use_prior_volatility(spark):
    # After +10% and -10%, volatility is 14% and VaR is -33%. After -10% and -50%, VaR is -66%.
    quotes = make_quotes_df(spark, {"A": [100, 110, 99, 49.5, 24.75]})
    breaches = risk.count_value_at_risk_breaches(quotes, ScoreSettings(vol_window=1))
    assert values(breaches, "return_count", "breach_count", "breach_rate") == [
        (2, 1, 0.5)
    ]


def test_drop_bad_ticks_removes_transient_spikes_and_keeps_level_shifts(spark):
    baseline = [100, 101] * 15
    quotes = make_quotes_df(
        spark, {"SPIKE": [*baseline, 0, 200, 101], "JUMP": [*baseline, 200, 201]}
    )
    dropped = quotes.exceptAll(quality.drop_bad_ticks(quotes))
    assert sorted(values(dropped, "symbol", "price")) == [("SPIKE", 0), ("SPIKE", 200)]


def test_lead_lag_detects_symbol_leading_score_by_one_minute(spark):
    z_scores = [1.0, -2.0, 0.5, 3.0, -1.0, 0.0, 2.0]
    start_minutes = {"EARLY": 0, "A": 1}
    rows = [
        (at(n), symbol, z)
        for symbol, start in start_minutes.items()
        for n, z in enumerate(z_scores, start)
    ]
    features = create_local_df(
        spark, rows, "minute_ts timestamp, symbol string, zret_60m double"
    )
    correlations = attribution.compute_lead_lag_correlations(
        features, make_universe_df(spark, A=(1, 1.0)), min_minutes=5
    )
    leading_row = correlations.where("symbol = 'EARLY'").first()
    assert (leading_row.minute_count, leading_row.with_later_score) == (
        7,
        pytest.approx(1),
    )
    assert max(leading_row.with_earlier_score, leading_row.with_same_score) < 0
