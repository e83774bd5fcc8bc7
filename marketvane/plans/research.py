"""Research pipelines for price analysis, risk metrics and signal evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketvane.models.analogs import find_nearest_analogs
from marketvane.operators import attribution, bars, baskets, evaluation, risk
from marketvane.operators.features import build_returns
from marketvane.operators.quantiles import compute_score_percentiles
from marketvane.operators.rescoring import sweep_settings
from marketvane.operators.universe import iter_profiles
from marketvane.plans.common import Market
from marketvane.scratch import checkpointed


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 1-minute, 15-minute and daily OHLC bars."""
    return bars.build_ohlc_bars(Market(spark, data_dir).quotes)


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all symbols to a common minute grid and forward-fill missing prices."""
    return bars.forward_fill_prices(Market(spark, data_dir).quotes)


def daily_symbol_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily return, realised volatility and maximum intraday drawdown."""
    return risk.compute_daily_risk(Market(spark, data_dir).quotes)


def return_tail_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's one-tick value at risk for both tails."""
    return risk.estimate_tail_quantiles(build_returns(Market(spark, data_dir).quotes))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility per symbol and minute."""
    return risk.compute_ewma_volatility(Market(spark, data_dir).quotes)


def intraday_volatility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile absolute returns by time of day to show opening and closing bias in the score."""
    market = Market(spark, data_dir)
    return risk.build_time_of_day_profile(market.features(), market.basket_members)


def basket_rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling correlation between risk-on and risk-off basket returns."""
    market = Market(spark, data_dir)
    returns = baskets.compute_mean_returns(
        baskets.compute_return_sums(market.quotes, market.basket_members)
    )
    return evaluation.compute_rolling_correlation(returns)


def forward_returns_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket's mean forward return by regime label and horizon."""
    return evaluation.compute_forward_returns(
        _build_scored_minutes(Market(spark, data_dir))
    )


def regime_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equity curve from rotating between risk-on, risk-off and cash by regime label."""
    return evaluation.backtest(_build_scored_minutes(Market(spark, data_dir)))


def walk_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each day's settings profile using only prior days and report all profiles' returns."""
    market = Market(spark, data_dir)
    # Labels do not depend on volatility, so its window can be zero.
    profiles = iter_profiles(market.score_settings.withColumn("vol_window", F.lit(0)))
    labels = sweep_settings(market.quotes, market.universe, profiles).drop(
        "score", "mean_vol"
    )
    returns = baskets.compute_mean_returns(
        baskets.compute_return_sums(market.quotes, market.basket_members)
    )
    return evaluation.backtest_walk_forward(checkpointed(labels), checkpointed(returns))


def regime_analogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each minute, find the most similar earlier 30-minute score window and its outcome."""
    return find_nearest_analogs(Market(spark, data_dir).regime())


def orientation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag symbols whose orientation contradicts their correlation with the rest of the score."""
    market = Market(spark, data_dir)
    return attribution.check_orientations(market.features(), market.universe)


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score quantiles for calibrating label thresholds to a target trigger rate."""
    return compute_score_percentiles(Market(spark, data_dir).regime())


def basket_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each basket's drawdown periods with their duration and depth."""
    market = Market(spark, data_dir)
    returns = baskets.compute_anchored_returns(market.quotes, market.basket_members)
    return baskets.find_drawdowns(baskets.build_curves_with_peaks(returns))


def symbol_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each symbol's z-score with the previous, current and next minute's score."""
    market = Market(spark, data_dir)
    return attribution.compute_lead_lag_correlations(market.features(), market.universe)


def volatility_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 1% value at risk implied by rolling volatility by counting breaches."""
    return risk.count_value_at_risk_breaches(Market(spark, data_dir).quotes)


def _build_scored_minutes(market: Market) -> DataFrame:
    features = market.features()
    members = market.basket_members
    return evaluation.regime_with_basket_returns(features, market.universe, members)
