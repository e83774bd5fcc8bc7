"""Backtests and diagnostics for the regime signal and the baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketvane.functions.numbers import zero_if_missing
from marketvane.operators.baskets import (
    BASKETS,
    DEFENSIVE_BASKET,
    RISK_BASKET,
    with_basket,
)
from marketvane.operators.regimes import with_previous_label
from marketvane.operators.scoring import RISK_OFF, RISK_ON, regime_label
from marketvane.operators.series import Series, RunningAggregate
from marketvane.operators.universe import compute_exposures, apply_exposure
from marketvane.scratch import checkpointed
from marketvane.settings import DEFAULT_SETTINGS, ScoreSettings

CASH = "cash"


def regime_with_basket_returns(
    features: DataFrame,
    universe: DataFrame,
    members: DataFrame,
    settings: ScoreSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each minute's score, label and mean basket returns in one pass."""
    score = zero_if_missing(F.sum(apply_exposure("zret_60m")))
    means = [
        F.avg(F.when(F.col("basket") == basket, F.col("ret_1m"))).alias(f"ret_{basket}")
        for basket in BASKETS
    ]
    return checkpointed(
        with_basket(features, members)
        .join(compute_exposures(universe), "symbol", "left")
        .groupBy("minute_ts")
        .agg(score.alias("score"), *means)
        .withColumn("label", regime_label(F.col("score"), settings))
    )


def compute_forward_returns(
    scored_minutes: DataFrame, horizons: Sequence[int] = (1, 5, 15)
) -> DataFrame:
    """Compute mean compounded forward returns by label, basket and horizon (in scored minutes)."""

    def add_forward_returns(df: DataFrame, window: WindowSpec) -> DataFrame:
        outcomes = []
        for horizon in horizons:
            forward_window = window.rowsBetween(1, horizon)
            is_complete = F.count("*").over(forward_window) == horizon
            for basket in BASKETS:
                growth = F.product(1 + F.coalesce(f"ret_{basket}", F.lit(0.0))).over(
                    forward_window
                )
                outcomes.append(
                    F.struct(
                        F.lit(basket).alias("basket"),
                        F.lit(horizon).alias("horizon"),
                        F.when(is_complete, growth - 1).alias("forward_return"),
                    )
                )
        return df.withColumn("outcomes", F.array(*outcomes))

    return (
        Series.by_calendar(scored_minutes)
        .with_windows(add_forward_returns, after=max(horizons))
        .frame()
        .select("label", F.inline("outcomes"))
        .where(F.col("forward_return").isNotNull())
        .groupBy("label", "basket", "horizon")
        .agg(
            F.count("*").alias("sample_count"),
            F.avg("forward_return").alias("mean_return"),
        )
    )


def backtest(scored_minutes: DataFrame) -> DataFrame:
    """Compute the equity curve, before costs, of holding the basket the previous label selects."""
    holding = _by_previous_label(F.lit(RISK_BASKET), F.lit(DEFENSIVE_BASKET)).otherwise(
        CASH
    )
    strategy_return = _strategy_return()
    return (
        with_previous_label(scored_minutes)
        .settled(checkpointed)
        .with_running(equity=RunningAggregate(F.product, 1 + strategy_return))
        .frame()
        .select(
            "minute_ts",
            holding.alias("holding"),
            strategy_return.alias("strategy_return"),
            "equity",
        )
    )


def backtest_walk_forward(labels: DataFrame, returns: DataFrame) -> DataFrame:
    """Backtest each profile's ``labels`` by day and select the best past performer for each day.

    ``past_return`` compounds only prior days and excludes the current ``day_return``, which avoids
    look-ahead bias. The first day has no history and is omitted. Ties are broken by profile name
    in ascending order.
    """
    lagged_labels = Series.by_calendar(labels, ["profile_name"]).with_shifted(
        previous_label=("label", -1)
    )
    # Multiply in time order so profiles with identical labels get exactly the same return.
    sorted_returns = F.sort_array(
        F.collect_list(F.struct("minute_ts", _strategy_return().alias("earned")))
    )
    growth = F.aggregate(
        sorted_returns, F.lit(1.0), lambda acc, x: acc * (1 + x.earned)
    )
    history_window = Window.partitionBy("profile_name").orderBy("trade_date")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    rank_window = Window.partitionBy("trade_date").orderBy(
        F.desc("past_return"), "profile_name"
    )
    return (
        lagged_labels.frame()
        .join(returns, "minute_ts", "left")
        .groupBy(F.to_date("minute_ts").alias("trade_date"), "profile_name")
        .agg(growth.alias("growth"))
        .select(
            "trade_date",
            "profile_name",
            (F.product("growth").over(history_window) - 1).alias("past_return"),
            (F.col("growth") - 1).alias("day_return"),
        )
        .where(F.col("past_return").isNotNull())
        .withColumn("chosen", F.row_number().over(rank_window) == 1)
    )


def compute_rolling_correlation(
    returns: DataFrame, lookback_rows: int = 60
) -> DataFrame:
    """Compute the rolling correlation and beta of the defensive basket against the risk basket.

    Only minutes in which both baskets have a return are included.
    """
    risk_col = "ret_risk_on"
    defensive_col = "ret_risk_off"

    def add_rolling_stats(df: DataFrame, window: WindowSpec) -> DataFrame:
        rolling_window = window.rowsBetween(-lookback_rows, 0)
        covariance = F.covar_pop(risk_col, defensive_col).over(rolling_window)
        risk_variance = F.var_pop(risk_col).over(rolling_window)
        stddev_product = F.sqrt(risk_variance) * F.stddev_pop(defensive_col).over(
            rolling_window
        )
        return df.withColumns(
            {
                "pair_count": F.count("*").over(rolling_window),
                "correlation": F.try_divide(covariance, stddev_product),
                "beta": F.try_divide(covariance, risk_variance),
            }
        )

    paired_returns = checkpointed(
        returns.where(F.col(risk_col).isNotNull() & F.col(defensive_col).isNotNull())
    )
    rolling_stats = (
        Series.by_calendar(paired_returns)
        .with_windows(add_rolling_stats, before=lookback_rows)
        .frame()
    )
    return rolling_stats.select("minute_ts", "pair_count", "correlation", "beta")


def _by_previous_label(risk_on_value: Column, risk_off_value: Column) -> Column:
    label = F.col("previous_label")
    return F.when(label == RISK_ON, risk_on_value).when(
        label == RISK_OFF, risk_off_value
    )


def _strategy_return() -> Column:
    holding_return = _by_previous_label(F.col("ret_risk_on"), F.col("ret_risk_off"))
    return F.coalesce(holding_return, F.lit(0.0))
