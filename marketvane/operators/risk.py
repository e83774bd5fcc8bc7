"""Volatility and risk metrics for symbols and baskets."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketvane.functions.numbers import simple_return
from marketvane.functions.times import minute_of_day
from marketvane.operators.baskets import with_basket
from marketvane.operators.features import add_return, build_numbered_series_returns
from marketvane.operators.quantiles import approx_quantiles, compute_exact_medians
from marketvane.operators.quotes import QUOTE_ORDER, build_quote_series
from marketvane.operators.rolling import with_rolling_statistics, rolling_stddev
from marketvane.operators.series import Series, RunningAggregate, make_shift_transform
from marketvane.scratch import materialized
from marketvane.settings import DEFAULT_SETTINGS, ScoreSettings

TAIL_LEVELS = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The EWMA is computed in chunks, sized so that weights decay by a factor of _CHUNK_DECAY in each.
_CHUNK_DECAY = 1e-100
_SMALLEST_DOUBLE = math.ulp(0.0)


def compute_daily_risk(quotes: DataFrame) -> DataFrame:
    """Compute the return, realized volatility and maximum drawdown per symbol and day.

    Only positive prices from the same day are used, so overnight moves are excluded.
    """
    keys = ["symbol", "trade_date"]
    positive_quotes = quotes.where(F.col("price") > 0).withColumn(
        "trade_date", F.to_date("minute_ts")
    )
    add_adjacent_prices = make_shift_transform(before=("price", -1), after=("price", 1))
    ticks = (
        Series.balanced(positive_quotes, keys, QUOTE_ORDER)
        .with_windows(
            add_adjacent_prices,
            before=1,
            after=1,
            running={"peak": RunningAggregate(F.max, F.col("price"))},
        )
        .frame()
    )
    open_price = F.max(F.when(F.col("before").isNull(), F.col("price")))
    close_price = F.max(F.when(F.col("after").isNull(), F.col("price")))
    tick_return = F.coalesce(simple_return("price", "before"), F.lit(0.0))
    return ticks.groupBy(*keys).agg(
        F.count("*").alias("quote_count"),
        simple_return(close_price, open_price).alias("day_return"),
        F.sqrt(F.sum(tick_return * tick_return)).alias("realized_vol"),
        F.max(1 - F.col("price") / F.col("peak")).alias("max_drawdown"),
    )


def estimate_tail_quantiles(returns: DataFrame) -> DataFrame:
    """Estimate each symbol's return quantiles, giving one-tick value at risk for both tails."""
    return returns.groupBy("symbol").agg(
        F.count("ret_1m").alias("return_count"),
        *approx_quantiles("ret_1m", TAIL_LEVELS),
    )


def count_value_at_risk_breaches(
    quotes: DataFrame, settings: ScoreSettings = DEFAULT_SETTINGS, level: float = 0.01
) -> DataFrame:
    """Count each symbol's value-at-risk (VaR) breaches at tail probability ``level``.

    VaR uses the previous quote's rolling volatility and assumes a normal distribution.
    ``excess_z`` is the number of standard errors by which breaches exceed their expected count.
    """

    def add_lagged_volatility(df: DataFrame, window: WindowSpec) -> DataFrame:
        volatility = {"vol": rolling_stddev(settings.vol_window)}
        df = with_rolling_statistics(
            add_return(df, window), window, "ret_1m", volatility
        )
        return df.withColumn("known_vol", F.lag("vol").over(window))

    is_breach = F.col("ret_1m") < NormalDist().inv_cdf(level) * F.col("known_vol")
    return_count = F.count("*")
    breach_count = F.count_if(is_breach)
    return (
        build_quote_series(quotes)
        .with_windows(add_lagged_volatility, before=settings.vol_window + 2)
        .frame()
        .where(F.col("ret_1m").isNotNull() & (F.col("known_vol") > 0))
        .groupBy("symbol")
        .agg(
            return_count.alias("return_count"),
            breach_count.alias("breach_count"),
            (breach_count / return_count).alias("breach_rate"),
            (
                (breach_count - level * return_count)
                / F.sqrt(level * (1 - level) * return_count)
            ).alias("excess_z"),
        )
    )


def build_time_of_day_profile(
    features: DataFrame, basket_members: DataFrame, extreme_z: float = 2.0
) -> DataFrame:
    """Compute median absolute return and extreme z-score share per basket and half hour of day."""
    keys = ["basket", "half_hour"]
    abs_returns = materialized(
        with_basket(features, basket_members).select(
            "basket",
            (minute_of_day("minute_ts") / 30).cast("int").alias("half_hour"),
            F.abs("ret_1m").alias("move"),
            (F.abs("zret_60m") >= extreme_z).alias("is_extreme"),
        )
    )
    extreme_shares = abs_returns.groupBy(*keys).agg(
        F.count("*").alias("return_count"),
        F.avg(F.col("is_extreme").cast("int")).alias("extreme_share"),
    )
    return extreme_shares.join(
        compute_exact_medians(abs_returns, keys, "move"), keys
    ).select(
        *keys,
        "return_count",
        F.col("median").alias("median_abs_return"),
        "extreme_share",
    )


def compute_ewma_volatility(quotes: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute each symbol's exponentially weighted volatility at the end of every minute.

    The variance is initialized to the first squared return, and each later return updates it to
    ``decay * variance + (1 - decay) * return ** 2``. Unrolled, this is a running sum of terms
    scaled by ``decay ** -position``. The scale would overflow, so the sum restarts in every chunk
    of returns, and each chunk's total is carried forward until its weight underflows to 0.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, not {decay}")
    chunk_size = math.ceil(math.log(_CHUNK_DECAY, decay))
    max_carry_chunks = math.ceil(math.log(_SMALLEST_DOUBLE, _CHUNK_DECAY))

    prices = build_quote_series(quotes).in_bounded_parts()

    def repartition_if_split(df: DataFrame, column: str) -> DataFrame:
        # If no symbol was split into blocks, reuse the partitioning from numbering the returns.
        return (
            df
            if prices.is_cut is None
            else df.repartition(prices.parts, "symbol", column)
        )

    index = F.col("position") - 1
    offset = index % chunk_size
    decay_factor = F.pow(F.lit(decay), offset)
    weight = F.when(index == 0, 1.0).otherwise(1 - decay)
    minute_terms = (
        build_numbered_series_returns(prices)
        .withColumn("chunk", F.floor(index / chunk_size))
        .transform(repartition_if_split, "chunk")
        .groupBy("symbol", "chunk", "minute_ts")
        .agg(
            F.sum(weight * F.col("ret_1m") * F.col("ret_1m") / decay_factor).alias(
                "terms"
            ),
            F.max("position").alias("position"),
        )
    )

    # Replicate each chunk's last row into the following chunks, where it sorts first.
    running_window = Window.partitionBy("symbol", "chunk").orderBy("position")
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    carry_chunks = F.when(offset == chunk_size - 1, max_carry_chunks).otherwise(0)
    carry_term = F.col("own") * F.pow(
        F.lit(decay), (F.col("ahead") - 1) * chunk_size + 1
    )
    carried_variance = F.sum(
        F.when(F.col("ahead") > 0, carry_term).otherwise(0.0)
    ).over(running_window)
    return (
        minute_terms.withColumn(
            "own", F.sum("terms").over(running_window) * decay_factor
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), carry_chunks)))
        .withColumn("chunk", F.col("chunk") + F.col("ahead"))
        .transform(repartition_if_split, "chunk")
        .withColumn("variance", F.col("own") + carried_variance * decay_factor)
        .where(F.col("ahead") == 0)
        .transform(repartition_if_split, "minute_ts")
        .groupBy("symbol", "minute_ts")
        .agg(
            F.sqrt(F.max_by("variance", "position")).alias("ewma_vol"),
            F.max("position").alias("return_count"),
        )
    )
