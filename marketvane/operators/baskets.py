"""Equal-weighted returns and cumulative return curves for the three report baskets.

Every tick has equal weight; the universe's weights and orientations are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketvane.frames import get_time_bounds
from marketvane.functions.numbers import simple_return
from marketvane.operators.lookup import lookup
from marketvane.operators.quotes import build_quote_series
from marketvane.operators.series import Series, RunningAggregate
from marketvane.scratch import checkpointed

RISK_BASKET = "risk_on"
DEFENSIVE_BASKET = "risk_off"
OTHER_BASKET = "fx"
BASKETS = (RISK_BASKET, DEFENSIVE_BASKET, OTHER_BASKET)

# Drawdowns within this tolerance are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-10


def with_basket(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add each symbol's ``basket``. Risk takes precedence over defensive; the default is ``fx``."""
    membership = members.groupBy("symbol").agg(
        F.bool_or(F.col("basket") == RISK_BASKET).alias("_risk")
    )
    basket = (
        F.when(F.col("_risk"), RISK_BASKET)
        .when(~F.col("_risk"), DEFENSIVE_BASKET)
        .otherwise(OTHER_BASKET)
    )
    return (
        df.join(lookup(membership), "symbol", "left")
        .withColumn("basket", basket)
        .drop("_risk")
    )


def assign_baskets(quotes: DataFrame, members: DataFrame) -> DataFrame:
    """Assign a basket to each distinct quoted symbol."""
    return with_basket(quotes.select("symbol").dropna().distinct(), members)


def aggregate_basket_returns(
    returns: DataFrame, members: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute the sum and count of each basket's ``ret_1m`` per group."""
    aggregates = []
    for basket in BASKETS:
        basket_return = F.when(F.col("basket") == basket, F.col("ret_1m"))
        aggregates += [
            F.sum(basket_return).alias(f"sum_{basket}"),
            F.count(basket_return).alias(f"count_{basket}"),
        ]
    return with_basket(returns, members).groupBy(*group_keys).agg(*aggregates)


def compute_return_sums(quotes: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate basket returns by end minute and start minute (``previous_minute``).

    Grouping by the start minute lets one pass over the quotes be reused for any anchor.
    """
    lagged_quotes = build_quote_series(quotes).with_shifted(
        previous_price=("price", -1), previous_minute=("minute_ts", -1)
    )
    returns = lagged_quotes.frame().withColumn(
        "ret_1m", simple_return("price", "previous_price")
    )
    return aggregate_basket_returns(returns, members, ["minute_ts", "previous_minute"])


def get_first_return_minute(return_sums: DataFrame) -> datetime | None:
    """Return the earliest minute in which any basket has a return."""
    return get_time_bounds(
        return_sums.where(F.greatest(*(f"count_{basket}" for basket in BASKETS)) > 0)
    )[0]


def compute_mean_returns(
    return_sums: DataFrame, anchor: datetime | None = None
) -> DataFrame:
    """Compute each basket's mean return per minute, or null if it has no returns.

    If ``anchor`` is given, quotes before that minute are ignored.
    """
    starts_in_range = F.lit(True)
    if anchor is not None:
        return_sums = return_sums.where(F.col("minute_ts") >= anchor)
        starts_in_range = F.col("previous_minute") >= anchor
    means = []
    for basket in BASKETS:
        total = F.sum(F.when(starts_in_range, F.col(f"sum_{basket}")))
        count = F.sum(F.when(starts_in_range, F.col(f"count_{basket}")))
        means.append(F.try_divide(total, count).alias(f"ret_{basket}"))
    return return_sums.groupBy("minute_ts").agg(*means)


def compute_anchored_returns(quotes: DataFrame, members: DataFrame) -> DataFrame:
    """Compute mean basket returns from the first minute with a return, where all curves start."""
    return_sums = checkpointed(compute_return_sums(quotes, members))
    anchor = get_first_return_minute(return_sums)
    return (
        compute_mean_returns(return_sums, anchor)
        if anchor
        else compute_mean_returns(return_sums).limit(0)
    )


def to_growth_factors(returns: DataFrame) -> DataFrame:
    """Convert basket returns to growth factors (1 + return), treating null returns as 0."""
    factors = [
        (1 + F.coalesce(f"ret_{b}", F.lit(0.0))).alias(f"growth_{b}") for b in BASKETS
    ]
    return returns.select("minute_ts", *factors)


def compute_cumulative_growth(factors: DataFrame) -> DataFrame:
    """Compute the running product of each basket's growth factors."""
    products = {
        f"growth_{b}": RunningAggregate(F.product, F.col(f"growth_{b}"))
        for b in BASKETS
    }
    return Series.by_calendar(factors).with_running(**products).frame()


def with_total_returns(growth: DataFrame) -> DataFrame:
    """Add each basket's total return (growth factor - 1)."""
    return growth.withColumns({f"ret_{b}": F.col(f"growth_{b}") - 1 for b in BASKETS})


def growth_to_returns(growth: DataFrame) -> DataFrame:
    """Convert growth factors back to returns."""
    return with_total_returns(growth).select(
        "minute_ts", *(f"ret_{b}" for b in BASKETS)
    )


def compound_returns(returns: DataFrame) -> DataFrame:
    """Compound each basket's per-minute returns into cumulative returns."""
    return growth_to_returns(compute_cumulative_growth(to_growth_factors(returns)))


def build_curves_with_peaks(returns: DataFrame) -> DataFrame:
    """Build one row per minute and basket with its cumulative return and running peak."""
    wide_curves = compound_returns(returns).toDF("minute_ts", *BASKETS)
    curves = checkpointed(
        wide_curves.unpivot("minute_ts", list(BASKETS), "basket", "cum_return")
    )
    peak = RunningAggregate(F.max, F.greatest("cum_return", F.lit(0.0)))
    return Series.by_calendar(curves, ["basket"]).with_running(peak_return=peak).frame()


def find_drawdowns(curves: DataFrame, min_depth: float = 0.001) -> DataFrame:
    """Find drawdowns of at least ``min_depth`` in the output of ``build_curves_with_peaks``."""
    depth = 1 - (1 + F.col("cum_return")) / (1 + F.col("peak_return"))
    in_drawdown = depth > _ROUNDING_TOLERANCE
    # Gaps and islands: a drawdown's rows and its recovery row share the same count of prior peaks.
    prior_peak_count = RunningAggregate(
        F.sum, (~in_drawdown).cast("long"), inclusive=False
    )
    drawdown_minute = F.when(in_drawdown, F.col("minute_ts"))
    return (
        Series.by_calendar(checkpointed(curves), ["basket"])
        .with_running(peaks=prior_peak_count)
        .frame()
        .groupBy("basket", F.coalesce("peaks", F.lit(0)).alias("spell"))
        .agg(
            F.min(drawdown_minute).alias("first_minute"),
            F.max(drawdown_minute).alias("last_minute"),
            F.count(drawdown_minute).alias("minute_count"),
            F.max(depth).alias("depth"),
            F.bool_or(~in_drawdown).alias("recovered"),
        )
        .where(F.col("depth") >= min_depth)
        .drop("spell")
    )
