"""Reports on regime history, basket performance and score attribution."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from marketvane.jobs.curves import extend_curves, get_published_curves_table
from marketvane.jobs.refresh import score_latest
from marketvane.jobs.reports import DASHBOARD_LOOKBACK, write_dashboard, write_ranking
from marketvane.operators import attribution, baskets, regimes
from marketvane.operators.features import build_latest_features
from marketvane.operators.scoring import score_quotes
from marketvane.plans.common import (
    Market,
    run_after_each_load,
    an_hour_before,
    with_appended_flag,
    open_store,
)


def regime_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: datetime | None = None,
    length: timedelta = DASHBOARD_LOOKBACK,
) -> DataFrame:
    """Report stored scores and basket curves over a lookback window (six hours by default).

    The store at ``store_dir`` is read as is. If omitted, a new store is populated from the history.
    """
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    if store_dir is None:
        store.regime.append(
            score_quotes(store.quotes.append(market.quotes), market.universe)
        )
    return write_dashboard(store, market.basket_members, as_of, length)


def contributions_latest(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Store and rank the latest minute's contributions."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    score_latest(store, market.universe, features=build_latest_features(market.quotes))
    return write_ranking(store)


def symbol_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each quoted symbol to its reporting basket."""
    market = Market(spark, data_dir)
    return baskets.assign_baskets(market.history, market.basket_members)


def basket_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-weighted mean return per basket and minute."""
    market = Market(spark, data_dir)
    return baskets.compute_anchored_returns(market.quotes, market.basket_members)


def basket_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket's cumulative return and running peak over the full history."""
    return baskets.build_curves_with_peaks(basket_returns(spark, data_dir))


def basket_curves_refresh(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Refresh the stored basket curves and flag the rows appended for the last hour's arrivals."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    loads = market.two_loads(an_hour_before)
    members = market.basket_members
    appended = run_after_each_load(store, loads, lambda: extend_curves(store, members))
    return with_appended_flag(
        baskets.growth_to_returns(get_published_curves_table(store).read()), appended
    )


def regime_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-neutral time spans to shade on a score chart."""
    return regimes.build_spans(Market(spark, data_dir).regime())


def regime_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive minutes of the same regime into episodes with length and score stats."""
    return regimes.find_episodes(Market(spark, data_dir).regime())


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minute-to-minute regime transition counts and probabilities."""
    return regimes.count_transitions(Market(spark, data_dir).regime())


def regime_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the end-of-day summary of scores and labels."""
    return regimes.build_daily_summary(Market(spark, data_dir).regime())


def regime_hysteresis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply hysteresis so that a label persists until the score crosses its exit threshold."""
    return regimes.with_hysteresis_label(Market(spark, data_dir).regime())


def class_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each minute's score by asset class."""
    market = Market(spark, data_dir)
    return attribution.attribute_to_classes(market.features(), market.universe)


def regime_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three symbols by absolute contribution at each regime change."""
    market = Market(spark, data_dir)
    return attribution.find_regime_change_drivers(market.features(), market.universe)


def regime_weight_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of the universe's total weight covered by each score."""
    market = Market(spark, data_dir)
    return attribution.compute_weight_coverage(market.features(), market.universe)


def symbol_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol, count the minutes whose label would change if it were excluded."""
    market = Market(spark, data_dir)
    return attribution.compute_leave_one_out_influence(
        market.features(), market.universe
    )
