"""Batch pipelines that compute features, contributions and scores from the quote history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketvane.jobs import refresh
from marketvane.jobs.backfill import backfill, bootstrap, load_history, restate
from marketvane.jobs.maintenance import reconcile_minutes
from marketvane.operators.features import (
    build_features,
    build_clock_window_features,
    build_latest_features,
)
from marketvane.operators.quality import drop_bad_ticks
from marketvane.operators.quotes import (
    filter_on_time_quotes,
    filter_valid_quotes,
    deduplicate_quotes,
)
from marketvane.operators.rescoring import (
    compare_regimes,
    score_timeframes,
    score_point_in_time,
    sweep_settings,
)
from marketvane.operators.scoring import contributions, score_quotes
from marketvane.operators.universe import iter_profiles
from marketvane.plans.common import (
    Market,
    run_after_each_load,
    an_hour_before,
    last_midnight,
    with_appended_flag,
    open_store,
)
from marketvane.scratch import materialized
from marketvane.settings import DEFAULT_SETTINGS, ScoreSettings


def features_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    settings: ScoreSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill returns, rolling volatility and rolling z-scores over each symbol's full history."""
    features = build_features(Market(spark, data_dir).quotes, settings)
    return open_store(spark, store_dir).features.replace(features)


def contributions_history(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write each tick's weighted, orientation-adjusted contribution to its minute's score."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    return store.contributions.replace(
        contributions(market.features(), market.universe)
    )


def regime_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    settings: ScoreSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild all derived tables and return each minute's score and label."""
    market = Market(spark, data_dir)
    return backfill(
        open_store(spark, store_dir), market.quotes, market.universe, settings
    )


def store_bootstrap(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Populate a store from the quote history and report each table's size and time bounds."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    bootstrap(store, market.history, market.universe)
    return store.summary()


def features_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    settings: ScoreSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append and return features for the latest day's arrivals using a lookback refresh."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    initial_load, _ = market.two_loads(last_midnight)
    refresh.refresh_features(store, settings, filter_valid_quotes(initial_load))
    return refresh.refresh_features(store, settings, market.quotes)


def features_refresh_exact(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    settings: ScoreSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append and return features for the latest day's arrivals using full-length windows."""
    loads = Market(spark, data_dir).two_loads(last_midnight)
    store = open_store(spark, store_dir)
    return run_after_each_load(
        store, loads, lambda: refresh.refresh_features_exactly(store, settings)
    )


def regime_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    settings: ScoreSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh and return all stored scores, flagging rows appended for the last hour's arrivals."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    catch_up = partial(refresh.catch_up, store, market.universe, settings)
    appended = run_after_each_load(store, market.two_loads(an_hour_before), catch_up)
    return with_appended_flag(store.regime.read(), appended)


def store_sql_tables(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Register a store's tables, restate them after an incremental load and reconcile in SQL."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    initial_load, incremental_load = market.two_loads(an_hour_before)
    bootstrap(store, initial_load, market.universe)
    load_history(store, incremental_load)
    restate(store, store.all_quotes(), market.universe)
    return reconcile_minutes(store)


def regime_latest(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Score the latest minute that has a return, and store the score and its contributions."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    return refresh.score_latest(
        store, market.universe, features=build_latest_features(market.quotes)
    )


def regime_restatement(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert scores recomputed with late quotes and compare them with the original live scores."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    if not store.regime.folders():
        on_time_quotes = materialized(
            deduplicate_quotes(filter_on_time_quotes(market.history))
        )
        store.regime.replace(score_quotes(on_time_quotes, market.universe))
    return restate(store, market.quotes, market.universe)


def features_clock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over time-based windows of 1, 15 and 60 minutes."""
    return build_clock_window_features(Market(spark, data_dir).quotes)


def settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the history under every settings profile."""
    market = Market(spark, data_dir)
    return sweep_settings(
        market.quotes, market.universe, iter_profiles(market.score_settings)
    )


def regime_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each minute using point-in-time weights and orientations."""
    market = Market(spark, data_dir)
    return score_point_in_time(market.quotes, market.universe, market.weight_changes)


def regime_by_timeframe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 1, 5 and 15-minute closing prices."""
    market = Market(spark, data_dir)
    return score_timeframes(market.quotes, market.universe)


def regime_without_bad_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the history without suspected bad ticks and compare against the raw quotes' scores."""
    market = Market(spark, data_dir)
    cleaned_scores = score_quotes(
        materialized(drop_bad_ticks(market.quotes)), market.universe
    )
    return compare_regimes(market.regime(), cleaned_scores, "raw")
