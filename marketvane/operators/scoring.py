"""Compute contributions, per-minute scores and regime labels from z-scores.

A contribution is z-score * orientation * weight, and a minute's score is the sum of its
contributions. Weights are never rescaled for symbols that are missing from a minute.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketvane.frames import get_time_bounds
from marketvane.functions.numbers import nan_to_null, zero_if_missing
from marketvane.operators.features import build_features
from marketvane.operators.series import Series, row_count
from marketvane.operators.universe import build_symbol_lookup
from marketvane.settings import DEFAULT_SETTINGS, ScoreSettings

RISK_ON = "RISK_ON"
NEUTRAL = "NEUTRAL"
RISK_OFF = "RISK_OFF"
LABELS = (RISK_ON, NEUTRAL, RISK_OFF)


def regime_label(score: Column, settings: ScoreSettings = DEFAULT_SETTINGS) -> Column:
    """Map a score to a regime label using the configured thresholds."""
    return (
        F.when(score >= settings.hi_threshold, RISK_ON)
        .when(score <= settings.lo_threshold, RISK_OFF)
        .otherwise(NEUTRAL)
    )


def contribution() -> Column:
    """Return a row's score contribution, which is null without a z-score, even at weight 0."""
    orientation = F.coalesce("orientation", F.lit(0))
    return nan_to_null(F.col("zret_60m") * orientation * zero_if_missing("weight"))


def contributions(features: DataFrame, universe: DataFrame) -> DataFrame:
    """Compute a contribution per feature row and universe entry; unmatched symbols get weight 0."""
    weight_lookup = build_symbol_lookup(universe, "orientation", "weight")
    weighted_df = features.join(weight_lookup, "symbol", "left")
    return weighted_df.select("minute_ts", "symbol", contribution().alias("contrib"))


def score_minutes(
    contribs: DataFrame,
    settings: ScoreSettings = DEFAULT_SETTINGS,
    by: tuple[str, ...] = ("minute_ts",),
) -> DataFrame:
    """Compute each minute's score and label. The score is 0 if all contributions are null."""
    scores = contribs.groupBy(*by).agg(zero_if_missing(F.sum("contrib")).alias("score"))
    return scores.withColumn("label", regime_label(F.col("score"), settings))


def score_quotes(
    quotes: DataFrame, universe: DataFrame, settings: ScoreSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the score and label for every minute with at least one non-null return."""
    return score_minutes(
        contributions(build_features(quotes, settings), universe), settings
    )


def filter_latest_minute(df: DataFrame) -> DataFrame:
    """Filter to the latest minute across all symbols, using a literal for predicate pushdown."""
    _, latest_minute = get_time_bounds(df)
    return df.where(F.col("minute_ts") == F.lit(latest_minute))


def filter_recent(df: DataFrame, as_of: datetime, lookback: timedelta) -> DataFrame:
    """Filter to rows between ``as_of - lookback`` and ``as_of``, inclusive."""
    return df.where(F.col("minute_ts").between(as_of - lookback, as_of))


def rank_contributions(contribs: DataFrame) -> DataFrame:
    """Rank contributions in descending order with nulls last, breaking ties by symbol."""
    sortable_df = contribs.withColumns(
        {"is_missing": F.col("contrib").isNull(), "descending": 0.0 - F.col("contrib")}
    )
    series = Series.balanced(sortable_df, [], ["is_missing", "descending", "symbol"])
    ranked_df = series.with_running(place=row_count()).frame()
    return ranked_df.select(
        F.col("place").cast("int"), "minute_ts", "symbol", "contrib"
    )
