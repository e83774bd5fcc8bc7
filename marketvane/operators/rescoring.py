"""Rescoring with alternative settings, point-in-time weights or longer bars."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketvane.frames import create_empty_df
from marketvane.functions.numbers import zero_if_missing
from marketvane.operators.bars import get_closing_prices
from marketvane.operators.features import (
    compute_return_statistics,
    build_series_features,
)
from marketvane.operators.quotes import build_quote_series
from marketvane.operators.rolling import rolling_stddev, rolling_zscore
from marketvane.operators.scoring import regime_label, score_minutes
from marketvane.operators.series import Series, RunningAggregate
from marketvane.operators.universe import (
    compute_exposures,
    signed_weight,
    apply_exposure,
)
from marketvane.settings import DEFAULT_SETTINGS, ScoreSettings

_SWEEP_SCHEMA = "profile_name string, minute_ts timestamp, score double, label string, mean_vol double"
_PROFILES_PER_PASS = 8


def sweep_settings(
    quotes: DataFrame,
    universe: DataFrame,
    profiles: Iterable[tuple[str, ScoreSettings]],
) -> DataFrame:
    """Compute the per-minute score, label and mean volatility for each named profile.

    Several profiles share one pass over the quotes, and equal window lengths are computed once.
    """
    prices = build_quote_series(quotes)
    exposures = compute_exposures(universe)
    results = create_empty_df(quotes.sparkSession, StructType.fromDDL(_SWEEP_SCHEMA))
    for batch in batched(profiles, _PROFILES_PER_PASS):
        results = results.unionByName(_run_sweep_pass(prices, exposures, dict(batch)))
    return results


def _run_sweep_pass(
    prices: Series, exposures: DataFrame, profiles: dict[str, ScoreSettings]
) -> DataFrame:
    stddevs = {
        f"vol{s.vol_window}": rolling_stddev(s.vol_window) for s in profiles.values()
    }
    zscores = {f"z{s.z_window}": rolling_zscore(s.z_window) for s in profiles.values()}
    minute_stats = (
        compute_return_statistics(prices, stddevs | zscores)
        .join(exposures, "symbol", "left")
        .groupBy("minute_ts")
        .agg(
            *(F.avg(name).alias(name) for name in stddevs),
            *(
                zero_if_missing(F.sum(apply_exposure(name))).alias(name)
                for name in zscores
            ),
        )
    )
    results = [
        F.struct(
            F.lit(name).alias("profile_name"),
            "minute_ts",
            F.col(f"z{settings.z_window}").alias("score"),
            regime_label(F.col(f"z{settings.z_window}"), settings).alias("label"),
            F.col(f"vol{settings.vol_window}").alias("mean_vol"),
        )
        for name, settings in profiles.items()
    ]
    return minute_stats.select(F.inline(F.array(*results)))


def score_point_in_time(
    quotes: DataFrame,
    universe: DataFrame,
    changes: DataFrame,
    settings: ScoreSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score each minute with the weights as of its start, using ``universe`` before any change.

    Changes are unioned with the quotes and forward-filled, which avoids a range join and shares
    the quotes' shuffle. A change has a null ``ts``, so it sorts before the quotes of its minute.
    """
    weight_changes = changes.groupBy(
        F.col("name").alias("symbol"), F.col("effective_at").alias("minute_ts")
    ).agg(F.max_by(signed_weight(), "change_id").alias("edited"))
    is_change = F.col("edited").isNotNull()
    prices = (
        build_quote_series(quotes.unionByName(weight_changes, allowMissingColumns=True))
        .with_long_series_saved()
        .with_running(
            in_force=RunningAggregate(
                F.max, F.when(is_change, F.struct("minute_ts", "edited"))
            )
        )
        .where(~is_change)
    )
    contributions = (
        build_series_features(prices, settings)
        .join(compute_exposures(universe), "symbol", "left")
        .withColumn("exposure", F.coalesce("in_force.edited", "exposure"))
        .withColumn("contrib", apply_exposure("zret_60m"))
    )
    return score_minutes(contributions, settings)


def score_timeframes(
    quotes: DataFrame,
    universe: DataFrame,
    bar_lengths: Sequence[int] = (1, 5, 15),
    settings: ScoreSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score closing prices for each bar length (in minutes), so a symbol counts once per bar."""
    prices = build_quote_series(quotes).with_long_series_saved()
    contributions = (
        build_series_features(get_closing_prices(prices, bar_lengths), settings)
        .join(compute_exposures(universe), "symbol", "left")
        .withColumn("contrib", apply_exposure("zret_60m"))
    )
    return score_minutes(contributions, settings, by=("bar_minutes", "bar_ts"))


def compare_regimes(baseline: DataFrame, revised: DataFrame, prefix: str) -> DataFrame:
    """Full outer join two regime tables on ``minute_ts`` and flag label differences.

    The baseline's score and label are renamed with ``prefix``. Missing minutes yield nulls.
    """
    baseline = baseline.withColumnsRenamed(
        {name: f"{prefix}_{name}" for name in ("score", "label")}
    )
    label_changed = ~F.col("label").eqNullSafe(F.col(f"{prefix}_label"))
    return baseline.join(revised, "minute_ts", "full").withColumn(
        "label_changed", label_changed
    )
