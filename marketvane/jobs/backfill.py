"""Rebuild the derived tables from the full quote history. Reruns overwrite earlier output."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketvane.frames import get_distinct_dates
from marketvane.operators.features import build_features, build_features_since
from marketvane.operators.quotes import filter_valid_quotes
from marketvane.operators.rescoring import compare_regimes
from marketvane.operators.scoring import contributions, score_minutes
from marketvane.settings import DEFAULT_SETTINGS, ScoreSettings
from marketvane.sources.store import Store
from marketvane.sources.table import Table, compute_input_tag, spans_many_days

# Tolerance for floating-point differences caused by summation order.
_FLOAT_TOLERANCE = 1e-11


def backfill(
    store: Store,
    quotes: DataFrame,
    universe: DataFrame,
    settings: ScoreSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild features, contributions and scores, each from the previous table.

    Returns the scores.
    """
    features = build_features(quotes, settings)
    features = store.features.replace(features, rebalance=spans_many_days(quotes))
    contribs = store.contributions.replace(
        contributions(features, universe), rebalance=False
    )
    return store.regime.replace(score_minutes(contribs, settings))


def load_history(store: Store, history: DataFrame) -> None:
    """Create the tables and idempotently append the valid rows of ``history``."""
    quotes = filter_valid_quotes(history)
    store.create().quotes.append(
        quotes, compute_input_tag(history), rebalance=spans_many_days(quotes)
    )


def bootstrap(
    store: Store,
    history: DataFrame,
    universe: DataFrame,
    settings: ScoreSettings = DEFAULT_SETTINGS,
) -> None:
    """Load ``history`` and derive the other tables from all stored quotes."""
    load_history(store, history)
    backfill(store, store.all_quotes(), universe, settings)


def restate(
    store: Store,
    quotes: DataFrame,
    universe: DataFrame,
    settings: ScoreSettings = DEFAULT_SETTINGS,
    since: datetime | None = None,
) -> DataFrame:
    """Recompute from ``quotes``, including late arrivals, and merge into all three derived tables.

    If ``since`` is set, only minutes from then on are recomputed, still with full-length windows.
    Only changed date partitions are rewritten. Returns a comparison of the old and new scores.
    """
    old_scores = store.regime.read()
    if since is None:
        features = build_features(quotes, settings)
    else:
        features = build_features_since(quotes, since, settings)
    restated = quotes if since is None else quotes.where(F.col("minute_ts") >= since)
    _overwrite_changed_days(
        store.features, features, since, rebalance=spans_many_days(restated)
    )
    contribs = contributions(store.features.read_since(since), universe)
    _overwrite_changed_days(store.contributions, contribs, since, rebalance=False)
    scores = score_minutes(store.contributions.read_since(since), settings)
    _overwrite_changed_days(store.regime, scores, since, rebalance=True)
    return compare_regimes(old_scores, store.regime.read(), "live")


def _overwrite_changed_days(
    table: Table, df: DataFrame, since: datetime | None, rebalance: bool
) -> None:
    """Replace rows from ``since`` onward with ``df``, rewriting only changed date partitions."""
    measures = [name for name, dtype in df.dtypes if dtype == "double"]
    dimensions = [name for name in df.columns if name not in measures]
    row_hash = F.hash(*dimensions, *map(F.isnull, measures))

    def summarize(input_df: DataFrame, alias: str) -> DataFrame:
        sums = F.array(*(F.sum(measure) for measure in measures)).alias("sums")
        return (
            input_df.groupBy("minute_ts")
            .agg(F.sum(row_hash).alias("identity"), sums)
            .alias(alias)
        )

    def is_close(old: Column, new: Column) -> Column:
        in_tolerance = F.abs(old - new) <= _FLOAT_TOLERANCE * (
            1 + F.least(F.abs(old), F.abs(new))
        )
        return old.eqNullSafe(new) | in_tolerance

    sums_match = F.array_min(F.zip_with("old.sums", "new.sums", is_close))
    is_unchanged = (F.col("old.identity") == F.col("new.identity")) & sums_match

    def find_changed_days(staged_df: DataFrame) -> list[date]:
        new_df = (
            staged_df if since is None else staged_df.where(F.col("minute_ts") >= since)
        )
        joined_df = summarize(table.read_since(since), "old").join(
            summarize(new_df, "new"), "minute_ts", "full"
        )
        return get_distinct_dates(joined_df.where(~is_unchanged.eqNullSafe(True)))

    if since is not None:
        first_day_df = table.read([since.astimezone(UTC).date()])
        df = df.unionByName(first_day_df.where(F.col("minute_ts") < since))
    table.replace_chosen_days(df, find_changed_days, rebalance)
