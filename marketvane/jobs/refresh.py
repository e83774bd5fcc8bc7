"""Incrementally refresh the derived tables. All jobs are append-only and idempotent.

The jobs bookmark each symbol's high-water mark and trailing quotes, so a run reads only the date
partitions that have received new rows since the previous run.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketvane import schemas
from marketvane.frames import get_distinct_dates, get_time_bounds
from marketvane.operators.features import (
    build_features,
    get_high_water_marks,
    filter_after_high_water_marks,
    get_new_quotes_with_tails,
)
from marketvane.operators.lookup import lookup
from marketvane.operators.quotes import filter_until
from marketvane.operators.scoring import contributions, score_minutes
from marketvane.scratch import checkpointed, materialized
from marketvane.settings import DEFAULT_SETTINGS, ScoreSettings
from marketvane.sources.store import Store
from marketvane.sources.table import Table


def refresh_features(
    store: Store,
    settings: ScoreSettings = DEFAULT_SETTINGS,
    quotes: DataFrame | None = None,
) -> DataFrame:
    """Append features after each symbol's high-water mark, using a short lookback of quotes.

    The lookback is time-based while windows are row-based, so windows are truncated after an
    overnight gap or for a thinly traded symbol. ``quotes`` defaults to the stored quotes up to now,
    since a future-dated quote would move the lookback past all others. Returns the appended rows.
    """
    watermarks = _update_watermarks(store.create())
    _, latest_ts = get_time_bounds(watermarks, "high_water_mark")
    start_ts = latest_ts and latest_ts - timedelta(minutes=settings.lookback_minutes)
    if quotes is None:
        quotes = filter_until(store.quotes.read_since(start_ts), datetime.now(UTC))
    elif start_ts is not None:
        quotes = quotes.where(F.col("minute_ts") >= start_ts)
    appended = store.features.append(
        filter_after_high_water_marks(build_features(quotes, settings), watermarks)
    )
    _update_watermarks(store)
    return appended


def refresh_features_exactly(
    store: Store,
    settings: ScoreSettings = DEFAULT_SETTINGS,
    until: datetime | None = None,
) -> DataFrame:
    """Like ``refresh_features``, but read enough history per symbol to fill its windows.

    Stored quotes dated after ``until`` are deferred to a later run.
    """
    num_rows = settings.history_rows
    bookmark = store.bookmark(
        f"last_{num_rows}_quotes", schemas.QUOTES, [store.quotes], store.features
    )
    quotes = bookmark.current_rows()
    watermarks = _update_watermarks(store.create())
    if not watermarks.isEmpty():
        quotes = materialized(get_new_quotes_with_tails(quotes, watermarks, num_rows))
    features = build_features(filter_until(quotes, until), settings)
    appended = store.features.append(
        filter_after_high_water_marks(features, watermarks)
    )
    bookmark.save(
        get_new_quotes_with_tails(quotes, _update_watermarks(store), num_rows)
    )
    return appended


def score_pending(
    store: Store, universe: DataFrame, settings: ScoreSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append contributions and a score for every unscored feature minute, regardless of age.

    Partial contributions from an interrupted run are completed without duplicates. Features that
    arrive after their minute was scored require a restatement. Returns the appended scores.
    """
    store.create()
    bookmark = store.bookmark(
        "scored", "minute_ts timestamp", [store.features], store.regime
    )
    minutes = checkpointed(bookmark.current_rows().distinct())
    pending = checkpointed(
        minutes.join(
            store.regime.read(get_distinct_dates(minutes)), "minute_ts", "anti"
        )
    )
    scores = store.regime.read([])
    if dates := get_distinct_dates(pending):
        pending_lookup = lookup(pending)

        def read_pending(table: Table) -> DataFrame:
            return table.read(dates).join(pending_lookup, "minute_ts", "semi")

        existing_keys = (
            read_pending(store.contributions).select("minute_ts", "symbol").distinct()
        )
        features = read_pending(store.features).join(
            lookup(existing_keys), existing_keys.columns, "anti"
        )
        store.contributions.append(contributions(features, universe))
        scores = store.regime.append(
            score_minutes(read_pending(store.contributions), settings)
        )
    bookmark.save(pending.limit(0))
    return scores


def catch_up(
    store: Store,
    universe: DataFrame,
    settings: ScoreSettings = DEFAULT_SETTINGS,
    until: datetime | None = None,
) -> DataFrame:
    """Refresh features with full-length windows, then score them. Returns the appended scores."""
    refresh_features_exactly(store, settings, until)
    return score_pending(store, universe, settings)


def score_latest(
    store: Store,
    universe: DataFrame,
    settings: ScoreSettings = DEFAULT_SETTINGS,
    features: DataFrame | None = None,
) -> DataFrame:
    """Append the contributions and score for the latest feature minute, if not already stored.

    ``features`` defaults to the stored features. Returns that minute's stored score with a
    ``feature_rows`` count.
    """
    if features is None:
        features = store.features.read_newest_day()
    _, latest_ts = get_time_bounds(features)
    if latest_ts is None:
        return store.regime.read([]).withColumn("feature_rows", F.lit(0).cast("long"))
    is_latest = F.col("minute_ts") == latest_ts
    features = features.where(is_latest)

    def read_latest(table: Table) -> DataFrame:
        return table.read([latest_ts.date()]).where(is_latest)

    if read_latest(store.contributions).isEmpty():
        store.contributions.append(contributions(features, universe))
    if read_latest(store.regime).isEmpty():
        store.regime.append(score_minutes(read_latest(store.contributions), settings))
    return read_latest(store.regime).withColumn(
        "feature_rows", features.groupBy().count().scalar()
    )


def _update_watermarks(store: Store) -> DataFrame:
    """Update the high-water mark bookmark and return each symbol's latest stored feature minute."""
    bookmark = store.bookmark(
        "marks", "symbol string, minute_ts timestamp", [store.features]
    )
    if bookmark.changed_days:
        bookmark.save(
            get_high_water_marks(bookmark.current_rows()).toDF("symbol", "minute_ts")
        )
    return bookmark.saved_rows().toDF("symbol", "high_water_mark")
