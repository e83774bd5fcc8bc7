"""Consume quote messages and store quotes, features, contributions and scores.

Each message is decoded once. All valid quotes are stored so that restatements can include late
arrivals. On-time quotes are also buffered in a state table and scored once their minute closes.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketvane import schemas
from marketvane.frames import from_micros, ensure_min_partitions, get_time_bounds
from marketvane.operators.features import build_features
from marketvane.operators.messages import (
    filter_valid,
    filter_rejected,
    decode_messages_for_caching,
)
from marketvane.operators.quotes import (
    filter_until,
    get_last_quotes,
    filter_on_time_quotes,
)
from marketvane.operators.scoring import contributions, score_minutes
from marketvane.scratch import temporarily_saved
from marketvane.settings import DEFAULT_SETTINGS, ScoreSettings
from marketvane.sources.store import Store
from marketvane.sources.table import spans_many_days
from marketvane.streaming.batches import BatchHandler, for_each_batch
from marketvane.streaming.clock import NO_GRACE
from marketvane.streaming.minutes import MINUTE, ClosedTicks


class FeatureWindows:
    """Rolling window state, persisted between batches as each symbol's most recent quotes.

    State is kept in a table because keyed operator state would route all of a hot symbol's ticks
    through one task. This also lets micro-batches use the same operators as a backfill. After a
    restart with longer windows, the windows fill up as new quotes arrive.
    """

    def __init__(self, store: Store, job_name: str, settings: ScoreSettings) -> None:
        self._tails = store.snapshot(f"state/{job_name}_tails", schemas.QUOTES)
        self._settings = settings
        self._covered: datetime | None = None

    def continue_from(
        self, quotes: DataFrame, processed_until: datetime | None
    ) -> None:
        """Load the state from quote history on first start or if it lags ``processed_until``.

        ``processed_until`` is the last minute handled by other jobs. Features are only produced
        for later minutes.
        """
        self._covered = processed_until
        if self._tails.folders():
            _, latest_minute = (
                get_time_bounds(self._tails.read()) if processed_until else (None, None)
            )
            if processed_until is None or (
                latest_minute is not None and latest_minute >= processed_until
            ):
                return
            quotes = filter_until(quotes, processed_until)
        self._tails.replace(get_last_quotes(quotes, self._settings.history_rows))

    def extend(self, ticks: DataFrame, tag: str) -> DataFrame:
        """Update the state with ticks from unprocessed minutes and return their features."""
        lookback_quotes = self._tails.read_before(tag)
        latest_minute = max(
            filter(None, [get_time_bounds(lookback_quotes)[1], self._covered]),
            default=None,
        )
        is_new = F.col("minute_ts") > latest_minute if latest_minute else F.lit(True)
        quotes = ticks.where(is_new).unionByName(lookback_quotes)
        self._tails.replace(get_last_quotes(quotes, self._settings.history_rows), tag)
        return build_features(quotes, self._settings).where(is_new)


def start_ingest(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each message exactly once to either the quotes table or the rejects table."""
    store.quotes.create()

    def write_batch(decoded_df: DataFrame, tag: str) -> None:
        _store_messages(decoded_df, store, tag)

    def decode_batch(batch_df: DataFrame) -> DataFrame:
        return decode_messages_for_caching(ensure_min_partitions(batch_df))

    return for_each_batch(
        messages, write_batch, store.checkpoint("ingest"), every, decode_batch
    )


def start_features(
    ticks: ClosedTicks,
    store: Store,
    settings: ScoreSettings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Append features for the ticks from ``build_closed_ticks`` without scoring them."""
    windows = FeatureWindows(store, "features", settings)

    def append_features(batch_df: DataFrame, tag: str) -> None:
        store.features.append(
            windows.extend(batch_df, tag), tag, rebalance=spans_many_days(batch_df)
        )

    return ticks.for_each_batch(append_features, store, "features", every)


def start_consumer(
    messages: DataFrame,
    clock: DataFrame,
    store: Store,
    universe: DataFrame,
    settings: ScoreSettings = DEFAULT_SETTINGS,
    *,
    every: str | None = None,
    grace: timedelta = NO_GRACE,
    history_until: datetime | None = None,
    score_after: datetime | None = None,
    on_scores: BatchHandler | None = None,
) -> StreamingQuery:
    """Store a message stream and score each minute once it ends and ``grace`` has elapsed.

    Event time advances on a quote from a later minute or a heartbeat from ``clock``. The first
    run initializes from the stored quotes and skips the minutes they cover. Every run skips
    minutes up to the later of the latest stored score and ``score_after``, and resumes its windows
    from there. ``history_until`` excludes future-dated rows from this initialization.

    ``on_scores(scores, tag)`` is called with each batch of new scores, and again with the same tag
    if the batch is retried.
    """
    end_date = history_until.astimezone(UTC).date() if history_until else date.max
    _, last_scored_minute = get_time_bounds(
        filter_until(store.regime.read_newest_day(end_date), history_until)
    )
    windows = FeatureWindows(store.create(), "scoring", settings)
    processed_until = max(filter(None, [last_scored_minute, score_after]), default=None)
    windows.continue_from(
        filter_until(store.quotes.read(), history_until), processed_until
    )
    open_ticks_table = store.snapshot("state/open_ticks", schemas.QUOTES)

    def decode_batch(batch_df: DataFrame) -> DataFrame:
        return decode_messages_for_caching(ensure_min_partitions(batch_df))

    def score_ticks(ticks: DataFrame, tag: str) -> None:
        features = store.features.append(windows.extend(ticks, tag), tag)
        contributions_df = contributions(features, universe)
        contributions_df = store.contributions.append(
            contributions_df, tag, rebalance=False
        )
        scores = store.regime.append(score_minutes(contributions_df, settings), tag)
        if on_scores is not None:
            on_scores(scores, tag)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        decoded_df = batch_df.where(~F.col("is_beat"))
        buffered_ticks = open_ticks_table.read_before(tag)
        has_messages, oldest_open_minute, max_event_time = _get_batch_status(
            batch_df, buffered_ticks
        )
        close_cutoff = max_event_time and max_event_time - MINUTE - grace
        has_closed_minutes = (
            oldest_open_minute is not None and oldest_open_minute <= close_cutoff
        )
        ticks = filter_on_time_quotes(filter_valid(decoded_df)).union(buffered_ticks)
        if has_messages:
            _store_messages(decoded_df, store, tag)
        if has_messages or has_closed_minutes:
            open_ticks_table.replace(
                ticks.where(F.col("minute_ts") > F.lit(close_cutoff)), tag
            )
        if has_closed_minutes:
            with temporarily_saved(
                store.spark, filter_until(ticks, close_cutoff).distinct()
            ) as closed_ticks:
                score_ticks(closed_ticks, tag)

    heartbeats = clock.withColumn("is_beat", F.lit(True))
    stream = messages.withColumn("is_beat", F.lit(False))
    stream = stream.unionByName(heartbeats, allowMissingColumns=True)
    return for_each_batch(
        stream, process_batch, store.checkpoint("consumer"), every, decode_batch
    )


def _get_batch_status(
    batch_df: DataFrame, buffered_ticks: DataFrame
) -> tuple[bool, datetime | None, datetime | None]:
    """Return whether the batch has messages, the oldest open minute and the latest event time."""
    ticks = (
        filter_on_time_quotes(filter_valid(batch_df))
        .union(buffered_ticks)
        .select("minute_ts")
    )
    combined_df = ticks.unionByName(
        batch_df.select("is_beat", "arrived_at"), allowMissingColumns=True
    )
    event_time = F.coalesce("minute_ts", F.when(F.col("is_beat"), F.col("arrived_at")))
    message_count, oldest_open_minute, max_event_time = combined_df.agg(
        F.count_if(~F.col("is_beat")),
        F.unix_micros(F.min("minute_ts")),
        F.unix_micros(F.max(event_time)),
    ).first()
    return (
        message_count > 0,
        from_micros(oldest_open_minute),
        from_micros(max_event_time),
    )


def _store_messages(decoded_df: DataFrame, store: Store, tag: str) -> None:
    store.message_rejects.append(filter_rejected(decoded_df), tag)
    store.quotes.append(filter_valid(decoded_df), tag)
