"""The streaming jobs, run over stored inputs in the order in which they arrived."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketvane.frames import get_time_bounds
from marketvane.jobs.backfill import load_history
from marketvane.plans.common import Market, open_store
from marketvane.settings import DEFAULT_SETTINGS, ScoreSettings
from marketvane.sources.store import Store
from marketvane.sources.table import compute_input_tag
from marketvane.sources.topics import LATEST, FolderTopic, Topic
from marketvane.streaming import dashboard, feeds, minutes
from marketvane.streaming.batches import await_all, stop_query_gracefully
from marketvane.streaming.clock import (
    WATERMARK_STEP,
    ManualClock,
    await_heartbeat,
    wall_clock,
)
from marketvane.streaming.consumer import start_consumer, start_features
from marketvane.streaming.producer import start_producer
from marketvane.streaming.replay import replay


def live_regime(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    settings: ScoreSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the consumer over the topic's backlog, and return each closed minute's score."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    return _consume(market.read("quote_messages"), store, market.universe, settings)


def live_regime_resume(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Run the consumer on a store that holds the history, and return the new minutes' scores."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    load_history(store, market.history)
    _, newest = get_time_bounds(market.quotes)
    _consume(market.read("quote_messages"), store, market.universe, score_after=newest)
    return store.regime.read_since(newest and newest + timedelta.resolution)


def responses_to_regime(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Run the producer and then the consumer: from landed responses to minute scores."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    topic = FolderTopic(spark, f"{store.root}/topic")
    await_all(
        start_producer(
            market.stream("provider_responses"), market.universe, topic, store
        )
    )
    clock = ManualClock(spark, f"{store.root}/clock")
    if last := get_time_bounds(market.read("provider_responses"), "fetched_at")[1]:
        clock.move_past(last, minutes.MINUTE)
    await_all(start_consumer(topic.stream(), clock.stream(), store, market.universe))
    return store.regime.read()


def live_topic_tail(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Attach the consumer to a topic until the real clock has closed every minute that is over.

    It joins at the topic's start position, or resumes from the one saved in ``store_dir``. Without
    a ``topic`` it joins a folder at its end, and the message table is published there.
    ``python -m marketvane consume`` does the same without end.
    """
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    source = topic or FolderTopic(spark, f"{store.root}/topic", LATEST)
    messages = source.stream(store.topic_position)
    if topic is None:
        backlog = market.read("quote_messages")
        source.publish(backlog, compute_input_tag(backlog))
    clock = wall_clock(spark)
    consumer = start_consumer(
        messages, clock, store, market.universe, every="2 seconds"
    )
    try:
        await_heartbeat(consumer)
    finally:
        stop_query_gracefully(consumer)
    return store.regime.read()


def topic_regime_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    topic_dir: str | None = None,
    start: str = LATEST,
    settings: ScoreSettings = DEFAULT_SETTINGS,
    emit: Callable[[str], object] | None = None,
) -> DataFrame:
    """Join a topic on the newest day of its messages, and emit a line for every minute scored.

    The consumer stops once around the middle of that day, and then resumes from its position.
    """
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    topic = FolderTopic(spark, topic_dir or f"{store.root}/topic", start)
    clock = ManualClock(spark, f"{store.root}/clock")
    messages = market.read("quote_messages")
    announce = dashboard.make_score_reporter(store, emit)
    _, last = get_time_bounds(messages, "arrived_at")
    is_earlier = F.col("arrived_at") < F.date_trunc("day", F.lit(last))
    first, _ = get_time_bounds(messages.where(~is_earlier), "arrived_at")
    if first is None:
        return dashboard.regime_lines(store).read()
    tag = compute_input_tag(messages)
    topic.publish(messages.where(is_earlier), f"{tag}-earlier")
    joined = topic.stream(store.topic_position), clock.stream()

    def catch_up() -> None:
        await_all(
            start_consumer(
                *joined, store, market.universe, settings, on_scores=announce
            )
        )

    is_meanwhile = F.col("arrived_at") > first + (last - first) / 2
    topic.publish(messages.where(~is_earlier & ~is_meanwhile), f"{tag}-attached")
    catch_up()
    topic.publish(messages.where(is_meanwhile), f"{tag}-meanwhile")
    clock.move_past(last, minutes.MINUTE)
    catch_up()
    return dashboard.regime_lines(store).read().orderBy("minute_ts")


def stream_minute_close(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Release each minute, for all symbols at once, when a later minute's quote arrives."""
    history = Market(spark, data_dir).history
    store = open_store(spark, store_dir)
    start = partial(minutes.start_minute_release, store=store)
    replay(history, _get_replay_dir(store, "release"), start, WATERMARK_STEP)
    return minutes.released_minutes(store).read()


def stream_idle_close(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Close minutes by the clock, so that the last one before a silence still comes out."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    _replay_closed_ticks(market.history, minutes.start_minute_counts, store)
    return minutes.minute_counts(store).read()


def stream_features(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Extend every symbol's rolling features as minutes close."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    _replay_closed_ticks(market.history, start_features, store)
    return store.features.read()


def stream_regime_alerts(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Raise an alert whenever the live label changes."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    _replay_closed_ticks(market.history, dashboard.start_alerts, store, market.universe)
    return dashboard.regime_alerts(store).read()


def stream_basket_curves(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Extend the compounded basket curves as minutes close."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    _replay_closed_ticks(
        market.history, dashboard.start_curves, store, market.basket_members
    )
    return dashboard.get_live_curves_table(store).read()


def stream_late_quotes(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Store every quote, and report the late ones on a side output."""
    history = Market(spark, data_dir).history
    store = open_store(spark, store_dir)
    replay(
        history,
        _get_replay_dir(store, "late"),
        lambda rows, _: feeds.start_late_quotes(rows, store),
    )
    return feeds.late_quotes(store).read()


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Turn the at-least-once message stream into one that holds each quote once."""
    backlog = Market(spark, data_dir).read("quote_messages")
    store = open_store(spark, store_dir)
    start = partial(feeds.start_deduplication, store=store)
    replay(backlog, _get_replay_dir(store, "deduplication"), start, WATERMARK_STEP)
    return feeds.distinct_quotes(store).read()


def stream_latest_prices(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Maintain each symbol's current price from the message stream."""
    store = open_store(spark, store_dir)
    await_all(
        feeds.start_latest_prices(
            Market(spark, data_dir).stream("quote_messages"), store
        )
    )
    return feeds.latest_prices(store).read()


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Track when each symbol's feed is alive, as sessions that end after five silent minutes."""
    history = Market(spark, data_dir).history
    store = open_store(spark, store_dir)
    arrivals = history.select("symbol", "arrived_at")
    start = partial(feeds.start_sessions, store=store)
    replay(arrivals, _get_replay_dir(store, "sessions"), start, WATERMARK_STEP)
    return feeds.feed_sessions(store).read().union(feeds.read_open_sessions(store))


def _get_replay_dir(store: Store, job: str) -> str:
    return f"{store.root}/replays/{job}"


def _consume(
    backlog: DataFrame,
    store: Store,
    universe: DataFrame,
    settings: ScoreSettings = DEFAULT_SETTINGS,
    score_after: datetime | None = None,
) -> DataFrame:
    def start(messages: DataFrame, clock: DataFrame) -> StreamingQuery:
        return start_consumer(
            messages, clock, store, universe, settings, score_after=score_after
        )

    replay(backlog, _get_replay_dir(store, "consumer"), start)
    return store.regime.read()


def _replay_closed_ticks(
    history: DataFrame,
    job: Callable[..., StreamingQuery],
    store: Store,
    *inputs: DataFrame,
) -> None:
    """Replay ``history`` to ``job(closed ticks, store, *inputs)``."""

    def start(quotes: DataFrame, clock: DataFrame) -> StreamingQuery:
        return job(minutes.build_closed_ticks(quotes, clock), store, *inputs)

    replay(history, _get_replay_dir(store, job.__name__.removeprefix("start_")), start)
