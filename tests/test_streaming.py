"""Tests for streaming output timing and consistency across restarts, crashes and micro-batches."""

import itertools
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from marketvane import ScoreSettings, Store, schemas
from marketvane.frames import create_local_df
from marketvane.jobs.backfill import bootstrap
from marketvane.operators.baskets import compute_anchored_returns, compound_returns
from marketvane.operators.features import build_features
from marketvane.operators.messages import encode_quotes
from marketvane.operators.scoring import contributions, score_quotes
from marketvane.plans import live
from marketvane.sources.topics import LATEST, FolderTopic
from marketvane.streaming import dashboard, feeds, minutes
from marketvane.streaming.batches import await_all
from marketvane.streaming.consumer import start_consumer, start_ingest
from marketvane.streaming.producer import start_producer
from marketvane.streaming.replay import replay
from tests.awkward_market import write_tables
from tests.compare import assert_same_rows
from tests.rows import MINUTES_PER_DAY, at, make_universe_df, values

SHORT_WINDOW_SETTINGS = ScoreSettings(z_window=2, vol_window=1)


def make_tick(
    symbol: str, minute: int, price: float = 1.0, arrives: float = 1
) -> tuple:
    """Build a quote row for ``minute``, received ``arrives`` seconds after the minute starts."""
    return at(minute), at(minute), symbol, float(price), at(minute, arrives)


class MicroBatchRunner:
    """Runs a streaming job one micro-batch at a time, restarting from its checkpoint for each."""

    def __init__(
        self, store: Store, start, schema: str = schemas.QUOTE_HISTORY
    ) -> None:
        self.store, self.start = store, start
        self.sources = {
            f"{store.root}/inbox": schema,
            f"{store.root}/clock": schemas.CLOCK,
        }
        for path in self.sources:
            Path(path).mkdir(parents=True)

    def deliver(self, *rows: tuple, clock: float | None = None) -> None:
        spark = self.store.spark
        heartbeats = [] if clock is None else [(at(clock),)]
        streams = []
        for (path, schema), data in zip(
            self.sources.items(), (rows, heartbeats), strict=True
        ):
            if data:
                create_local_df(spark, data, schema).coalesce(1).write.mode(
                    "append"
                ).parquet(path)
            streams.append(spark.readStream.schema(schema).parquet(path))
        await_all(self.start(*streams))

    def repeat_last_batch(self) -> None:
        """Restart as if the job had crashed just before committing its last micro-batch."""
        for first_commit in Path(self.store.root).glob("checkpoints/*/commits/0"):
            commits_dir = first_commit.parent
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink()
        self.deliver()


def as_messages(quotes):
    return encode_quotes(quotes, "test").selectExpr(
        "0L AS message_id", "arrived_at", "msg_key", "msg_value"
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """A store whose jobs use two state partitions to keep restarts fast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return Store(session, str(tmp_path / "store"))


@pytest.fixture
def universe(store):
    return make_universe_df(store.spark, A=(1, 1.0), B=(-1, 0.5))


def make_consumer_runner(store, universe, **options) -> MicroBatchRunner:
    def start(quotes, clock):
        return start_consumer(
            as_messages(quotes),
            clock,
            store,
            universe,
            SHORT_WINDOW_SETTINGS,
            **options,
        )

    return MicroBatchRunner(store, start)


def test_minute_closes_on_later_quote_or_heartbeat(store):
    runner = MicroBatchRunner(
        store,
        lambda *s: minutes.start_minute_counts(minutes.build_closed_ticks(*s), store),
    )

    def read_closed_minutes():
        return sorted(
            values(minutes.minute_counts(store).read(), "minute_ts", "tick_count")
        )

    runner.deliver(clock=0)
    runner.deliver(make_tick("A", 0), make_tick("A", 0, arrives=2), clock=0.99)
    assert read_closed_minutes() == []
    runner.deliver(make_tick("B", 0, arrives=59.999999), make_tick("A", 1, arrives=0))
    assert read_closed_minutes() == [(at(0), 2)]
    runner.deliver(
        make_tick("LATE", 0, arrives=60),
        make_tick("FUTURE", MINUTES_PER_DAY, arrives=-(MINUTES_PER_DAY - 1) * 60),
    )
    runner.deliver(make_tick("B", 1), clock=2)
    runner.deliver(clock=3)
    assert read_closed_minutes() == [(at(0), 2), (at(1), 2)]


def test_minute_is_emitted_on_first_quote_for_a_later_minute(store):
    runner = MicroBatchRunner(
        store, lambda quotes, clock: minutes.start_minute_release(quotes, clock, store)
    )
    runner.deliver(
        make_tick("A", 0, 1),
        make_tick("A", 0, 2, arrives=70),
        make_tick("A", 1, arrives=20),
    )
    runner.deliver(
        make_tick("TIED", 0, arrives=80), make_tick("DROPPED", 0, arrives=81)
    )
    runner.repeat_last_batch()
    runner.deliver(make_tick("A", 0, 3, arrives=82), clock=MINUTES_PER_DAY)
    assert sorted(values(minutes.released_minutes(store).read(), "*")) == [
        (at(0), "A", 2, 2.0, at(1, 20)),
        (at(0), "TIED", 1, 1.0, at(1, 20)),
    ]


def test_consumer_matches_backfill_across_restarts_and_retries(store, universe):
    on_time = [
        make_tick("A", minute, 10 + minute**2 % 7)
        for minute in (0, 1, 2, 3, 4, MINUTES_PER_DAY, MINUTES_PER_DAY + 1)
    ]
    on_time += [
        make_tick("B", minute, 20 - minute % 7)
        for minute in (0, 1, MINUTES_PER_DAY + 1)
    ]
    on_time.sort()
    duplicate_or_late = [
        make_tick("A", 4, 12, arrives=30),
        make_tick("B", 2, 99, arrives=200),
    ]

    runner = make_consumer_runner(store, universe)
    runner.deliver(*on_time[:1])
    runner.deliver(*on_time[1:7], *duplicate_or_late)
    runner.repeat_last_batch()
    runner.deliver(*on_time[7:], clock=2 * MINUTES_PER_DAY)

    quotes = create_local_df(store.spark, on_time, schemas.QUOTE_HISTORY)
    features = build_features(quotes, SHORT_WINDOW_SETTINGS)
    assert store.quotes.read().count() == len(on_time) + len(duplicate_or_late)
    assert_same_rows(store.features.read(), features)
    assert_same_rows(store.contributions.read(), contributions(features, universe))
    assert_same_rows(
        store.regime.read(), score_quotes(quotes, universe, SHORT_WINDOW_SETTINGS)
    )


def test_crash_between_table_writes_recovers_exactly_once(store, universe, monkeypatch):
    def crash(*_, **__):
        raise OSError("disk gone")

    runner = make_consumer_runner(store, universe)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk gone"
    ):
        patch.setattr(store.contributions, "append", crash)
        runner.deliver(
            make_tick("A", 0, 1), make_tick("A", 1, 2), make_tick("A", 2, 3), clock=3
        )
    assert store.regime.read().isEmpty()

    runner.deliver()
    row_counts = dict(values(store.summary(), "table_name", "row_count"))
    assert row_counts == {"quotes": 3, "features": 2, "regime_contribs": 2, "regime": 2}


def test_replay_delivers_each_input_once_across_failures_and_reruns(store):
    ticks = [make_tick("A", minute, arrives=70) for minute in range(9)]
    df = create_local_df(store.spark, ticks, schemas.QUOTE_HISTORY)
    start_counter = itertools.count(1)

    def start(quotes, _):
        if next(start_counter) == 2:
            raise OSError("stopped")
        return feeds.start_late_quotes(quotes, store)

    with pytest.raises(OSError, match="stopped"):
        replay(df, f"{store.root}/replay", start)
    assert 0 < store.quotes.read().count() < 9
    for _ in range(2):
        replay(df, f"{store.root}/replay", start)
        assert store.quotes.read().count() == 9

    next_day_df = create_local_df(
        store.spark, [make_tick("A", MINUTES_PER_DAY)], schemas.QUOTE_HISTORY
    )
    replay(next_day_df, f"{store.root}/replay", start)
    assert store.quotes.read().count() == 10


def test_scoring_resumes_from_stored_quotes_and_ignores_future_ones(store, universe):
    history = [
        make_tick("A", 0, 1),
        make_tick("A", 1, 2),
        make_tick("A", 400 * MINUTES_PER_DAY, 50),
    ]
    store.quotes.append(create_local_df(store.spark, history, schemas.QUOTE_HISTORY))
    emitted_labels = []

    def record_labels(scores, _):
        emitted_labels.extend(values(scores, "minute_ts", "label"))

    runner = make_consumer_runner(
        store, universe, history_until=at(2), on_scores=record_labels
    )
    runner.deliver(make_tick("A", 1, 7), make_tick("A", 2, 3), clock=3)
    assert values(store.features.read(), "minute_ts", "ret_1m") == [(at(2), 0.5)]
    assert emitted_labels == [(at(2), "RISK_OFF")]


def test_consumer_resumes_after_backfill_of_newer_quotes(store, universe):
    ticks = [make_tick("A", minute, 10 + minute**2 % 7) for minute in range(8)]
    quotes = create_local_df(store.spark, ticks, schemas.QUOTE_HISTORY)
    runner = make_consumer_runner(store, universe)
    runner.deliver(*ticks[:3])
    bootstrap(
        store,
        create_local_df(store.spark, ticks[3:7], schemas.QUOTE_HISTORY),
        universe,
        SHORT_WINDOW_SETTINGS,
    )
    runner.deliver(*ticks[6:], clock=8)
    assert_same_rows(
        store.features.read(), build_features(quotes, SHORT_WINDOW_SETTINGS)
    )
    assert_same_rows(
        store.regime.read(), score_quotes(quotes, universe, SHORT_WINDOW_SETTINGS)
    )


def test_each_minute_in_a_batch_is_reported_once_in_order(store, universe):
    lines = []
    runner = make_consumer_runner(
        store, universe, on_scores=dashboard.make_score_reporter(store, lines.append)
    )
    runner.deliver(
        make_tick("A", 3, 1),
        make_tick("A", 0, 1),
        make_tick("A", 2, 2),
        make_tick("A", 1, 1),
        clock=4,
    )
    runner.repeat_last_batch()
    assert lines == [
        "[regime] 2024-01-02 10:01:00 score=0.000 label=NEUTRAL",
        "[regime] 2024-01-02 10:02:00 score=0.707 label=RISK_ON",
        "[regime] 2024-01-02 10:03:00 score=-0.873 label=RISK_OFF",
    ]


def test_tailing_skips_existing_messages_and_resumes_from_checkpoint(store, tmp_path):
    topic = FolderTopic(store.spark, str(tmp_path / "topic"), LATEST)
    data_dir = write_tables(tmp_path, {})

    def publish_and_score(*minute_offsets: int) -> list:
        rows = [make_tick("A", minute, 1 + minute) for minute in minute_offsets]
        topic.publish(
            as_messages(create_local_df(store.spark, rows, schemas.QUOTE_HISTORY))
        )
        regime = live.live_topic_tail(
            store.spark, data_dir, store_dir=store.root, topic=topic
        )
        return sorted(values(regime, "minute_ts"))

    assert publish_and_score(0, 1) == []
    assert publish_and_score(2, 3) == [at(3)]
    assert publish_and_score(4) == [at(3), at(4)]
    assert store.quotes.read().count() == 3


def test_folder_topic_delivers_quotes_exactly_once_from_producer_to_store(
    store, universe
):
    topic = FolderTopic(store.spark, f"{store.root}/topic")
    runner = MicroBatchRunner(
        store, lambda r, _: start_producer(r, universe, topic, store), schemas.RESPONSES
    )
    await_all(start_ingest(topic.stream(), store))
    runner.deliver((1, at(0), "A", 200, '{"price": 1}'), (2, at(0), "B", 500, ""))
    runner.repeat_last_batch()
    runner.deliver((3, at(1), "A", 200, '{"price": 2}'))
    await_all(start_ingest(topic.stream(), store))
    assert sorted(values(store.quotes.read(), "price")) == [1, 2]
    assert values(store.response_rejects.read(), "http_status", "body") == [(500, "")]


def test_alerts_persist_previous_label_across_batches(store, universe):
    def start(quotes, clock):
        return dashboard.start_alerts(
            minutes.build_closed_ticks(quotes, clock),
            store,
            universe,
            SHORT_WINDOW_SETTINGS,
        )

    runner = MicroBatchRunner(store, start)
    runner.deliver(
        make_tick("A", 0, 1), make_tick("A", 1, 1), make_tick("A", 2, 2), clock=3
    )
    runner.deliver(
        make_tick("A", MINUTES_PER_DAY, 8),
        make_tick("A", MINUTES_PER_DAY + 1, 4),
        clock=MINUTES_PER_DAY + 2,
    )
    runner.repeat_last_batch()
    alerts = dashboard.regime_alerts(store).read()
    assert sorted(values(alerts, "minute_ts", "previous_label", "label")) == [
        (at(2), "NEUTRAL", "RISK_ON"),
        (at(MINUTES_PER_DAY + 1), "RISK_ON", "RISK_OFF"),
    ]


def test_alerts_buffer_only_the_open_minute_between_batches(store, universe):
    runner = MicroBatchRunner(
        store,
        lambda *s: dashboard.start_alerts(
            minutes.build_closed_ticks(*s), store, universe
        ),
    )
    runner.deliver(*(make_tick("A", minute, 1 + minute) for minute in (0, 1, 2, 3, 3)))
    assert not Path(store.checkpoint("alerts"), "state").exists()
    buffered_ticks = store.snapshot("state/alerts_open_ticks", schemas.QUOTES).read()
    assert values(buffered_ticks, "minute_ts", "price") == [(at(3), 4)]


def test_grace_period_delays_close_and_closed_minute_never_reopens(store):
    def start(quotes, clock):
        return minutes.start_minute_counts(
            minutes.build_closed_ticks(quotes, clock, minutes.MINUTE / 2), store
        )

    runner = MicroBatchRunner(store, start)
    runner.deliver(make_tick("A", 0), clock=1.25)
    runner.deliver(make_tick("A", 0, arrives=2), make_tick("B", 0), clock=1.5)
    runner.repeat_last_batch()
    runner.deliver(make_tick("C", 0), make_tick("C", 1), clock=3)
    counts = values(minutes.minute_counts(store).read(), "minute_ts", "tick_count")
    assert sorted(counts) == [(at(0), 2), (at(1), 1)]


def test_curves_persist_anchor_prices_and_levels_across_batches(store):
    members = create_local_df(store.spark, [("A", "risk_on")], schemas.BASKET_MEMBERS)
    batches = [
        [make_tick("A", 0, 1), make_tick("B", 0, 5)],
        [make_tick("A", 1, 2), make_tick("A", 2, 3)],
        [make_tick("A", 3, -6), make_tick("B", 3, 7), make_tick("B", 4, 14)],
    ]
    runner = MicroBatchRunner(
        store,
        lambda *s: dashboard.start_curves(
            minutes.build_closed_ticks(*s), store, members
        ),
    )
    for batch, clock in zip(batches, (1, 3, 5), strict=True):
        runner.deliver(*batch, clock=clock)
    runner.repeat_last_batch()
    quotes = create_local_df(store.spark, sum(batches, []), schemas.QUOTE_HISTORY)
    expected = compound_returns(compute_anchored_returns(quotes, members))
    assert_same_rows(dashboard.get_live_curves_table(store).read(), expected)


def test_late_quote_watermark_depends_only_on_earlier_arrivals(store):
    runner = MicroBatchRunner(
        store, lambda quotes, _: feeds.start_late_quotes(quotes, store)
    )
    runner.deliver(make_tick("A", 2), make_tick("A", 5, arrives=0))
    runner.deliver(
        make_tick("A", 2, arrives=180),
        make_tick("A", 3, arrives=120),
        make_tick("A", 4, arrives=61),
    )
    runner.repeat_last_batch()
    late_rows = values(
        feeds.late_quotes(store).read(), "minute_ts", "minutes_late", "past_mark"
    )
    assert sorted(late_rows) == [(at(2), 3, False), (at(3), 2, True), (at(4), 1, False)]
    assert store.quotes.read().count() == 5


def test_deduplication_keeps_first_arrival_across_batches_and_months(store):
    def start(quotes, clock):
        messages = encode_quotes(quotes, "test").select(
            "message_id", "arrived_at", "msg_value"
        )
        return feeds.start_deduplication(messages, clock, store)

    runner = MicroBatchRunner(
        store, start, f"message_id bigint, {schemas.QUOTE_HISTORY}"
    )
    runner.deliver((9, *make_tick("A", 0)))
    runner.deliver((5, *make_tick("A", 0)), (1, *make_tick("A", 0, arrives=2)), clock=1)
    runner.repeat_last_batch()
    delay_seconds = 90 * MINUTES_PER_DAY * 60
    runner.deliver(
        (2, *make_tick("A", 0, 1, delay_seconds)),
        (3, *make_tick("a", 0, 1, delay_seconds)),
        clock=91 * MINUTES_PER_DAY,
    )
    assert sorted(values(feeds.distinct_quotes(store).read(), "message_id")) == [3, 5]


def test_latest_prices_ignore_late_and_future_quotes(store):
    runner = MicroBatchRunner(
        store, lambda quotes, _: feeds.start_latest_prices(as_messages(quotes), store)
    )
    runner.deliver(make_tick("A", 1, 10), make_tick("B", 1, 20))
    runner.deliver(
        make_tick("A", 0, 11, arrives=150),
        make_tick("A", 9, 12, arrives=-1),
        make_tick("B", 2, 19),
    )
    runner.repeat_last_batch()
    assert dict(values(feeds.latest_prices(store).read(), "symbol", "price")) == {
        "A": 10,
        "B": 19,
    }


def test_sessions_are_merged_without_sorting_before_the_shuffle(store, capsys):
    queries = []

    def start(quotes, clock):
        queries.append(feeds.start_sessions(quotes, clock, store))
        return queries[-1]

    runner = MicroBatchRunner(store, start)
    runner.deliver(*(make_tick("A", minute) for minute in range(0, 61, 5)), clock=70)
    runner.deliver(make_tick("A", 70, arrives=0))
    sessions = feeds.feed_sessions(store).read()
    assert values(sessions, "*") == [("A", at(0, 1), at(60, 1), 13)]
    queries[-1].explain()
    later_stages, _, first_stage = capsys.readouterr().out.rpartition("Exchange")
    assert "MergingSessions" in later_stages and "Sort" not in first_stage


def test_gap_of_exactly_five_minutes_does_not_close_session(store):
    runner = MicroBatchRunner(
        store, lambda quotes, clock: feeds.start_sessions(quotes, clock, store)
    )

    def read_closed_sessions():
        return sorted(
            values(feeds.feed_sessions(store).read(), "last_arrival", "quote_count")
        )

    runner.deliver(make_tick("A", 0, arrives=0), clock=5)
    runner.deliver(
        make_tick("A", 5, arrives=0), make_tick("A", 10, arrives=0.000001), clock=11
    )
    assert read_closed_sessions() == [(at(5), 2)]
    runner.deliver(clock=16)
    assert read_closed_sessions() == [(at(5), 2), (at(10, 0.000001), 1)]
