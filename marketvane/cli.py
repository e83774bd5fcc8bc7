"""The command line: one sub-command per job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketvane import schemas
from marketvane.jobs import backfill, curves, maintenance, refresh, reports
from marketvane.operators.messages import encode_quotes
from marketvane.plans.catalog import discover_plans
from marketvane.plans.ingestion import REPLAY_PROVIDER
from marketvane.session import build_session
from marketvane.settings import DEFAULT_SETTINGS, ScoreSettings
from marketvane.sources.config_file import Config, read_config
from marketvane.sources.store import Store
from marketvane.sources.topics import (
    DEFAULT_TOPIC,
    EARLIEST,
    LATEST,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from marketvane.streaming.batches import await_all
from marketvane.streaming.clock import wall_clock
from marketvane.streaming.consumer import start_consumer
from marketvane.streaming.dashboard import make_score_reporter
from marketvane.streaming.producer import DEFAULT_PROVIDER, start_producer

_FORMATS = ("parquet", "orc", "json", "csv")
_MAX_DISPLAY_ROWS = 50


class Job:
    """What the options of a command stand for."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.now = datetime.now(UTC)

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.options.store)

    @cached_property
    def config(self) -> Config:
        return read_config(self.spark, self.options.config)

    @property
    def settings(self) -> ScoreSettings:
        given = {name: getattr(self.options, name) for name in asdict(DEFAULT_SETTINGS)}
        return replace(
            self.config.settings, **{k: v for k, v in given.items() if v is not None}
        )

    @property
    def topic(self) -> Topic:
        start = getattr(self.options, "start", LATEST)
        if self.options.topic_dir:
            return FolderTopic(self.spark, self.options.topic_dir, start)
        return KafkaTopic(self.spark, self.options.servers, self.options.topic, start)

    def so_far(self, quotes: DataFrame) -> DataFrame:
        """``quotes`` without future-dated ones, which would pass for the newest minute."""
        return quotes.where(F.col("minute_ts") <= self.now)


def _produce(job: Job) -> None:
    """Turn landed provider responses into quote messages."""
    options = job.options
    responses = job.spark.readStream.load(
        options.responses, options.format, schemas.RESPONSES
    )
    universe, topic = job.config.universe, job.topic
    await_all(
        start_producer(
            responses, universe, topic, job.store, options.provider, options.every
        )
    )


def _consume(job: Job) -> None:
    """Store and score quote messages, and print each minute as the real clock closes it."""
    consumer = start_consumer(
        job.topic.stream(job.store.topic_position),
        wall_clock(job.spark),
        job.store,
        job.config.universe,
        job.settings,
        every=job.options.every,
        grace=timedelta(seconds=job.options.grace_seconds),
        history_until=job.now,
        on_scores=make_score_reporter(job.store, partial(print, flush=True)),
    )
    await_all(consumer)


def _republish(job: Job) -> None:
    """Publish the stored quotes as messages again."""
    job.topic.publish(encode_quotes(job.store.quotes.read(), REPLAY_PROVIDER))


def _bootstrap(job: Job) -> DataFrame:
    """Create a store and fill all its tables from a quote history."""
    path = job.options.history
    kind = job.options.format
    history = job.spark.read.load(
        path, kind, schemas.QUOTES, header=True, enforceSchema=False
    )
    backfill.bootstrap(job.store, history, job.config.universe, job.settings)
    return job.store.summary()


def _backfill(job: Job) -> DataFrame:
    """Rebuild features, contributions and scores from the stored quotes."""
    quotes = job.so_far(job.store.all_quotes())
    backfill.backfill(job.store, quotes, job.config.universe, job.settings)
    return job.store.summary()


def _refresh(job: Job) -> DataFrame:
    """Append the features of new quotes, then score every minute that has no score yet."""
    if job.options.quick:
        refresh.refresh_features(job.store, job.settings)
    else:
        refresh.refresh_features_exactly(job.store, job.settings, job.now)
    return refresh.score_pending(job.store, job.config.universe, job.settings).orderBy(
        "minute_ts"
    )


def _curves(job: Job) -> DataFrame:
    """Extend the stored basket curves by the minutes that have been quoted since."""
    return curves.extend_curves(job.store, job.config.basket_members, job.now).orderBy(
        "minute_ts"
    )


def _restate(job: Job) -> DataFrame:
    """Rescore with late quotes included, and list the minutes whose label changed."""
    quotes = job.so_far(job.store.all_quotes())
    universe = job.config.universe
    compared = backfill.restate(
        job.store, quotes, universe, job.settings, job.options.since
    )
    return compared.where("label_changed").orderBy("minute_ts")


def _dashboard(job: Job) -> DataFrame:
    """Report recent scores beside the basket curves."""
    length = timedelta(hours=job.options.hours)
    return reports.write_dashboard(
        job.store, job.config.basket_members, job.options.as_of, length
    )


def _contributions(job: Job) -> DataFrame:
    """Rank the contributions to the newest score."""
    return reports.write_ranking(job.store)


def _compact(job: Job) -> DataFrame:
    """Rewrite the days with newly appended quotes, without unusable rows and redeliveries."""
    quotes = job.store.quotes
    quarantine = job.store.table("unusable_quotes", schemas.QUOTES)
    untidy = quotes.read(quotes.appended_days())
    return maintenance.compact_quotes(untidy, quotes, quarantine).orderBy("trade_date")


def _retain(job: Job) -> DataFrame:
    """Archive old quotes, keeping the newest days and each symbol's tail."""
    quotes = job.store.quotes.read()
    maintenance.archive_old_quotes(
        job.store, quotes, job.options.days, job.settings, job.now
    )
    return job.store.summary()


def _summary(job: Job) -> DataFrame:
    """Report the size and time bounds of each core table."""
    return job.store.summary()


def _check(job: Job) -> DataFrame:
    """Count the minutes on which the core tables disagree, day by day."""
    return maintenance.check_store(job.store).orderBy("trade_date")


def _sql(job: Job) -> DataFrame:
    """Query quotes, features, regime_contribs and regime in Spark SQL."""
    return job.store.register().spark.sql(job.options.statement)


def _run(job: Job) -> DataFrame:
    """Run one of the ready-made plans over a data folder."""
    plan = discover_plans()[job.options.plan]
    writes = "store_dir" in inspect.signature(plan).parameters
    return plan(
        job.spark,
        job.options.data,
        **({"store_dir": job.options.store} if writes else {}),
    )


def _utc_time(text: str) -> datetime:
    time = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all sub-commands."""
    store, config, topic, trigger, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    store.add_argument("--store", required=True, help="the store's folder")
    config.add_argument(
        "--config", required=True, help="YAML file of instruments and settings"
    )
    for name, default in asdict(DEFAULT_SETTINGS).items():
        flag = f"--{name.replace('_', '-')}"
        config.add_argument(
            flag, type=type(default), help="overrides the file's setting"
        )
    place = topic.add_mutually_exclusive_group(required=True)
    place.add_argument("--servers", help="Kafka bootstrap servers")
    place.add_argument("--topic-dir", help="a folder standing in for the topic")
    topic.add_argument("--topic", default=DEFAULT_TOPIC, help="the Kafka topic")
    trigger.add_argument(
        "--every", help="keep running at this interval, such as '10 seconds'"
    )
    result.add_argument(
        "--output", help="write the result to this new folder, not to the screen"
    )
    result.add_argument("--output-format", choices=_FORMATS, default="parquet")

    parser = argparse.ArgumentParser(
        prog="marketvane", description="Market-regime analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        added = commands.add_parser(
            name, parents=shared, help=purpose, description=purpose
        )
        added.set_defaults(action=action)
        return added

    produce = command(_produce, store, config, topic, trigger)
    produce.add_argument(
        "--responses", required=True, help="the folder where responses land"
    )
    produce.add_argument(
        "--format", choices=["parquet", "orc", "json"], default="parquet"
    )
    produce.add_argument(
        "--provider", default=DEFAULT_PROVIDER, help="the messages' provider tag"
    )
    consume = command(_consume, store, config, topic, trigger)
    consume.add_argument(
        "--start",
        choices=[EARLIEST, LATEST],
        default=LATEST,
        help="where to join a topic at first",
    )
    consume.add_argument(
        "--grace-seconds",
        type=float,
        default=5,
        help="how long a minute stays open after its end",
    )
    command(_republish, store, topic)
    bootstrap = command(_bootstrap, store, config, result)
    bootstrap.add_argument("--history", required=True, help="the quotes to load")
    bootstrap.add_argument("--format", choices=_FORMATS, default="parquet")
    command(_backfill, store, config, result)
    command(_refresh, store, config, result).add_argument(
        "--quick",
        action="store_true",
        help="read only a short look-back; windows may be cut short",
    )
    command(_curves, store, config, result)
    command(_restate, store, config, result).add_argument(
        "--since", type=_utc_time, help="the first minute to rescore; default: all"
    )
    dashboard = command(_dashboard, store, config, result)
    dashboard.add_argument(
        "--as-of", type=_utc_time, help="ISO time or 'now'; default: last score"
    )
    dashboard.add_argument(
        "--hours", type=float, default=6, help="the length of the view"
    )
    command(_contributions, store, result)
    command(_compact, store, result)
    command(_retain, store, config, result).add_argument(
        "--days", type=int, default=2, help="calendar days to keep"
    )
    command(_summary, store, result)
    command(_check, store, result)
    command(_sql, store, result).add_argument(
        "statement", help="such as 'SELECT * FROM regime'"
    )
    run = command(_run, result)
    run.add_argument(
        "plan", choices=sorted(discover_plans()), metavar="PLAN", help="%(choices)s"
    )
    run.add_argument("--data", required=True, help="the folder of input tables")
    run.add_argument("--store", help="where a plan that writes tables puts them")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command, then show or write its result."""
    options = build_parser().parse_args(arguments)
    result = options.action(Job(build_session(), options))
    if result is None:
        return
    if options.output:
        result.write.save(options.output, options.output_format, header=True)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
