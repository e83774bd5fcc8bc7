"""Feed monitoring jobs: late quotes, deduplication, latest prices and sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketvane import schemas
from marketvane.frames import get_distinct_dates, ensure_min_partitions, get_time_bounds
from marketvane.functions.times import minutes_between, quarter_hour_number
from marketvane.operators.lookup import lookup
from marketvane.operators.messages import filter_valid, decode_messages
from marketvane.operators.quotes import (
    QUOTE_COLUMNS,
    is_future_dated,
    is_late,
    is_valid_quote,
    get_last_quotes,
)
from marketvane.operators.series import Series, RunningAggregate
from marketvane.scratch import materialized
from marketvane.sources.files import FileSystem
from marketvane.sources.store import Store
from marketvane.sources.table import SnapshotTable, Table, spans_many_days
from marketvane.streaming.batches import for_each_batch
from marketvane.streaming.clock import NO_GRACE, WATERMARK_STEP, with_heartbeats

SESSION_GAP = timedelta(minutes=5)


def late_quotes(store: Store) -> Table:
    """Return the side output table of ``start_late_quotes``."""
    schema = f"{schemas.QUOTE_HISTORY}, minutes_late bigint, past_mark boolean"
    return store.table("late_quotes", schema, "arrived_at")


def start_late_quotes(
    quotes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Store all valid quotes and report those that arrive after their minute has ended.

    A late quote is flagged ``past_mark`` if it advances its symbol's high-water mark, meaning no
    equally recent quote arrived before it and it could still extend the series.
    """
    schema = "symbol string, minute_ts timestamp, arrived_at timestamp"
    high_water_marks = store.snapshot("state/arrival_marks", schema)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        store.quotes.append(batch_df, tag, rebalance=spans_many_days(batch_df))
        combined_df = batch_df.unionByName(
            high_water_marks.read_before(tag), allowMissingColumns=True
        )

        # A symbol's high-water mark is its latest minute, with ties broken by earliest arrival.
        rank_key = F.struct(
            "minute_ts", (-F.unix_micros("arrived_at")).alias("earliness")
        )
        arrivals = Series.balanced(combined_df, ["symbol"], ["arrived_at", "minute_ts"])
        running_max_df = arrivals.with_running(
            record=RunningAggregate(F.max, rank_key)
        ).frame()
        late_df = running_max_df.where(is_valid_quote() & is_late())
        lateness_columns = {
            "minutes_late": minutes_between("minute_ts", "arrived_at"),
            "past_mark": F.col("record") == rank_key,
        }
        late_quotes(store).append(late_df.withColumns(lateness_columns), tag)

        # The next batch may tie with this batch's last arrivals, so track their mark separately.
        _, last_arrival = get_time_bounds(batch_df, "arrived_at")
        max_exprs = [F.max(name).alias(name) for name in ("minute_ts", "arrived_at")]
        high_water_marks.replace(
            combined_df.groupBy("symbol", F.col("arrived_at") == last_arrival).agg(
                *max_exprs
            ),
            tag,
        )

    return for_each_batch(
        quotes.where(is_valid_quote()),
        process_batch,
        store.checkpoint("late_quotes"),
        every,
    )


def distinct_quotes(store: Store) -> Table:
    """Return the output table of ``start_deduplication``."""
    schema = f"message_id bigint, arrived_at timestamp, {schemas.QUOTES}"
    return store.table("distinct_quotes", schema)


def start_deduplication(
    messages: DataFrame,
    clock: DataFrame,
    store: Store,
    every: str | None = None,
    grace: timedelta = NO_GRACE,
) -> StreamingQuery:
    """Append the first occurrence of each quote, dropping duplicates however late they arrive.

    Operator state only deduplicates quotes with the same arrival time. Other duplicates are
    removed by an anti-join against the output table, reading only the dates present in the batch.
    """
    table = distinct_quotes(store)
    quotes = filter_valid(decode_messages(messages)).select(*table.schema.names)
    quotes = quotes.withColumn("step", F.date_trunc("millisecond", "arrived_at"))
    arrivals = (
        with_heartbeats(quotes, clock, "step", WATERMARK_STEP + grace)
        .groupBy("step", "arrived_at", *QUOTE_COLUMNS)
        .agg(F.min("message_id").alias("message_id"))
        .where(F.col("message_id").isNotNull())
    )

    def append_new_quotes(batch_df: DataFrame, tag: str) -> None:
        first_arrival = F.min(F.struct("arrived_at", "message_id")).alias("first")
        deduplicated_df = (
            batch_df.groupBy(*QUOTE_COLUMNS)
            .agg(first_arrival)
            .select(*QUOTE_COLUMNS, "first.*")
        )
        batch_minutes = lookup(batch_df.select("minute_ts").distinct())
        existing_df = table.read(get_distinct_dates(batch_df)).join(
            batch_minutes, "minute_ts", "left_semi"
        )
        table.append(
            deduplicated_df.join(existing_df, list(QUOTE_COLUMNS), "left_anti"), tag
        )

    return for_each_batch(
        arrivals, append_new_quotes, store.checkpoint("deduplication"), every
    )


def latest_prices(store: Store) -> SnapshotTable:
    """Return the snapshot table maintained by ``start_latest_prices``."""
    schema = "symbol string, ts timestamp, minute_ts timestamp, price double"
    return store.snapshot("latest_prices", schema)


def start_latest_prices(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each symbol's latest quote, skipping future-dated ones that would block updates."""
    table = latest_prices(store)

    def extract_latest_quotes(batch_df: DataFrame) -> DataFrame:
        quotes = filter_valid(decode_messages(ensure_min_partitions(batch_df))).where(
            ~is_future_dated()
        )
        return get_last_quotes(quotes.select(*QUOTE_COLUMNS), 1)

    def upsert(quotes: DataFrame, tag: str) -> None:
        table.replace(get_last_quotes(quotes.unionByName(table.read()), 1), tag)

    return for_each_batch(
        messages,
        upsert,
        store.checkpoint("latest_prices"),
        every,
        extract_latest_quotes,
    )


def feed_sessions(store: Store) -> Table:
    """Return the output table of ``start_sessions``."""
    schema = "symbol string, first_arrival timestamp, last_arrival timestamp, quote_count bigint"
    return store.table("feed_sessions", schema, "last_arrival")


def start_sessions(
    quotes: DataFrame,
    clock: DataFrame,
    store: Store,
    silence: timedelta = SESSION_GAP,
    every: str | None = None,
    grace: timedelta = NO_GRACE,
) -> StreamingQuery:
    """Sessionize arrivals by symbol, appending each session once inactivity exceeds ``silence``."""
    arrivals = quotes.select("symbol", "arrived_at").dropna()
    # Merge adjacent arrivals in small time buckets, so no task sorts a full scan or hot symbol.
    arrivals = arrivals.repartition("symbol", quarter_hour_number("arrived_at"))
    session_window = F.session_window(
        "arrived_at", f"{silence // WATERMARK_STEP} milliseconds"
    )
    sessions = (
        with_heartbeats(arrivals, clock, "arrived_at", WATERMARK_STEP + grace)
        .groupBy("symbol", session_window)
        .agg(
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            F.count("symbol").alias("quote_count"),
        )
        .where(F.col("quote_count") > 0)
    )
    table = feed_sessions(store)
    return for_each_batch(sessions, table.append, store.checkpoint("sessions"), every)


def read_open_sessions(store: Store) -> DataFrame:
    """Read the sessions that are still open from the ``start_sessions`` state store."""
    sessions_table = feed_sessions(store)
    checkpoint = store.checkpoint("sessions")
    if not FileSystem(store.spark, checkpoint).names(f"{checkpoint}/commits"):
        return sessions_table.read([])
    state_df = store.spark.read.format("statestore").load(checkpoint).select("value.*")
    sessions = state_df.drop("session_window").toDF(*sessions_table.schema.names)
    return materialized(sessions.where(F.col("quote_count") > 0))
