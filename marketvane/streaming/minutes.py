"""Minute window finalization: buffer quotes until their window closes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketvane import schemas
from marketvane.frames import estimate_num_partitions, get_time_bounds
from marketvane.functions.times import minutes
from marketvane.operators.lookup import lookup
from marketvane.operators.quotes import (
    QUOTE_COLUMNS,
    is_future_dated,
    is_valid_quote,
    filter_on_time_quotes,
)
from marketvane.operators.series import Series, RunningAggregate
from marketvane.scratch import temporarily_saved
from marketvane.session import get_shuffle_partitions
from marketvane.sources.store import Store
from marketvane.sources.table import Table, spans_many_days
from marketvane.streaming.batches import (
    BatchHandler,
    for_each_batch,
    for_each_uncached_batch,
)
from marketvane.streaming.clock import NO_GRACE

MINUTE = timedelta(minutes=1)


@dataclass(frozen=True)
class ClosedTicks:
    """A stream of quotes and heartbeats whose minute windows close ``delay`` behind the latest event.

    Only quotes in open windows are carried to the next batch, in a state table. Keyed operator state
    would store, look up and evict every quote, even those whose window closes in the same batch.
    """

    stream: DataFrame
    delay: timedelta

    def for_each_batch(
        self,
        handler: BatchHandler,
        store: Store,
        job_name: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``handler(ticks, tag)`` for each micro-batch with closed ticks."""
        open_ticks_state = store.snapshot(
            f"state/{job_name}_open_ticks", schemas.QUOTES
        )
        minute_ts = F.col("minute_ts")
        is_quote = F.col("symbol").isNotNull()

        def emit_closed_ticks(batch_df: DataFrame, tag: str) -> None:
            buffered_df = open_ticks_state.read_before(tag)
            if previous_max_ts := get_time_bounds(buffered_df)[1]:
                batch_df = batch_df.where(
                    minute_ts > previous_max_ts - self.delay
                ).unionByName(buffered_df)
            num_partitions = get_shuffle_partitions(batch_df.sparkSession)
            deduplicated_df = batch_df.repartition(
                num_partitions, "symbol", "minute_ts", "ts"
            ).distinct()
            with temporarily_saved(store.spark, deduplicated_df) as events_df:
                _, max_ts = get_time_bounds(events_df)
                if max_ts is None:
                    return
                is_open = minute_ts > max_ts - self.delay
                # Also retain the latest heartbeat so the next batch knows which windows are closed.
                open_ticks_state.replace(
                    events_df.where((is_quote & is_open) | (minute_ts == max_ts)), tag
                )
                closed_df = events_df.where(is_quote & ~is_open)
                if not closed_df.isEmpty():
                    handler(closed_df, tag)

        return for_each_uncached_batch(
            self.stream, emit_closed_ticks, store.checkpoint(job_name), every
        )


def build_closed_ticks(
    quotes: DataFrame, clock: DataFrame, grace: timedelta = NO_GRACE
) -> ClosedTicks:
    """Build a stream that emits each minute's deduplicated on-time quotes in one batch on close.

    A quote or heartbeat from a later minute closes the window. ``grace`` keeps it open longer for
    sources that deliver rows slightly out of arrival order. Deduplication partitions by symbol and
    timestamp, so a hot symbol is spread across all partitions.
    """
    heartbeats_df = clock.select(F.col("arrived_at").alias("minute_ts"))
    stream = filter_on_time_quotes(quotes).unionByName(
        heartbeats_df, allowMissingColumns=True
    )
    return ClosedTicks(stream, MINUTE + grace)


def minute_counts(store: Store) -> Table:
    """Return the output table of ``start_minute_counts``."""
    schema = "minute_ts timestamp, tick_count bigint, symbol_count bigint, closed_at timestamp"
    return store.table("minute_counts", schema)


def start_minute_counts(
    ticks: ClosedTicks, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends per-minute tick and symbol counts from ``build_closed_ticks``."""

    def append_counts(batch_df: DataFrame, tag: str) -> None:
        counts_df = batch_df.groupBy("minute_ts").agg(
            F.count("*").alias("tick_count"),
            F.count_distinct("symbol").alias("symbol_count"),
            (F.col("minute_ts") + minutes(1)).alias("closed_at"),
        )
        minute_counts(store).append(counts_df, tag)

    return ticks.for_each_batch(append_counts, store, "minute_counts", every)


def released_minutes(store: Store) -> Table:
    """Return the output table of ``start_minute_release``."""
    schema = (
        "minute_ts timestamp, symbol string, tick_count bigint, last_price double, "
        "closed_at timestamp"
    )
    return store.table("released_minutes", schema)


def start_minute_release(
    quotes: DataFrame, clock: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that closes each minute when the first quote for any later minute arrives.

    Quotes that arrive up to that cutoff are included, even after their minute has ended. A watermark
    only advances between batches and cannot enforce this cutoff, so quotes in open windows are
    buffered in a state table and filtered by arrival time. A minute is emitted once the input or
    the clock has passed its closing time, since more rows could tie with that time until then.
    """
    open_ticks_state = store.snapshot("state/open_minutes", schemas.QUOTE_HISTORY)

    def release_closed_minutes(batch_df: DataFrame, tag: str) -> None:
        _, latest_arrival = get_time_bounds(batch_df, "arrived_at")
        ticks = batch_df.where(is_valid_quote() & ~is_future_dated())
        ticks = ticks.unionByName(open_ticks_state.read_before(tag))
        with temporarily_saved(
            store.spark, _compute_closing_times(ticks)
        ) as closing_times_df:
            closed_at = F.col("closed_at")
            accepted_df = ticks.join(lookup(closing_times_df), "minute_ts").where(
                closed_at.isNull() | (F.col("arrived_at") <= closed_at)
            )
            released_df = (
                accepted_df.where(closed_at < latest_arrival)
                .select(*QUOTE_COLUMNS, closed_at)
                .repartition(estimate_num_partitions(ticks), "minute_ts", "symbol")
                .distinct()
                .groupBy("minute_ts", "symbol", closed_at)
                .agg(
                    F.count("*").alias("tick_count"),
                    F.max(F.struct("ts", "price"))["price"].alias("last_price"),
                )
            )
            released_minutes(store).append(
                released_df, tag, rebalance=spans_many_days(closing_times_df)
            )
            open_ticks_state.replace(
                accepted_df.where(closed_at.isNull() | (closed_at >= latest_arrival)),
                tag,
            )

    stream = quotes.unionByName(clock, allowMissingColumns=True)
    return for_each_batch(
        stream, release_closed_minutes, store.checkpoint("minute_release"), every
    )


def _compute_closing_times(ticks: DataFrame) -> DataFrame:
    """Return, for each minute, the earliest arrival among all later minutes (null for the latest)."""
    first_arrivals_df = ticks.groupBy("minute_ts").agg(
        F.min("arrived_at").alias("first_arrival")
    )
    earliest_arrival = RunningAggregate(F.min, F.col("first_arrival"), inclusive=False)
    closing_times = Series.by_calendar(
        first_arrivals_df, newest_first=True
    ).with_running(closed_at=earliest_arrival)
    return closing_times.frame().select("minute_ts", "closed_at")
