"""Helpers for running batch operators on streaming micro-batches."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketvane.scratch import temporarily_saved

BatchHandler = Callable[[DataFrame, str], object]


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: str | None = None,
    preprocess: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler(rows, tag)`` for each non-empty micro-batch.

    Each batch is materialized in the shared directory after the optional ``preprocess`` step. The
    source and stateful operators therefore run once, even if ``handler`` triggers several actions
    or executors are lost.

    The tag is stable across retries and changes with a new checkpoint, so table writes that use it
    happen exactly once. ``every`` is the trigger interval (such as ``"10 seconds"``); if omitted,
    the query processes all available data and stops.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with temporarily_saved(
            spark, preprocess(batch_df) if preprocess else batch_df
        ) as saved_df:
            if not saved_df.isEmpty():
                handler(saved_df, tag)

    return for_each_uncached_batch(stream, process_batch, checkpoint, every)


def for_each_uncached_batch(
    stream: DataFrame, handler: BatchHandler, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Like ``for_each_batch``, for handlers that read each batch once. Batches may be empty."""
    sc = stream.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = sc.getLocalProperty("sql.streaming.queryId")
        handler(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


def await_all(queries: StreamingQuery | tuple[StreamingQuery, ...]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries) if isinstance(queries, tuple) else [queries]
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def stop_query_gracefully(query: StreamingQuery, timeout_seconds: float = 20) -> None:
    """Stop a query, waiting up to the timeout for its active batch so a restart need not redo it."""
    deadline = time.monotonic() + timeout_seconds
    while query.status["isTriggerActive"] and time.monotonic() < deadline:
        time.sleep(0.02)
    query.stop()
