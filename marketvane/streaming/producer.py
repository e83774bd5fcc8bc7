"""Streaming producer that converts landed provider responses into quote messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketvane.frames import ensure_min_partitions
from marketvane.operators.messages import filter_valid, encode_quotes, filter_rejected
from marketvane.operators.responses import match_instruments, parse_responses
from marketvane.sources.store import Store
from marketvane.sources.topics import Topic
from marketvane.streaming.batches import for_each_batch

DEFAULT_PROVIDER = "lemfeed"


def start_producer(
    responses: DataFrame,
    universe: DataFrame,
    topic: Topic,
    store: Store,
    provider: str = DEFAULT_PROVIDER,
    every: str | None = None,
) -> StreamingQuery:
    """Publish one message per valid response and matching instrument, and quarantine rejects."""

    def validate_responses(batch_df: DataFrame) -> DataFrame:
        parsed_df = match_instruments(
            parse_responses(ensure_min_partitions(batch_df)), universe
        ).drop("provider_ts")
        return parsed_df.withColumn(
            "body", F.when(F.col("reason").isNotNull(), F.col("body"))
        )

    def publish_batch(parsed_df: DataFrame, tag: str) -> None:
        store.response_rejects.append(filter_rejected(parsed_df), tag)
        messages_df = encode_quotes(filter_valid(parsed_df), provider)
        topic.publish(
            messages_df.select("msg_key", "msg_value", F.col("ts").alias("arrived_at")),
            tag,
        )

    return for_each_batch(
        responses,
        publish_batch,
        store.checkpoint("producer"),
        every,
        validate_responses,
    )
