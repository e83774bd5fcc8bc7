"""Transports for quote messages: a Kafka topic or a file-based substitute.

Both accept rows with ``msg_key`` and ``msg_value`` and return rows matching ``schemas.MESSAGES``.
Both preserve a producer-supplied ``arrived_at`` and otherwise default it to the publish time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketvane import schemas
from marketvane.frames import create_local_df
from marketvane.functions.times import format_iso, parse_iso
from marketvane.sources.files import FileSystem

DEFAULT_TOPIC = "market_quotes"
EARLIEST, LATEST = "earliest", "latest"

# Producer settings: wait for all replicas, retry three times, batch for 10 ms.
_PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3", "kafka.linger.ms": "10"}
_OFFSET_BITS = 48
_ARRIVAL_HEADER = "arrived_at"


class Topic(Protocol):
    """A source and sink for keyed messages."""

    def stream(self, offset_path: str | None = None) -> DataFrame:
        """Return the messages as a streaming DataFrame.

        ``offset_path`` is a file that stores the consumer's starting offset, for sources that do
        not record it in the checkpoint.
        """

    def publish(self, messages: DataFrame, tag: str | None = None) -> None:
        """Publish a batch of messages. ``tag`` identifies the batch so retries can be detected."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    A consumer without a saved offset begins at ``start``. Delivery is at-least-once; scoring
    deduplicates identical quotes, so a redelivered batch does not affect scores.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    start: str = LATEST
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    @property
    def reader_options(self) -> dict[str, str]:
        defaults = {
            "subscribe": self.name,
            "startingOffsets": self.start,
            "includeHeaders": "true",
            # A hot symbol skews one Kafka partition, so split its reads across several tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    @property
    def writer_options(self) -> dict[str, str]:
        defaults = {"topic": self.name, **_PRODUCER_OPTIONS}
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def stream(self, offset_path: str | None = None) -> DataFrame:
        reader = self.spark.readStream.format(self.connector)
        return from_kafka_records(reader.options(**self.reader_options).load())

    def publish(self, messages: DataFrame, tag: str | None = None) -> None:
        writer = to_kafka_records(messages).write.format(self.connector).mode("append")
        writer.options(**self.writer_options).save()


class FolderTopic:
    """A topic backed by Parquet files. Publishing is atomic per batch and idempotent per tag.

    A consumer without a saved offset begins at ``start``.
    """

    def __init__(self, spark: SparkSession, path: str, start: str = EARLIEST) -> None:
        if start not in (EARLIEST, LATEST):
            raise ValueError(f"start must be {EARLIEST!r} or {LATEST!r}, not {start!r}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.start = start
        self._files = FileSystem(spark, path)
        self._batches = f"{self.path}/batches/*/*"

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        if not self._files.matching(self._batches):
            return create_local_df(self.spark, [], schemas.MESSAGES)
        return self.spark.read.schema(schemas.MESSAGES).parquet(self._batches)

    def stream(self, offset_path: str | None = None) -> DataFrame:
        messages = self.spark.readStream.schema(schemas.MESSAGES).parquet(self._batches)
        if offset_path and self._files.exists(offset_path):
            start_after = self._files.read_text(offset_path)
        else:
            existing_batches = (
                self._files.matching(self._batches) if self.start == LATEST else []
            )
            start_after = max(
                (batch.rpartition("/")[2] for batch in existing_batches), default=""
            )
            if offset_path:
                self._files.write_text(offset_path, start_after)
        published_at = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        return messages.where(published_at > start_after) if start_after else messages

    def publish(self, messages: DataFrame, tag: str | None = None) -> None:
        attempt_id = uuid.uuid4().hex
        staging_dir = f"{self.path}/pending/{attempt_id}"
        batch_dir = f"{self.path}/batches/{tag or attempt_id}"
        if self._files.names(batch_dir):
            return
        # Like a broker, assign an ID and timestamp when the producer does not supply them.
        defaults = {
            "message_id": F.xxhash64(
                F.lit(attempt_id), F.monotonically_increasing_id()
            ),
            "arrived_at": F.current_timestamp(),
        }
        missing_columns = {
            name: expr
            for name, expr in defaults.items()
            if name not in messages.columns
        }
        output_df = messages.withColumns(missing_columns).to(
            StructType.fromDDL(schemas.MESSAGES)
        )
        output_df.write.parquet(staging_dir)
        self._files.move(
            staging_dir, f"{batch_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving ``message_id`` from partition and offset."""
    message_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
        "offset"
    )
    header = F.get(
        F.filter("headers", lambda header: header["key"] == _ARRIVAL_HEADER), 0
    )
    return records.select(
        message_id.alias("message_id"),
        F.coalesce(parse_iso(header["value"].cast("string")), "timestamp").alias(
            "arrived_at"
        ),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, sending ``arrived_at`` as a header if present."""
    columns = [F.col("msg_key").alias("key"), F.col("msg_value").alias("value")]
    if "arrived_at" in messages.columns:
        header_value = format_iso("arrived_at").cast("binary").alias("value")
        header = F.struct(F.lit(_ARRIVAL_HEADER).alias("key"), header_value)
        columns.append(F.array(header).alias("headers"))
    return messages.select(columns)
