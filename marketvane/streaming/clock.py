"""Heartbeats that advance the watermark while the quote stream is idle.

A clock is a stream with a single ``arrived_at`` column.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketvane import schemas
from marketvane.frames import from_micros, create_local_df
from marketvane.sources.files import FileSystem

NO_GRACE = timedelta(0)
# Watermark resolution. A one-step delay avoids dropping rows tied with the latest event time.
WATERMARK_STEP = timedelta(milliseconds=1)


def wall_clock(spark: SparkSession) -> DataFrame:
    """Return a stream that emits one heartbeat per second of wall-clock time.

    Do not combine it with a rate-limited source: any backlog that a batch leaves unread would
    fall behind the clock and be too late to score.
    """
    heartbeats = (
        spark.readStream.format("rate").options(rowsPerSecond=1, numPartitions=1).load()
    )
    return heartbeats.select(F.col("timestamp").alias("arrived_at"))


def with_heartbeats(
    df: DataFrame, clock: DataFrame, time_column: str, delay: timedelta
) -> DataFrame:
    """Union ``df`` with heartbeats and set a watermark on ``time_column`` with the given delay.

    Heartbeats are null in every other column. Filter them out using an aggregate result: Spark
    would push a plain filter below the watermark, so they would no longer advance it.
    """
    heartbeats = clock.select(F.col("arrived_at").alias(time_column))
    combined_df = df.unionByName(heartbeats, allowMissingColumns=True)
    return combined_df.withWatermark(
        time_column, f"{delay // WATERMARK_STEP} milliseconds"
    )


def await_heartbeat(query: StreamingQuery) -> None:
    """Wait until a running query completes a batch containing a ``wall_clock`` heartbeat.

    The first batch is ignored because it may be a replay from before a restart.
    """
    while not query.awaitTermination(timeout=0.1):
        sources = (
            source
            for progress in query.recentProgress[1:]
            for source in progress.sources
        )
        if any(
            "Rate" in source.description and source.numInputRows for source in sources
        ):
            return


class ManualClock:
    """A manually advanced clock for input with historical arrival times."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        FileSystem(spark, folder).make_folder(folder)

    def stream(self) -> DataFrame:
        """Return the heartbeats as a streaming DataFrame."""
        return self._spark.readStream.schema(schemas.CLOCK).parquet(self._folder)

    def move_past(self, timestamp: datetime, period: timedelta) -> None:
        """Emit a heartbeat at the end of the ``period`` containing ``timestamp``. Advancing any
        further would make subsequent input late.
        """
        period_end = timestamp + period - (timestamp - from_micros(0)) % period
        create_local_df(self._spark, [(period_end,)], schemas.CLOCK).write.mode(
            "append"
        ).parquet(self._folder)
