"""Spark session configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A task that writes to fewer output partitions than this does not need to sort its rows first.
MAX_OPEN_FILES = 32

# Required for correct results.
_REQUIRED_CONF = {
    # All timestamps and dates in the library are UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_LTZ",
    # A JSON object with duplicate keys is valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance tuning only, so values already set on the session take precedence.
_DEFAULT_CONF = {
    # Mitigate skew from hot symbols in shuffle joins, "last n rows" window filters and
    # session windows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Quotes compress to a few bytes each, so even a megabyte is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Unlike INT96, this type has row-group statistics, so time filters skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Sorting a full scan of quotes just to partition the output by day or delivery would spill.
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
    # Keep generated methods short enough to JIT-compile, and reuse them between queries.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Python workers use memory outside the executor heap, so Arrow batches must stay small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# On a cluster, streaming state may not fit in the executor heap.
_CLUSTER_DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These can only be set before Spark starts.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets streaming queries share compiled code with the session that started them.
    "spark.sql.artifact.isolation.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any unset defaults to a running session."""
    defaults = _DEFAULT_CONF | _CLUSTER_DEFAULT_CONF
    if is_local_mode(spark):
        # Spark's defaults would give one machine 200 state store partitions and too few writers.
        defaults = _DEFAULT_CONF | {
            _SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        }
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (unset | _REQUIRED_CONF).items():
        spark.conf.set(key, value)
    return spark


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Start a configured session. ``conf`` extends or overrides the startup settings."""
    builder = SparkSession.builder.appName("marketvane").config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    return configure(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, preferring AQE's initial partition count if set."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def shuffling_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily override the shuffle partition count.

    Streaming queries first started in this block keep it as their state partition count.
    """
    previous_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, partitions)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, previous_partitions)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
