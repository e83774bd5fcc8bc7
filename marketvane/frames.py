"""Helpers for building DataFrames and collecting scalar values from them."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_PARTITION_KEY = "spark.marketvane.shuffle.partRows"

_DEFAULT_ROWS_PER_PARTITION = 500_000
_MIN_ROWS_PER_PARTITION = 10_000
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def with_pushdown_barrier(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown so that expensive ``columns`` are evaluated once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which
    would parse a document once per reference. It cannot push the filter below a generator.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*other_columns, F.inline(F.array(F.struct(*columns))))


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores. Large scans are left unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if 2 * rows.rdd.getNumPartitions() <= cores else rows


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate the number of partitions for a stage that holds its rows in memory.

    Triggers a count. Adaptive query execution sizes partitions by compressed bytes, which would
    assign millions of quotes to a single task.
    """
    spark, row_count = rows.sparkSession, rows.count()
    target_rows = int(
        spark.conf.get(ROWS_PER_PARTITION_KEY, str(_DEFAULT_ROWS_PER_PARTITION))
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_PARTITION
    )
    return max(1, parallelism, math.ceil(row_count / target_rows))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    # Without a projection on top, a union would be flattened into later unions and miss the cache.
    rows = rows.select("*").persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def from_micros(micros: int | None) -> datetime | None:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def get_time_bounds(
    rows: DataFrame, column: str = "minute_ts"
) -> tuple[datetime, datetime] | tuple[None, None]:
    """Return the min and max of a timestamp column in UTC, regardless of the host time zone."""
    min_ts, max_ts = rows.agg(
        F.unix_micros(F.min(column)), F.unix_micros(F.max(column))
    ).first()
    return from_micros(min_ts), from_micros(max_ts)


def get_distinct_dates(rows: DataFrame, column: str = "minute_ts") -> list[date]:
    """Return the distinct dates of a timestamp column in ascending order."""
    return sorted(row[0] for row in rows.select(F.to_date(column)).distinct().collect())
