"""Materialize intermediate results so they survive executor loss.

All data is written under ``spark.checkpoint.dir``, which must be shared storage on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketvane.session import is_local_mode
from marketvane.sources.files import FileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, defaulting to a temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="marketvane-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/marketvane/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a small result, such as one row per minute, to truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialized(rows: DataFrame) -> DataFrame:
    """Write a large result to Parquet and read it back, so later scans can be pruned.

    The files are removed when the application ends.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    FileSystem(spark, path).remove_at_exit(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporarily_saved(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialized``, but the files are removed at the end of the ``with`` block."""
    path = new_scratch_path(spark, "batch")
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema.toDDL()).parquet(path)
    finally:
        FileSystem(spark, path).remove(path)
