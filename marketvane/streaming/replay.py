"""Replay a stored table through a streaming job in its original arrival order."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from datetime import timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketvane.frames import from_micros
from marketvane.session import get_shuffle_partitions, shuffling_into
from marketvane.sources.files import FileSystem
from marketvane.sources.table import compute_input_tag
from marketvane.streaming.batches import await_all
from marketvane.streaming.clock import ManualClock
from marketvane.streaming.minutes import MINUTE

MIN_DELIVERIES = "spark.marketvane.replay.minDeliveries"

_DEFAULT_MIN_DELIVERIES = 2
# Approximate upper bound on the rows one delivery adds to each partition of a job's state.
_ROWS_PER_PARTITION = 250_000

StartJob = Callable[[DataFrame, DataFrame], StreamingQuery | tuple[StreamingQuery, ...]]


def replay(
    df: DataFrame, replay_dir: str, start_job: StartJob, period: timedelta = MINUTE
) -> None:
    """Deliver ``df`` in ``arrived_at`` ranges to the job started by ``start_job(stream, clock)``.

    After each delivery the job resumes from its checkpoint, processes the available data and stops,
    as it would under a scheduler. The number of deliveries grows with the table, which bounds the
    job's state. The final delivery advances the clock to the end of the ``period`` containing the
    last arrival. This closes that period, and a later table can continue from there.

    Deliveries are staged in the shared ``replay_dir``, so a second call with the same input
    resumes where the first stopped.
    """
    spark = df.sparkSession
    fs = FileSystem(df.sparkSession, replay_dir)
    row_count, last_arrival_micros = df.agg(
        F.count("*"), F.unix_micros(F.max("arrived_at"))
    ).first()
    if not row_count:
        return
    # Streaming state cannot be coalesced, so limit small tables to one partition per core.
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / _ROWS_PER_PARTITION),
    )
    num_partitions = min(target_partitions, get_shuffle_partitions(spark))

    clock = ManualClock(spark, f"{replay_dir}/clock")
    replay_dir = f"{replay_dir}/{compute_input_tag(df)}"
    success_markers = fs.matching(f"{replay_dir}/*/waiting/_SUCCESS")
    run_dir = (
        success_markers[0].removesuffix("/waiting/_SUCCESS")
        if success_markers
        else f"{replay_dir}/{uuid.uuid4().hex}"
    )
    staging_dir = f"{run_dir}/waiting"
    inbox_dir = f"{run_dir}/inbox"

    def process_available() -> None:
        stream = spark.readStream.schema(df.schema).parquet(f"{inbox_dir}/*")
        with shuffling_into(spark, num_partitions):
            queries = start_job(stream, clock.stream())
        await_all(queries)

    if success_markers:
        process_available()
    else:
        fs.make_folder(inbox_dir)
        writer = _assign_deliveries(df, row_count, num_partitions).write.partitionBy(
            "delivery"
        )
        # Cap the file size so a delivery is read in parallel, even if one task wrote all its rows.
        writer.option("maxRecordsPerFile", _ROWS_PER_PARTITION).parquet(staging_dir)

    delivery_ids = sorted(
        int(path.rpartition("=")[2]) for path in fs.matching(f"{staging_dir}/*=*")
    )
    for delivery_id in delivery_ids:
        fs.move(f"{staging_dir}/delivery={delivery_id}", f"{inbox_dir}/{delivery_id}")
        if delivery_id != delivery_ids[-1]:
            process_available()
    clock.move_past(from_micros(last_arrival_micros), period)
    process_available()
    if not success_markers:
        fs.remove(inbox_dir)


def _assign_deliveries(df: DataFrame, row_count: int, num_partitions: int) -> DataFrame:
    """Add a ``delivery`` column that buckets rows by arrival time into roughly equal groups."""
    num_deliveries = max(
        int(df.sparkSession.conf.get(MIN_DELIVERIES, str(_DEFAULT_MIN_DELIVERIES))),
        math.ceil(row_count / (num_partitions * _ROWS_PER_PARTITION)),
    )
    arrivals_df = df.withColumn("_arrival", F.unix_micros("arrived_at"))
    probabilities = [i / num_deliveries for i in range(num_deliveries)]
    lower_bounds = sorted(
        set(
            arrivals_df.approxQuantile("_arrival", probabilities, 0.05 / num_deliveries)
        )
    )
    splits = [-math.inf, *lower_bounds, math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_arrival", outputCol="_part")
    bucketed_df = bucketizer.transform(arrivals_df)
    return bucketed_df.select(*df.columns, F.col("_part").cast("int").alias("delivery"))
