"""Stratified sharding that preserves the corpus's source mix through proportional interleaving.

Each source's rows are shuffled by a seeded hash and spaced evenly over the interval from 0 to 1.
Sorting all rows by that fractional rank interleaves the sources, so any contiguous range, such as
a shard or a training batch within one, contains them in proportion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketvane.llm.repeats import with_occurrence_numbers
from marketvane.operators.lookup import lookup
from marketvane.scratch import materialized
from marketvane.session import get_shuffle_partitions

_BINS_PER_PARTITION = 8
_MAX_BINS = 1 << 18

# Unique row key: the hash of the row's key and its occurrence number among rows with that hash.
_ROW_KEY_COLUMNS = ("draw", "repeat")


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    seed: int = 0,
    key_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add each row's ``shard`` and its consecutive ``slot`` within that shard, both 0-based.

    Shard row counts differ by at most one. The result depends on the rows and the seed, not on
    the input partitioning. Null is treated as a separate source. Rows with identical texts, null
    keys or duplicate keys each get a slot and are shuffled like any other row. If there are fewer
    rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    df = docs.select(
        F.struct("*").alias("row"),
        F.struct(source_col).alias("stratum"),
        F.xxhash64(F.lit(seed), key_col).alias("draw"),
        F.xxhash64(F.to_json(F.struct("*"))).alias("content"),
    )
    df = with_occurrence_numbers(df, "draw", "content")
    df = df.withColumn(
        "fraction", _hash_to_unit_interval(F.xxhash64(*_ROW_KEY_COLUMNS))
    )
    # Give each source its own offset, or small sources would all cluster in the middle.
    source_offset = _hash_to_unit_interval(F.xxhash64("stratum", F.lit(seed)))
    interleaved = _rank_within_group(df, ["stratum"]).select(
        "row",
        *_ROW_KEY_COLUMNS,
        ((F.col("rank") + source_offset) / F.col("total")).alias("fraction"),
    )
    shard = F.expr(f"rank * {shards} div total")
    shard_start_rank = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    row_with_shard = F.col("row").withField("shard", F.col("shard").cast("int"))
    return (
        _rank_within_group(interleaved, [])
        .withColumn("shard", shard)
        .select(
            row_with_shard.withField("slot", F.col("rank") - shard_start_rank).alias(
                "row"
            )
        )
        .select("row.*")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new ``path``. File names sort in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _hash_to_unit_interval(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 11) / float(1 << 53)


def _rank_within_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add a 0-based ``rank`` by ``fraction`` within each group, and the group size as ``total``.

    Fractions are uniformly distributed, so equal-width bins split even the largest group evenly.
    Rows are numbered within their bin, and only the bin counts are summed across the group.
    """
    num_bins = min(
        _BINS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_BINS
    )
    df = df.withColumn("bin", F.floor(F.col("fraction") * num_bins))
    group_window = Window.partitionBy(*group_cols)
    bin_counts = df.groupBy(*group_cols, "bin").count()
    offsets = bin_counts.select(
        *group_cols,
        "bin",
        (F.sum("count").over(group_window.orderBy("bin")) - F.col("count")).alias(
            "before"
        ),
        F.sum("count").over(group_window).alias("total"),
    )
    bin_window = Window.partitionBy(*group_cols, "bin").orderBy(
        "fraction", *_ROW_KEY_COLUMNS
    )
    joined = df.join(lookup(materialized(offsets)), [*group_cols, "bin"])
    return joined.withColumn(
        "rank", F.col("before") + F.row_number().over(bin_window) - 1
    )
