"""Quote validation, filtering, deduplication and ordering."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketvane.frames import estimate_num_partitions
from marketvane.functions.numbers import is_finite
from marketvane.functions.times import minutes
from marketvane.operators.lookup import lookup
from marketvane.operators.series import Series
from marketvane.scratch import checkpointed

QUOTE_COLUMNS = ("ts", "minute_ts", "symbol", "price")
# Sort order within a symbol. Price breaks ties, so that no result depends on arrival order.
QUOTE_ORDER = ("minute_ts", "ts", "price")


def is_valid_quote() -> Column:
    """Return whether a quote has all four fields and a finite price. Never null."""
    is_valid = is_finite("price")
    for name in QUOTE_COLUMNS:
        is_valid &= F.col(name).isNotNull()
    return is_valid


def is_late() -> Column:
    """Return whether a quote arrived after its minute ended."""
    return F.col("arrived_at") >= F.col("minute_ts") + minutes(1)


def is_future_dated() -> Column:
    """Return whether a quote arrived before its minute started."""
    return F.col("minute_ts") > F.col("arrived_at")


def filter_valid_quotes(df: DataFrame) -> DataFrame:
    """Keep valid quotes and select the four quote columns. Does not deduplicate."""
    return df.where(is_valid_quote()).select(*QUOTE_COLUMNS)


def filter_until(df: DataFrame, until: datetime | None) -> DataFrame:
    """Keep rows with ``minute_ts`` at or before ``until``, or all rows if ``until`` is None."""
    return df if until is None else df.where(F.col("minute_ts") <= until)


def filter_on_time_quotes(df: DataFrame) -> DataFrame:
    """Keep valid quotes that arrived within their own minute. Does not deduplicate."""
    return filter_valid_quotes(df.where(~is_late() & ~is_future_dated()))


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Drop duplicates. They are rare, so this runs post-shuffle, in size-bounded partitions."""
    return quotes.repartition(
        estimate_num_partitions(quotes), "symbol", "minute_ts", "ts"
    ).distinct()


def build_quote_series(quotes: DataFrame) -> Series:
    """Build an ordered quote series per symbol, splitting skewed symbols into blocks."""
    return Series.balanced(quotes, ["symbol"], QUOTE_ORDER)


def get_last_quotes(quotes: DataFrame, count: int) -> DataFrame:
    """Return each symbol's last ``count`` quotes. Spark limits each partition before shuffling."""
    newest_first = Window.partitionBy("symbol").orderBy(*map(F.desc, QUOTE_ORDER))
    ranked = quotes.withColumn("_rank", F.row_number().over(newest_first))
    return ranked.where(F.col("_rank") <= count).drop("_rank")


def split_tails(quotes: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """Split quotes into each symbol's last ``count`` rows and the remaining rows.

    Duplicates can fall on both sides of the split, so minutes that overlap a tail are sorted.
    Earlier minutes pass through without a shuffle.
    """
    tail_starts = (
        get_last_quotes(quotes, count)
        .groupBy("symbol")
        .agg(F.min("minute_ts").alias("start"))
    )
    joined = quotes.join(lookup(checkpointed(tail_starts)), "symbol")
    is_candidate = F.col("minute_ts") >= F.col("start")
    candidates = build_quote_series(
        checkpointed(joined.where(is_candidate))
    ).with_shifted(ahead=("ts", count))
    is_tail = F.col("ahead").isNull()
    remaining = joined.where(~is_candidate).unionByName(
        candidates.where(~is_tail).frame().drop("ahead")
    )
    return candidates.where(is_tail).frame().select(quotes.columns), remaining.select(
        quotes.columns
    )
