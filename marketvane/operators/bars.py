"""Resample ticks into bars and align symbols on a shared minute grid."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketvane.functions.times import MINUTES_PER_DAY, floor_minutes, minutes_between
from marketvane.operators.lookup import lookup
from marketvane.operators.quotes import build_quote_series
from marketvane.operators.series import Series, row_count
from marketvane.scratch import checkpointed
from marketvane.session import get_shuffle_partitions

_FILL_CHUNK_SIZE = 1024


def build_ohlc_bars(
    quotes: DataFrame, intervals: Sequence[int] = (1, 15, MINUTES_PER_DAY)
) -> DataFrame:
    """Build OHLC bars per symbol for each interval, given in minutes.

    Only one-minute bars are built from ticks; longer bars are rolled up from shorter ones.
    """
    tick = F.struct("ts", "price")
    minute_bars = quotes.groupBy("symbol", F.col("minute_ts").alias("bar_ts")).agg(
        F.min(tick)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(tick)["price"].alias("close_price"),
        F.count("*").alias("tick_count"),
    )
    bars = {1: minute_bars}
    for interval in sorted(set(intervals) - {1}):
        source_bars = bars[max(shorter for shorter in bars if interval % shorter == 0)]
        bars[interval] = source_bars.groupBy(
            "symbol", floor_minutes("bar_ts", interval).alias("bar_ts")
        ).agg(
            F.min_by("open_price", "bar_ts").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "bar_ts").alias("close_price"),
            F.sum("tick_count").alias("tick_count"),
        )
    labelled_bars = [
        bars[interval].select(F.lit(interval).alias("bar_minutes"), "*")
        for interval in intervals
    ]
    return reduce(DataFrame.unionByName, labelled_bars)


def get_closing_prices(prices: Series, intervals: Sequence[int]) -> Series:
    """Return the last quote of each bar, as one series per symbol and ``bar_minutes``."""
    interval = F.col("bar_minutes")

    def select_bar_closes(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("bar_minutes", F.explode(F.lit(list(intervals))))
            .withColumn("bar_ts", floor_minutes("minute_ts", interval))
            .where(~F.col("bar_ts").eqNullSafe(floor_minutes("next_minute", interval)))
        )

    closes = get_minute_closes(prices).transform(select_bar_closes)
    return replace(closes, keys=(*closes.keys, "bar_minutes"))


def get_minute_closes(prices: Series) -> Series:
    """Return each symbol's last quote per minute, with its next quoted minute (``next_minute``)."""
    with_next_minute = prices.with_shifted(next_minute=("minute_ts", 1))
    return with_next_minute.where(~F.col("minute_ts").eqNullSafe(F.col("next_minute")))


def build_minute_grid(quotes: DataFrame) -> DataFrame:
    """Build a lookup table of the distinct quoted minutes, numbered by ``slot``."""
    minutes = checkpointed(quotes.select("minute_ts").distinct())
    return lookup(
        checkpointed(Series.by_calendar(minutes).with_running(slot=row_count()).frame())
    )


def find_closes_before_gaps(closes: DataFrame, grid: DataFrame) -> DataFrame:
    """Return closes more than a minute before the next close, with the grid slots of both."""
    return (
        closes.where(minutes_between("minute_ts", "next_minute") > 1)
        .join(grid, "minute_ts")
        .join(grid.toDF("next_minute", "next_slot"), "next_minute")
    )


def forward_fill_prices(quotes: DataFrame) -> DataFrame:
    """Forward-fill prices on the minute grid between each symbol's first and last quote.

    Each row includes the age of its price in minutes.
    """
    grid = build_minute_grid(quotes)
    closes = get_minute_closes(
        build_quote_series(quotes).with_long_series_saved()
    ).frame()

    def explode_slots(start: Column, stop: Column, step: int = 1) -> Column:
        return F.explode(F.sequence(start, stop, F.lit(step).cast("long")))

    # One gap can explode into many rows, so chunk and repartition it before filling to avoid skew.
    gap_start = F.col("slot") + 1
    gap_end = F.col("next_slot") - 1
    filled_prices = (
        find_closes_before_gaps(closes, grid)
        .where(gap_start <= gap_end)
        .withColumn("chunk", explode_slots(gap_start, gap_end, _FILL_CHUNK_SIZE))
        .repartition(get_shuffle_partitions(quotes.sparkSession), "symbol", "chunk")
        .select(
            "symbol",
            "price",
            F.col("minute_ts").alias("quoted_at"),
            explode_slots(
                F.col("chunk"), F.least(F.col("chunk") + _FILL_CHUNK_SIZE - 1, gap_end)
            ).alias("slot"),
        )
        .join(grid, "slot")
        .select("symbol", "minute_ts", "price", "quoted_at")
    )
    observed_prices = closes.select(
        "symbol", "minute_ts", "price", F.col("minute_ts").alias("quoted_at")
    )
    age = minutes_between("quoted_at", "minute_ts").alias("age_minutes")
    return observed_prices.unionByName(filled_prices).select(
        "symbol", "minute_ts", "price", age
    )
