"""Returns, rolling volatility and rolling z-scores.

Windows are row-based, not time-based: they span gaps and days, need no warm-up and include the
current row. The columns are named ``vol_15m`` and ``zret_60m`` regardless of the settings.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketvane.frames import get_time_bounds
from marketvane.functions.numbers import simple_return
from marketvane.functions.times import MINUTES_PER_DAY, minute_number
from marketvane.operators.lookup import lookup
from marketvane.operators.quotes import (
    QUOTE_COLUMNS,
    get_last_quotes,
    build_quote_series,
)
from marketvane.operators.rolling import (
    RollingStatistic,
    with_rolling_statistics,
    rolling_stddev,
    rolling_count,
    rolling_zscore,
)
from marketvane.operators.series import Series, RunningAggregate
from marketvane.scratch import checkpointed, materialized
from marketvane.settings import DEFAULT_SETTINGS, ScoreSettings

FEATURE_COLUMNS = ("ts", "minute_ts", "symbol", "ret_1m", "vol_15m", "zret_60m")


def add_return(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``previous_price``, lagged over the window, and the return ``ret_1m`` relative to it."""
    rows = rows.withColumn("previous_price", F.lag("price").over(window))
    return rows.withColumn("ret_1m", simple_return("price", "previous_price"))


def with_returns(quotes: DataFrame) -> DataFrame:
    """Add each quote's return, which is null for a symbol's first quote and after a zero price."""
    return build_quote_series(quotes).with_windows(add_return, before=1).frame()


def build_returns(quotes: DataFrame) -> DataFrame:
    """Add ``ret_1m`` and drop the quotes where it is null."""
    return with_returns(quotes).where(F.col("ret_1m").isNotNull())


def build_numbered_returns(quotes: DataFrame) -> DataFrame:
    """Compute each symbol's returns with a 1-based ``position``."""
    return build_numbered_series_returns(build_quote_series(quotes).in_bounded_parts())


def build_numbered_series_returns(prices: Series) -> DataFrame:
    """Compute numbered returns as in ``build_numbered_returns``, from an existing series."""
    # Every nonzero price gives the next quote a return, so returns can be counted beforehand.
    position = RunningAggregate(
        F.sum, (F.col("price") != 0).cast("long"), inclusive=False
    )
    prices = prices.with_long_series_saved()
    ticks = prices.with_windows(add_return, before=1, running={"position": position})
    returns = ticks.frame().where(F.col("ret_1m").isNotNull())
    return returns.select("symbol", "minute_ts", "position", "ret_1m")


def compute_return_statistics(
    prices: Series, statistics: Mapping[str, RollingStatistic]
) -> DataFrame:
    """Compute returns and the given rolling statistics in a single pass.

    Rows with a null return are dropped after windowing, so they count toward the window length.
    """

    def add_statistics(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return with_rolling_statistics(
            add_return(rows, window), window, "ret_1m", statistics
        )

    max_length = max(statistic.length for statistic in statistics.values())
    return (
        prices.with_windows(add_statistics, before=max_length)
        .frame()
        .where(F.col("ret_1m").isNotNull())
    )


def build_series_features(
    prices: Series, settings: ScoreSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the three feature columns to any price series, dropping rows with a null return."""
    return compute_return_statistics(prices, _feature_statistics(settings))


def build_features(
    quotes: DataFrame, settings: ScoreSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one feature row per quote with a non-null return."""
    return build_series_features(build_quote_series(quotes), settings).select(
        *FEATURE_COLUMNS
    )


def get_high_water_marks(features: DataFrame) -> DataFrame:
    """Return the latest feature minute for each symbol."""
    return features.groupBy("symbol").agg(F.max("minute_ts").alias("high_water_mark"))


def filter_after_high_water_marks(
    rows: DataFrame, high_water_marks: DataFrame
) -> DataFrame:
    """Keep rows after their symbol's high-water mark. Symbols without one keep all rows."""
    high_water_mark = F.col("high_water_mark")
    joined = rows.join(lookup(high_water_marks), "symbol", "left")
    return joined.where(
        high_water_mark.isNull() | (F.col("minute_ts") > high_water_mark)
    ).select(*rows.columns)


def get_new_quotes_with_tails(
    quotes: DataFrame, high_water_marks: DataFrame, history_rows: int
) -> DataFrame:
    """Return each symbol's quotes after its high-water mark and last ``history_rows`` up to it."""
    joined = quotes.join(lookup(high_water_marks), "symbol", "left")
    is_old = (F.col("minute_ts") <= F.col("high_water_mark")).eqNullSafe(True)
    tails = get_last_quotes(joined.where(is_old).select(*QUOTE_COLUMNS), history_rows)
    return tails.union(joined.where(~is_old).select(*QUOTE_COLUMNS))


def get_new_quotes_with_lookback(
    quotes: DataFrame, is_old: Column, history_rows: int
) -> DataFrame:
    """Return new quotes, plus the last ``history_rows`` old quotes for each of their symbols.

    Daily quote counts determine the lookback each symbol needs, so older history is never
    sorted or shuffled.
    """
    is_old = is_old.eqNullSafe(True)
    daily_counts = quotes.groupBy(
        "symbol", F.date_trunc("day", "minute_ts").alias("day")
    ).agg(F.count_if(is_old).alias("old_rows"), F.count_if(~is_old).alias("new_rows"))
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("day"))
    lookback_bounds = checkpointed(
        daily_counts.withColumn(
            "old_rows_after", F.sum("old_rows").over(newest_first) - F.col("old_rows")
        )
        .where(F.col("old_rows_after") < history_rows)
        .groupBy("symbol")
        .agg(F.min("day").alias("first_day"), F.sum("new_rows").alias("new_rows"))
        .where(F.col("new_rows") > 0)
    )
    earliest_day, _ = get_time_bounds(lookback_bounds, "first_day")
    recent_quotes = (
        quotes.where(F.col("minute_ts") >= F.lit(earliest_day))
        .join(lookup(lookback_bounds), "symbol")
        .where(F.col("minute_ts") >= F.col("first_day"))
    )
    tails = get_last_quotes(
        recent_quotes.where(is_old).select(*QUOTE_COLUMNS), history_rows
    )
    return materialized(quotes.where(~is_old).select(*QUOTE_COLUMNS).unionByName(tails))


def build_features_since(
    quotes: DataFrame, start: datetime, settings: ScoreSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build features from ``start`` onward, with the same values as a full recompute."""
    is_old = F.col("minute_ts") < start
    recent_quotes = get_new_quotes_with_lookback(quotes, is_old, settings.history_rows)
    return build_features(recent_quotes, settings).where(~is_old)


def build_latest_features(
    quotes: DataFrame, settings: ScoreSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build features for the latest minute with a return, usually the latest quoted minute."""
    features = checkpointed(
        build_features_since(quotes, get_time_bounds(quotes)[1], settings)
    )
    if features.isEmpty():
        return build_features_since(
            quotes, get_time_bounds(build_returns(quotes))[1], settings
        )
    return features


def build_clock_window_features(
    quotes: DataFrame, settings: ScoreSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build features from minute closes using time-based windows.

    This makes liquid and illiquid symbols comparable. A return requires a close exactly one
    minute earlier.
    """
    closes = (
        quotes.groupBy("symbol", "minute_ts")
        .agg(F.max(F.struct("ts", "price"))["price"].alias("close"))
        .withColumn("minute", minute_number("minute_ts"))
    )
    # Partition by symbol and week. Closes near the end of a week are replicated into the next.
    lookback = settings.history_rows
    period_minutes = max(7 * MINUTES_PER_DAY, lookback)
    source_period = F.floor(F.col("minute") / period_minutes)
    periods = F.sequence(
        source_period, F.floor((F.col("minute") + lookback) / period_minutes)
    )

    window = Window.partitionBy("symbol", "period").orderBy("minute")
    step = F.col("minute") - F.lag("minute").over(window)
    minute_return = F.when(
        step == 1, simple_return("close", F.lag("close").over(window))
    )
    # Pad missing minutes with null rows, up to one window length, so that a window of n rows
    # also covers n minutes.
    padding_offsets = F.sequence(
        F.lit(0), F.least(F.coalesce("step", F.lit(1)), F.lit(lookback)) - 1
    )
    padded = (
        closes.withColumn("period", F.explode(periods))
        .withColumn("ret_1m", minute_return)
        .where(F.col("ret_1m").isNotNull())
        .withColumn("step", step)
        .withColumn("back", F.explode(padding_offsets))
        .select(
            "symbol",
            "period",
            "minute_ts",
            (F.col("minute") - F.col("back")).alias("minute"),
            F.when(F.col("back") == 0, F.col("ret_1m")).alias("ret_1m"),
        )
    )
    statistics = {
        **_feature_statistics(settings),
        "window_returns": rolling_count(settings.z_window),
    }
    return (
        with_rolling_statistics(padded, window, "ret_1m", statistics)
        .where(F.col("ret_1m").isNotNull() & (F.col("period") == source_period))
        .select("symbol", "minute_ts", "ret_1m", *statistics)
    )


def _feature_statistics(settings: ScoreSettings) -> dict[str, RollingStatistic]:
    return {
        "vol_15m": rolling_stddev(settings.vol_window),
        "zret_60m": rolling_zscore(settings.z_window),
    }
