"""Data quality checks for stored quotes: invalid rows, gaps, stale prices and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketvane.frames import with_pushdown_barrier, estimate_num_partitions
from marketvane.functions.numbers import is_finite
from marketvane.functions.times import minutes, minutes_between, quarter_hour_number
from marketvane.operators.bars import (
    find_closes_before_gaps,
    get_minute_closes,
    build_minute_grid,
)
from marketvane.operators.features import add_return, with_returns
from marketvane.operators.quotes import QUOTE_COLUMNS, is_late, build_quote_series
from marketvane.operators.rolling import with_rolling_statistics, rolling_zscore
from marketvane.operators.series import row_count, make_shift_transform
from marketvane.scratch import checkpointed
from marketvane.settings import DEFAULT_SETTINGS, ScoreSettings

NO_SYMBOL = "(none)"
EXTREME_Z = 4.0
# A price move counts as reverted if less than this fraction of it remains after the next tick.
REVERSION_THRESHOLD = 0.25


def audit_quotes(history: DataFrame) -> DataFrame:
    """Count failures of each quality check per day and symbol. A row can fail several checks."""
    # Duplicates are rare, so count them after the shuffle, in size-bounded partitions. Partitioning
    # by symbol and quarter-hour keeps the second shuffle small and still splits skewed symbols.
    quote_counts = (
        history.fillna({"symbol": NO_SYMBOL})
        .withColumns(
            {"quarter": quarter_hour_number("minute_ts"), "is_late": is_late()}
        )
        .repartition(estimate_num_partitions(history), "symbol", "quarter")
        .groupBy("quarter", *QUOTE_COLUMNS)
        .agg(F.count("*").alias("copies"), F.count_if("is_late").alias("late"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    has_price = is_finite("price").eqNullSafe(True)
    ts, minute = F.col("ts"), F.col("minute_ts")
    return quote_counts.groupBy(F.to_date(minute).alias("trade_date"), "symbol").agg(
        F.sum("copies").alias("row_count"),
        count_rows_where(~has_price).alias("bad_price"),
        count_rows_where(has_price & (F.col("price") <= 0)).alias("nonpositive_price"),
        count_rows_where(
            ts.isNull() | (ts < minute) | (ts >= minute + minutes(1))
        ).alias("bad_ts"),
        F.sum("late").alias("late"),
        F.sum(F.col("copies") - 1).alias("repeated"),
    )


def compute_feed_progress(quotes: DataFrame, universe: DataFrame) -> DataFrame:
    """Report freshness per quoted or listed symbol, to find feeds that lag or never started."""
    has_return = F.col("ret_1m").isNotNull()
    progress = checkpointed(
        with_returns(quotes)
        .groupBy("symbol")
        .agg(
            F.max("minute_ts").alias("last_quote_minute"),
            F.max(F.when(has_return, F.col("minute_ts"))).alias("high_water_mark"),
        )
    )
    max_high_water_mark = progress.agg(F.max("high_water_mark")).scalar()
    listed_symbols = universe.select(
        F.col("name").alias("symbol"), F.lit(True).alias("listed")
    ).distinct()
    return progress.join(listed_symbols, "symbol", "full").select(
        "symbol",
        F.col("listed").isNotNull().alias("listed"),
        "last_quote_minute",
        "high_water_mark",
        minutes_between("high_water_mark", max_high_water_mark).alias("minutes_behind"),
    )


def find_gaps(quotes: DataFrame) -> DataFrame:
    """Find gaps in each symbol's quotes and count the gap minutes in which others were quoted."""
    closes = get_minute_closes(build_quote_series(quotes)).frame()
    return find_closes_before_gaps(closes, build_minute_grid(quotes)).select(
        "symbol",
        F.col("minute_ts").alias("last_before"),
        F.col("next_minute").alias("first_after"),
        (minutes_between("minute_ts", "next_minute") - 1).alias("missing_minutes"),
        (F.col("next_slot") - F.col("slot") - 1).alias("active_minutes"),
    )


def find_stale_runs(
    quotes: DataFrame, settings: ScoreSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find constant-price runs long enough to fill a volatility window with zero returns.

    Only the first and last quote of each run are kept; their positions give its length.
    """
    add_adjacent_prices = make_shift_transform(before=("price", -1), after=("price", 1))
    is_run_start = ~F.col("price").eqNullSafe(F.col("before"))
    is_run_end = ~F.col("price").eqNullSafe(F.col("after"))
    quote_count = F.col("position") - F.col("first_position") + 1
    # A window setting of n covers n + 1 returns, which require n + 2 prices.
    min_vol_run_length = settings.vol_window + 2
    min_z_run_length = settings.z_window + 2
    runs = (
        build_quote_series(quotes)
        .with_windows(
            add_adjacent_prices, before=1, after=1, running={"position": row_count()}
        )
        .where(is_run_start != is_run_end)
        .settled()
        .with_shifted(first_position=("position", -1), first_minute=("minute_ts", -1))
        .where(is_run_end & (quote_count >= min_vol_run_length))
        .with_running(run_no=row_count())
    )
    return runs.frame().select(
        "symbol",
        F.col("run_no").cast("int"),
        "first_minute",
        F.col("minute_ts").alias("last_minute"),
        "price",
        quote_count.alias("quote_count"),
        (quote_count >= min_z_run_length).alias("mutes_score"),
    )


def find_outliers(
    quotes: DataFrame, settings: ScoreSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find extreme price moves, flagged as ``reverted`` if the next tick mostly reverses them."""
    return _flag_outliers(quotes, settings).where("is_extreme").drop("is_extreme")


def drop_bad_ticks(
    quotes: DataFrame, settings: ScoreSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep quotes with a positive price, then drop outliers that revert on the next tick."""
    flagged = _flag_outliers(quotes.where(F.col("price") > 0), settings)
    is_spike = (F.col("is_extreme") & F.col("reverted")).eqNullSafe(True)
    return flagged.where(~is_spike).select(*QUOTE_COLUMNS)


def _flag_outliers(quotes: DataFrame, settings: ScoreSettings) -> DataFrame:
    def add_outlier_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        df = add_return(
            df.withColumn("next_price", F.lead("price").over(window)), window
        )
        return with_rolling_statistics(
            df, window, "ret_1m", {"zret_60m": rolling_zscore(settings.z_window)}
        )

    ticks = build_quote_series(quotes).with_windows(
        add_outlier_features, before=settings.z_window + 1, after=1
    )
    price_change = F.abs(F.col("price") - F.col("previous_price"))
    residual_change = F.abs(F.col("next_price") - F.col("previous_price"))
    return with_pushdown_barrier(ticks.frame(), ["zret_60m"]).select(
        *QUOTE_COLUMNS,
        "ret_1m",
        "zret_60m",
        (residual_change < REVERSION_THRESHOLD * price_change).alias("reverted"),
        (F.abs("zret_60m") >= EXTREME_Z).alias("is_extreme"),
    )
