"""Live outputs: score log lines, regime change alerts and basket return curves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketvane import schemas
from marketvane.frames import get_time_bounds
from marketvane.operators import baskets
from marketvane.operators.quotes import get_last_quotes
from marketvane.operators.regimes import label_changes
from marketvane.operators.scoring import contributions, score_minutes
from marketvane.scratch import temporarily_saved
from marketvane.settings import DEFAULT_SETTINGS, ScoreSettings
from marketvane.sources.store import Store
from marketvane.sources.table import Table
from marketvane.streaming.batches import BatchHandler
from marketvane.streaming.consumer import FeatureWindows
from marketvane.streaming.minutes import ClosedTicks


def regime_lines(store: Store) -> Table:
    """Return the table of scores reported by ``make_score_reporter``, each with its ``line``."""
    return store.table("regime_lines", f"{schemas.REGIME}, line string")


def make_score_reporter(
    store: Store, emit: Callable[[str], object] | None = None
) -> BatchHandler:
    """Create a handler that stores a line per scored minute and passes each to ``emit`` in order.

    Lines are stored exactly once. ``emit`` only receives duplicates if the query stops mid-batch.
    """
    table = regime_lines(store)
    minute = F.date_format("minute_ts", "yyyy-MM-dd HH:mm:ss")
    line = F.format_string("[regime] %s score=%.3f label=%s", minute, "score", "label")

    def report_scores(scores: DataFrame, tag: str) -> None:
        lines = scores.withColumn("line", line)
        if emit is not None and not table.has_write(tag):
            for row in lines.orderBy("minute_ts").toLocalIterator():
                emit(row.line)
        table.append(lines, tag)

    return report_scores


def regime_alerts(store: Store) -> Table:
    """Return the output table of ``start_alerts``."""
    return store.table("regime_alerts", f"{schemas.REGIME}, previous_label string")


def start_alerts(
    ticks: ClosedTicks,
    store: Store,
    universe: DataFrame,
    settings: ScoreSettings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Score the ticks from ``build_closed_ticks`` and append each minute where the label changes."""
    windows = FeatureWindows(store, "alerts", settings)
    last_score_table = store.snapshot("state/last_score", schemas.REGIME)

    def append_alerts(batch_df: DataFrame, tag: str) -> None:
        scores = score_minutes(
            contributions(windows.extend(batch_df, tag), universe), settings
        )
        scores = scores.unionByName(last_score_table.read_before(tag))
        with temporarily_saved(store.spark, scores) as regime:
            last_score_table.replace(_get_latest_row(regime), tag)
            regime_alerts(store).append(label_changes(regime), tag)

    return ticks.for_each_batch(append_alerts, store, "alerts", every)


def get_live_curves_table(store: Store) -> Table:
    """Return the output table of ``start_curves``."""
    schema = (
        "minute_ts timestamp, ret_risk_on double, ret_risk_off double, ret_fx double"
    )
    return store.table("basket_curves", schema)


def start_curves(
    ticks: ClosedTicks, store: Store, members: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the three baskets' compounded returns for each minute from ``build_closed_ticks``."""
    last_prices_table = store.snapshot("state/curve_prices", schemas.QUOTES)
    last_levels_table = store.snapshot(
        "state/curve_levels",
        "anchor timestamp, minute_ts timestamp, "
        "growth_risk_on double, growth_risk_off double, growth_fx double",
    )

    def update_curves(batch_df: DataFrame, tag: str) -> None:
        previous_levels = last_levels_table.read_before(tag)
        batch_start, _ = get_time_bounds(batch_df)
        is_new = F.col("minute_ts") >= batch_start
        quotes = batch_df.unionByName(last_prices_table.read_before(tag))
        last_prices_table.replace(get_last_quotes(quotes, 1), tag)

        new_sums = baskets.compute_return_sums(quotes, members).where(is_new)
        with temporarily_saved(store.spark, new_sums) as sums:
            anchor = get_time_bounds(previous_levels, "anchor")[
                0
            ] or baskets.get_first_return_minute(sums)
            if anchor is None:
                return
            # Seed the cumulative product with the previous levels as an earlier minute's factors.
            factors = baskets.to_growth_factors(
                baskets.compute_mean_returns(sums, anchor)
            )
            factors = factors.unionByName(previous_levels.drop("anchor"))
            new_growth = baskets.compute_cumulative_growth(factors).where(is_new)
            with temporarily_saved(store.spark, new_growth) as growth:
                get_live_curves_table(store).append(
                    baskets.growth_to_returns(growth), tag
                )
                last_levels_table.replace(
                    _get_latest_row(growth).withColumn("anchor", F.lit(anchor)), tag
                )

    return ticks.for_each_batch(update_curves, store, "curves", every)


def _get_latest_row(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("minute_ts")).limit(1)
