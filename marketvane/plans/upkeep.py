"""Plans for quote table maintenance and feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketvane import schemas
from marketvane.jobs import maintenance
from marketvane.operators import delivery, quality
from marketvane.operators.quotes import is_valid_quote
from marketvane.plans.common import Market, open_store


def quotes_merge(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert the topic's backlog into the stored quotes, and return the merged table."""
    market = Market(spark, data_dir)
    store = open_store(spark, store_dir)
    merged_table = store.table("merged_quotes", maintenance.MERGED_QUOTES_SCHEMA)
    maintenance.upsert_quotes(
        merged_table, market.history.where(is_valid_quote()), "stored"
    )
    maintenance.merge_backlog(merged_table, store.message_rejects, market.messages)
    return merged_table.read().select("symbol", "minute_ts", "ts", "price", "origin")


def quotes_compact(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate the history, quarantine invalid rows, and return reconciliation counts."""
    store = open_store(spark, store_dir)
    return maintenance.compact_quotes(
        Market(spark, data_dir).history,
        target=store.table("compacted_history", schemas.QUOTE_HISTORY),
        quarantine=store.table("unusable_history", schemas.QUOTE_HISTORY),
    )


def quotes_retention(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Archive old quotes, and return the retained days plus each symbol's lookback rows."""
    return maintenance.archive_old_quotes(
        open_store(spark, store_dir), Market(spark, data_dir).quotes
    )


def quotes_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each type of data quality issue in the history, by symbol and day."""
    return quality.audit_quotes(Market(spark, data_dir).history)


def symbol_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote minute and feature minute for each symbol."""
    market = Market(spark, data_dir)
    return quality.compute_feed_progress(market.quotes, market.universe)


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quote gaps that cause a one-minute return to span more than a minute."""
    return quality.find_gaps(Market(spark, data_dir).quotes)


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged prices long enough to bring rolling volatility to zero."""
    return quality.find_stale_runs(Market(spark, data_dir).quotes)


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier returns and flag those that revert on the next tick."""
    return quality.find_outliers(Market(spark, data_dir).quotes)


def provider_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the provider's hourly failure rates and failure streaks."""
    return delivery.compute_hourly_failures(Market(spark, data_dir).responses)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile producer output against the topic to identify lost or duplicate quotes."""
    market = Market(spark, data_dir)
    return delivery.reconcile_deliveries(
        market.responses, market.messages, market.universe
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly quantiles of quote arrival latency, for tuning the allowed lateness."""
    return delivery.compute_hourly_latency(Market(spark, data_dir).history)


def active_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and symbol-minute counts by hour, by day and overall."""
    return delivery.estimate_feed_cardinality(Market(spark, data_dir).quotes)
