"""Table maintenance: upserts, compaction, retention and a consistency check."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketvane import schemas
from marketvane.frames import (
    cached,
    get_distinct_dates,
    estimate_num_partitions,
    get_time_bounds,
)
from marketvane.operators.messages import (
    filter_valid,
    filter_rejected,
    decode_messages_for_caching,
)
from marketvane.operators.quotes import QUOTE_COLUMNS, is_valid_quote, split_tails
from marketvane.operators.universe import merge_entries
from marketvane.scratch import checkpointed
from marketvane.settings import DEFAULT_SETTINGS, ScoreSettings
from marketvane.sources.store import Store
from marketvane.sources.table import Table, compute_input_tag

MERGED_QUOTES_SCHEMA = f"{schemas.QUOTE_HISTORY}, origin string"
INSTRUMENTS_SCHEMA = (
    "name string, provider_symbol string, orientation int, weight double, asset_class string, "
    "effective_at timestamp, outcome string, entry_id bigint, change_id bigint"
)

_RECONCILIATION_SQL = """
SELECT minute_ts,
    count_if(origin = 'quotes') AS quote_rows,
    count_if(origin = 'features') AS feature_rows,
    count_if(origin = 'regime_contribs') AS contrib_rows,
    count_if(origin = 'regime') AS regime_rows,
    sum(amount) FILTER (WHERE origin = 'regime_contribs') AS contrib_sum,
    sum(amount) FILTER (WHERE origin = 'regime') AS score
FROM (
    SELECT minute_ts, 'regime' AS origin, score AS amount FROM regime
    UNION ALL SELECT minute_ts, 'regime_contribs', coalesce(contrib, 0) FROM regime_contribs
    UNION ALL SELECT minute_ts, 'features', NULL FROM features
    UNION ALL SELECT minute_ts, 'quotes', NULL FROM quotes
)
GROUP BY minute_ts
"""


def upsert_quotes(table: Table, quotes: DataFrame, origin: str) -> None:
    """Upsert quotes into a ``MERGED_QUOTES_SCHEMA`` table, keyed by symbol, minute and ts.

    The latest arrival sets the price, with ties broken by the highest price. A key seen from more
    than one ``origin`` is marked ``both``. Only the date partitions present in ``quotes`` are read
    and rewritten.
    """
    existing_df = table.read(get_distinct_dates(quotes))
    df = quotes.select(*QUOTE_COLUMNS, "arrived_at", F.lit(origin).alias("origin"))
    df = df.unionByName(existing_df)
    merge_keys = "minute_ts", "ts", "symbol"
    latest_arrival = F.max(F.struct("arrived_at", "price"))
    # Range partitioning by time co-locates each key's rows and clusters them by day for the write.
    merged_df = (
        df.repartitionByRange(estimate_num_partitions(df), *merge_keys)
        .groupBy(*merge_keys)
        .agg(
            latest_arrival["price"].alias("price"),
            latest_arrival["arrived_at"].alias("arrived_at"),
            F.when(F.min("origin") == F.max("origin"), F.min("origin"))
            .otherwise("both")
            .alias("origin"),
        )
    )
    table.replace_days(merged_df, rebalance=False)


def merge_backlog(table: Table, quarantine: Table, messages: DataFrame) -> None:
    """Upsert valid messages and quarantine the rest.

    Redelivered messages are deduplicated, and corrections overwrite earlier values.
    """
    with cached(decode_messages_for_caching(messages)) as decoded:
        quarantine.append(filter_rejected(decoded), compute_input_tag(messages))
        upsert_quotes(table, filter_valid(decoded), "topic")


def compact_quotes(quotes: DataFrame, target: Table, quarantine: Table) -> DataFrame:
    """Overwrite the matching date partitions of ``target`` with valid, deduplicated ``quotes``.

    ``quotes`` may be read from ``target`` itself. If it has ``arrived_at``, the earliest arrival is
    kept. Invalid rows are quarantined. Returns daily counts of input, invalid, duplicate and
    retained rows.
    """
    trade_date = F.to_date("minute_ts").alias("trade_date")
    input_counts = checkpointed(
        quotes.groupBy(trade_date).agg(
            F.count("*").alias("rows_before"),
            F.count_if(~is_valid_quote()).alias("rows_unusable"),
        )
    )
    days = get_distinct_dates(input_counts, "trade_date")
    quarantine.append(quotes.where(~is_valid_quote()), compute_input_tag(quotes))

    grouped = quotes.where(is_valid_quote()).groupBy(*QUOTE_COLUMNS)
    has_arrived_at = "arrived_at" in quotes.columns
    deduped_df = (
        grouped.agg(F.min("arrived_at").alias("arrived_at"))
        if has_arrived_at
        else grouped.count()
    )
    target.replace_days(deduped_df, days)

    output_counts = target.read(days).groupBy(trade_date).count()
    rows_kept = F.coalesce("count", F.lit(0))
    return input_counts.join(output_counts, "trade_date", "left").select(
        *input_counts.columns,
        (F.col("rows_before") - F.col("rows_unusable") - rows_kept).alias(
            "rows_repeated"
        ),
        rows_kept.alias("rows_kept"),
    )


def archive_old_quotes(
    store: Store,
    quotes: DataFrame,
    retention_days: int = 2,
    settings: ScoreSettings = DEFAULT_SETTINGS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Retain the latest ``retention_days`` calendar days of quotes and archive the rest.

    Each symbol also retains the lookback rows that its windows need, so features from the cutoff
    onward are unchanged. Quotes dated after ``as_of`` are retained but do not affect the cutoff.
    Returns the retained quotes, with lookback rows flagged by ``is_tail``.
    """
    _, latest_ts = get_time_bounds(
        quotes.where(F.col("minute_ts") <= as_of) if as_of else quotes
    )
    cutoff = latest_ts and (latest_ts - timedelta(days=retention_days - 1)).date()
    is_before_cutoff = F.col("minute_ts") < F.lit(cutoff).cast("timestamp")
    lookback_df, expired_df = split_tails(
        quotes.where(is_before_cutoff), settings.history_rows
    )

    # Write the archive first, so a failure between the two writes cannot lose data.
    store.archive.append(expired_df, compute_input_tag(quotes, cutoff, settings))
    retained_df = store.quotes.replace(
        quotes.where(~is_before_cutoff).unionByName(lookback_df)
    )
    return retained_df.withColumn("is_tail", is_before_cutoff)


def upsert_instruments(store: Store, updates: DataFrame) -> DataFrame:
    """Upsert instrument entries or weight changes and return the updated table."""
    table = store.table("instruments", INSTRUMENTS_SCHEMA, time_column=None)
    return table.replace(merge_entries(table.read(), updates))


def reconcile_minutes(store: Store) -> DataFrame:
    """Return each core table's row count, the score and the contribution sum per minute.

    The tables are queried by their SQL names, which remain registered in the session.
    """
    return store.register().spark.sql(_RECONCILIATION_SQL)


def check_store(store: Store, tolerance: float = 1e-9) -> DataFrame:
    """Return daily counts of the minutes each table covers and of cross-table mismatches.

    A minute is ``unscored`` if it has features but no score, e.g. after a failure between writes.
    It is ``unexplained`` if its contributions do not sum to its score. ``unscored_quotes`` have
    no feature row because they arrived too late, were duplicates or have no return.
    """
    has_features = F.col("feature_rows") > 0
    is_scored = F.col("regime_rows") > 0
    is_reconciled = (
        F.abs(F.col("contrib_sum") - F.col("score")) <= tolerance
    ).eqNullSafe(True)
    return (
        reconcile_minutes(store)
        .groupBy(F.to_date("minute_ts").alias("trade_date"))
        .agg(
            F.count_if(F.col("quote_rows") > 0).alias("quoted_minutes"),
            F.count_if(has_features).alias("feature_minutes"),
            F.count_if(is_scored).alias("scored_minutes"),
            F.count_if(has_features & ~is_scored).alias("unscored_minutes"),
            F.count_if(is_scored & ~is_reconciled).alias("unexplained_minutes"),
            F.sum(F.col("quote_rows") - F.col("feature_rows")).alias("unscored_quotes"),
        )
    )
