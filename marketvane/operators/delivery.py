"""Health metrics for quote ingestion, from the provider to the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketvane.frames import get_time_bounds
from marketvane.functions.times import MINUTES_PER_DAY, floor_minutes, seconds_between
from marketvane.operators.messages import filter_valid, decode_messages
from marketvane.operators.quantiles import approx_quantiles
from marketvane.operators.responses import match_instruments, parse_responses
from marketvane.operators.series import Series, RunningAggregate
from marketvane.scratch import materialized

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14


def compute_hourly_failures(responses: DataFrame) -> DataFrame:
    """Compute provider failure rate and longest failure streak per requested symbol and hour."""
    keys = ["provider_symbol", "hour_ts"]
    outcomes = parse_responses(responses).select(
        "provider_symbol",
        floor_minutes("fetched_at", 60).alias("hour_ts"),
        "fetched_at",
        "response_id",
        F.col("reason").isNotNull().alias("failed"),
    )
    # Gaps and islands: consecutive failures share the same running count of successes.
    streaks = (
        Series.balanced(materialized(outcomes), keys, ["fetched_at", "response_id"])
        .with_running(
            successes=RunningAggregate(F.sum, (~F.col("failed")).cast("long"))
        )
        .frame()
        .groupBy(*keys, "successes")
        .agg(F.count("*").alias("responses"), F.count_if("failed").alias("failures"))
    )
    return streaks.groupBy(*keys).agg(
        F.sum("responses").alias("response_count"),
        F.sum("failures").alias("failure_count"),
        (F.sum("failures") / F.sum("responses")).alias("failure_rate"),
        F.max("failures").alias("longest_streak"),
    )


def reconcile_deliveries(
    responses: DataFrame, messages: DataFrame, universe: DataFrame
) -> DataFrame:
    """Reconcile expected and delivered quote counts per symbol and poll.

    Only the period from the first response to the last message arrival is compared.
    """
    start, _ = get_time_bounds(responses, "fetched_at")
    _, end = get_time_bounds(messages, "arrived_at")

    def in_period(time_col: str) -> Column:
        return F.col(time_col).between(F.lit(start), F.lit(end))

    matched_responses = match_instruments(
        parse_responses(responses.where(in_period("fetched_at"))), universe
    )
    expected = filter_valid(matched_responses).select(
        "symbol", "ts", F.lit(False).alias("arrived")
    )
    delivered = (
        filter_valid(decode_messages(messages))
        .where(in_period("ts"))
        .select("symbol", "ts", F.lit(True).alias("arrived"))
    )
    delivery_status = (
        F.when(F.col("delivered") == 0, "lost")
        .when(F.col("expected") == 0, "unexpected")
        .when(F.col("delivered") > F.col("expected"), "repeated")
        .otherwise("ok")
    )
    return (
        expected.unionByName(delivered)
        .groupBy("symbol", "ts")
        .agg(
            F.count_if(~F.col("arrived")).alias("expected"),
            F.count_if("arrived").alias("delivered"),
        )
        .withColumn("verdict", delivery_status)
    )


def compute_hourly_latency(history: DataFrame) -> DataFrame:
    """Compute hourly arrival latency, in seconds from the start of each quote's minute."""
    latency = seconds_between("minute_ts", "arrived_at")
    return history.groupBy(floor_minutes("minute_ts", 60).alias("hour_ts")).agg(
        F.count("*").alias("row_count"),
        F.max(latency).alias("max_delay"),
        *approx_quantiles(latency, {"p50": 0.5, "p99": 0.99, "p999": 0.999}),
    )


def estimate_feed_cardinality(quotes: DataFrame) -> DataFrame:
    """Estimate distinct symbols and symbol-minutes per hour, per day and overall.

    Only hourly HyperLogLog sketches are built from quotes; longer periods merge those sketches.
    """
    distinct_keys = {
        "symbol_count": ("symbol",),
        "symbol_minutes": ("symbol", "minute_ts"),
    }
    hourly_sketches = quotes.groupBy(floor_minutes("minute_ts", 60).alias("hour")).agg(
        F.min("minute_ts").alias("first_minute"),
        F.count("*").alias("quote_count"),
        *(
            F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS).alias(name)
            for name, columns in distinct_keys.items()
        ),
    )
    periods = F.create_map(
        *(F.lit("hour"), F.col("hour")),
        *(F.lit("day"), floor_minutes("hour", MINUTES_PER_DAY)),
        *(F.lit("all"), F.lit(None)),
    )
    return (
        hourly_sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("first_minute")).alias("period_start"),
            F.sum("quote_count").alias("quote_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
        .drop("period")
    )
