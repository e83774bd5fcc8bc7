"""Tests for the physical plan properties that the jobs need in order to scale."""

import pytest
from pyspark.sql import functions as F

from marketvane import configure
from marketvane.operators.lookup import MAX_BROADCAST_BYTES, fits_broadcast
from marketvane.operators.messages import filter_valid, decode_messages
from marketvane.operators.quotes import get_last_quotes
from marketvane.operators.scoring import contributions, score_quotes
from marketvane.plans.catalog import discover_plans
from marketvane.plans.common import Market
from tests.rows import make_universe_df


@pytest.fixture
def sample(spark, data_dirs) -> Market:
    return Market(spark, data_dirs["sample"])


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_scoring_shuffles_once_by_symbol_and_once_by_minute(sample, explain):
    plan = explain(score_quotes(sample.quotes, sample.universe))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Sort [") == 1
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "SinglePartition" not in plan


def test_splitting_skewed_symbol_runs_entirely_in_jvm(strained, data_dirs, explain):
    plan = explain(Market(strained, data_dirs["sample"]).features())
    assert "hashpartitioning(symbol" in plan and "row_number(), 61, Partial" in plan
    assert "Python" not in plan and "parseJson" not in plan


@pytest.mark.parametrize(
    "name",
    ["regime_point_in_time", "regime_by_timeframe", "price_grid", "ewma_volatility"],
)
def test_chained_steps_on_split_series_do_not_rescan_quotes(
    strained, data_dirs, explain, name
):
    plan = explain(discover_plans()[name](strained, data_dirs["sample"]), "formatted")
    assert "_block" in plan
    assert 1 <= plan.count("quote_history.parquet") <= 2


def test_scan_uses_predicate_pushdown_and_column_pruning(sample, explain):
    plan = explain(sample.features(), "formatted")
    assert "LessThan(price,Infinity)" in plan and "IsNotNull(symbol)" in plan
    assert "arrived_at" not in plan


def test_last_quotes_applies_window_group_limit_before_shuffle(sample, explain):
    assert "row_number(), 5000, Partial" in explain(
        get_last_quotes(sample.quotes, 5000)
    )


def test_filtering_decoded_messages_does_not_reparse_json(sample, explain):
    decoded = decode_messages(sample.messages)
    filtered = filter_valid(decoded).where("price > 0 AND ts >= minute_ts")
    assert (
        explain(filtered).count("parseJson") == explain(decoded).count("parseJson") > 0
    )


def test_broadcast_limit_accounts_for_string_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES, "10000")
    assert fits_broadcast(session.range(10).select(F.lit("x").alias("symbol")))
    assert not fits_broadcast(
        session.range(10).select(F.lit("x" * 1000).alias("symbol"))
    )


def test_uses_skew_join_when_universe_is_too_large_to_broadcast(spark, explain):
    session = configure(spark.newSession())
    session.conf.set(MAX_BROADCAST_BYTES, "1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    features = session.range(100_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 'HOT', string(id % 99)) AS symbol",
        "id AS minute_ts",
        "sin(id) AS zret_60m",
    )
    joined = contributions(features, make_universe_df(session, HOT=(1, 0.5))).agg(
        F.count("contrib")
    )
    assert joined.collect()[0][0] == 100_000
    assert "skew=true" in explain(joined)
