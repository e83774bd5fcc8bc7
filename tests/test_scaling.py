"""Tests that task memory and shuffle counts stay bounded as the input grows."""

import io
import re
import tracemalloc
from contextlib import redirect_stdout

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from marketvane import schemas
from marketvane.frames import ROWS_PER_PARTITION_KEY, create_local_df
from marketvane.jobs.maintenance import MERGED_QUOTES_SCHEMA, upsert_quotes
from marketvane.operators.quality import audit_quotes
from marketvane.operators.risk import compute_ewma_volatility
from marketvane.operators.series import MIN_BLOCK_ROWS
from marketvane.plans import live, scoring
from marketvane.plans.common import Market
from marketvane.sources.table import spans_many_days
from tests.compare import assert_same_rows
from tests.rows import MINUTES_PER_DAY, at, make_universe_df, values


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.fixture
def writes_to(monkeypatch):
    """Record the query plan of each Parquet write and return a lookup by path substring."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path, *args, **kwargs):
        plans[path] = explain_plan(writer._df)
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return lambda substring: [plan for path, plan in plans.items() if substring in path]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory) -> Market:
    """Synthetic quotes for two symbols, covering six minutes on each of two days."""
    data_dir = tmp_path_factory.mktemp("small")
    history = [
        (at(minute), at(minute), symbol, 10.0 + minute**2 % 7, at(minute, 1))
        for symbol in "AB"
        for minute in (*range(6), *range(MINUTES_PER_DAY, MINUTES_PER_DAY + 6))
    ]
    tables = {
        "quote_history": create_local_df(spark, history, schemas.QUOTE_HISTORY),
        "universe": make_universe_df(spark, A=(1, 1.0), B=(-1, 0.5)),
        "basket_members": create_local_df(
            spark, [("A", "risk_on")], schemas.BASKET_MEMBERS
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{data_dir}/{name}.parquet")
    return Market(spark, data_dir)


def test_replay_stages_batches_without_a_shuffle(small, writes_to):
    assert (
        values(live.stream_idle_close(small.spark, small.folder), "tick_count")
        == [2] * 12
    )
    (staging_plan,) = writes_to("/waiting")
    assert "Exchange" not in staging_plan


def test_live_curves_are_written_from_materialized_minutes_not_ticks(small, writes_to):
    assert live.stream_basket_curves(small.spark, small.folder).count() == 11
    plans = writes_to("/basket_curves/") + writes_to("/curve_levels/")
    assert plans and not any("symbol" in plan for plan in plans)


def test_live_features_spanning_few_days_are_not_rebalanced_on_write(small, writes_to):
    assert_same_rows(live.stream_features(small.spark, small.folder), small.features())
    plans = writes_to("/features/")
    assert plans and not any("REBALANCE" in plan for plan in plans)


def test_spans_many_days_detects_long_history(spark):
    days = [(at(day * MINUTES_PER_DAY),) for day in range(60)]
    assert spans_many_days(create_local_df(spark, days, "minute_ts timestamp"))


def test_load_and_restatement_each_write_features_once(small, writes_to):
    report = scoring.store_sql_tables(small.spark.newSession(), small.folder)
    assert (
        sorted(values(report, "quote_rows", "feature_rows")) == [(2, 0)] + [(2, 2)] * 11
    )
    assert len(writes_to("/features/")) == 2 and not writes_to("/step-")
    for table in ("/quotes/", "/features/", "/regime_contribs/"):
        assert not any("REBALANCE" in plan for plan in writes_to(table))


def test_restating_live_scores_materializes_features_once(small, writes_to):
    comparison = scoring.regime_restatement(small.spark, small.folder)
    assert values(comparison, "label_changed") == [False] * 11
    (features_plan,), (live_plan,) = writes_to("/features/"), writes_to("/step-")
    assert features_plan.count("Exchange") == 1
    assert "Aggregate" not in live_plan.rpartition("Exchange")[2]


def test_late_quote_job_stores_quotes_without_a_shuffle(small, store, writes_to):
    assert live.stream_late_quotes(
        small.spark, small.folder, store_dir=store.root
    ).isEmpty()
    assert_same_rows(store.quotes.read(), small.quotes)
    assert not any(
        "Exchange" in plan for plan in writes_to("/waiting") + writes_to("/quotes/")
    )


def test_released_minutes_require_one_shuffle(small, writes_to):
    assert (
        values(live.stream_minute_close(small.spark, small.folder), "tick_count")
        == [1] * 22
    )
    plans = writes_to("/released_minutes/")
    assert max(plan.count("+- Exchange") for plan in plans) == 1


@pytest.fixture
def in_small_parts(small) -> Market:
    """The 24 quotes from ``small``, in a session that targets five rows per partition."""
    session = small.spark.newSession()
    session.conf.set(ROWS_PER_PARTITION_KEY, "5")
    return Market(session, small.folder)


def test_upsert_shuffles_quotes_once(in_small_parts, store, writes_to):
    table = store.table("merged", MERGED_QUOTES_SCHEMA)
    for origin in ("stored", "topic"):
        upsert_quotes(table, in_small_parts.history, origin)
    assert values(table.read(), "origin") == ["both"] * 24
    assert [plan.count("Exchange") for plan in writes_to("/merged/")] == [1, 1]


def get_shuffle_partition_counts(plan: str) -> list[int]:
    """Return the partition count of each hash shuffle in a plan, in reverse execution order."""
    return list(map(int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)))


def test_audit_counts_duplicates_in_bounded_partitions(in_small_parts):
    audit = audit_quotes(in_small_parts.history.union(in_small_parts.history))
    plan = explain_plan(audit)
    assert get_shuffle_partition_counts(plan)[-1] == 10
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    assert values(audit, "row_count", "repeated") == [(12, 6)] * 4


@pytest.mark.parametrize(("block_rows", "shuffles"), [(1000, 1), (3, 4)])
def test_ewma_volatility_uses_bounded_partitions(
    small, in_small_parts, block_rows, shuffles
):
    in_small_parts.spark.conf.set(MIN_BLOCK_ROWS, block_rows)
    volatility = compute_ewma_volatility(in_small_parts.quotes)
    assert (
        get_shuffle_partition_counts(explain_plan(volatility))[:shuffles]
        == [5] * shuffles
    )
    assert_same_rows(volatility, compute_ewma_volatility(small.quotes))
