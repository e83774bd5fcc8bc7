"""Tests for the stored output and idempotency of the batch jobs."""

import math
from contextlib import contextmanager, nullcontext
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketvane import ScoreSettings, schemas
from marketvane.frames import create_local_df
from marketvane.jobs import maintenance
from marketvane.jobs.backfill import backfill, bootstrap, load_history, restate
from marketvane.jobs.curves import extend_curves, get_published_curves_table
from marketvane.jobs.refresh import (
    catch_up,
    refresh_features,
    refresh_features_exactly,
    score_latest,
)
from marketvane.jobs.reports import write_dashboard, write_ranking
from marketvane.operators.baskets import (
    compute_anchored_returns,
    growth_to_returns,
    compound_returns,
)
from marketvane.operators.features import build_features
from marketvane.operators.scoring import contributions, score_quotes
from marketvane.plans.common import Market
from marketvane.plans.ingestion import universe_upsert
from marketvane.plans.reports import regime_dashboard
from tests.compare import assert_same_rows
from tests.rows import MINUTES_PER_DAY, at, make_quotes_df, make_universe_df, values

SHORT_WINDOW_SETTINGS = ScoreSettings(z_window=4, vol_window=2)


@pytest.fixture(scope="module")
def awkward(spark, data_dirs) -> Market:
    return Market(spark, data_dirs["awkward"])


@pytest.fixture(scope="module")
def universe(spark):
    return make_universe_df(spark, A=(1, 0.7), B=(-1, 0.3))


@pytest.fixture(scope="module")
def members(spark):
    return create_local_df(
        spark, [("A", "risk_on"), ("B", "risk_off")], schemas.BASKET_MEMBERS
    )


@pytest.fixture(scope="module")
def week(spark):
    """Return a week of quotes: eight a day for A, one a day for B, first day only for GONE."""
    minutes = {
        "A": [
            day * MINUTES_PER_DAY + minute for day in range(7) for minute in range(8)
        ],
        "B": [day * MINUTES_PER_DAY for day in range(7)],
        "GONE": [0, 1, 2, 2, 2, 3, 4, 5],
    }
    rows = [
        (at(m), at(m), symbol, 10 + math.sin(m))
        for symbol in minutes
        for m in minutes[symbol]
    ]
    return create_local_df(spark, rows, schemas.QUOTES)


def between(quotes, start: int, end: int):
    return quotes.where(F.col("minute_ts").between(at(start), at(end - 1)))


def assert_matches_backfill(store, quotes, universe) -> None:
    features = build_features(quotes, SHORT_WINDOW_SETTINGS)
    assert_same_rows(store.features.read(), features)
    assert_same_rows(store.contributions.read(), contributions(features, universe))
    assert_same_rows(
        store.regime.read(), score_quotes(quotes, universe, SHORT_WINDOW_SETTINGS)
    )


@contextmanager
def unreadable_before(day: int, *tables):
    """Temporarily corrupt the tables' partitions before ``day`` so that reading them fails."""
    dates = [at(offset * MINUTES_PER_DAY).date() for offset in range(day)]
    paths = [
        path
        for table in tables
        for dirs in table.folders(dates).values()
        for path in dirs
    ]
    originals = {
        file: file.read_bytes()
        for path in paths
        for file in Path(path).glob("*.parquet")
    }
    assert originals
    for file, content in originals.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in originals.items():
        file.write_bytes(content)


def test_loads_distinct_histories_with_same_path_and_size(spark, store, tmp_path):
    path = str(tmp_path / "history.parquet")
    for prices in ([1, 2], [1, 3], [1, 2]):
        pq.write_table(make_quotes_df(spark, {"A": prices}).toArrow(), path)
        load_history(store, spark.read.parquet(path))
    assert sorted(values(store.quotes.read(), "price")) == [1, 1, 2, 3]


def test_each_history_is_loaded_once(store, week, universe):
    first = week.where("symbol = 'A'")
    second = week.where("symbol <> 'A'")
    for history in (first, second, first):
        bootstrap(store, history, universe)
    row_counts = dict(values(store.summary(), "table_name", "row_count"))
    assert row_counts == {
        "quotes": 71,
        "features": 68,
        "regime_contribs": 68,
        "regime": 55,
    }
    totals = store.contributions.read().fillna(0).groupBy("minute_ts").sum("contrib")
    assert_same_rows(
        totals.toDF("minute_ts", "score"), store.regime.read().drop("label")
    )


def test_exact_incremental_refreshes_match_backfill(store, week):
    for start, end in [
        (0, 1),
        (1, 5 * MINUTES_PER_DAY + 3),
        (5 * MINUTES_PER_DAY + 3, 7 * MINUTES_PER_DAY),
    ]:
        store.quotes.append(between(week, start, end))
        refresh_features_exactly(store, SHORT_WINDOW_SETTINGS)
    assert refresh_features_exactly(store, SHORT_WINDOW_SETTINGS).isEmpty()
    assert_same_rows(store.features.read(), build_features(week, SHORT_WINDOW_SETTINGS))


def test_catch_up_scores_every_minute_without_reading_old_partitions(
    store, week, universe
):
    assert catch_up(store, universe, SHORT_WINDOW_SETTINGS).isEmpty()
    store.quotes.append(between(week, 0, 5 * MINUTES_PER_DAY + 3))
    catch_up(store, universe, SHORT_WINDOW_SETTINGS)
    store.quotes.append(between(week, 5 * MINUTES_PER_DAY + 3, 7 * MINUTES_PER_DAY))
    with unreadable_before(
        5, store.quotes, store.features, store.contributions, store.regime
    ):
        assert catch_up(store, universe, SHORT_WINDOW_SETTINGS).count() == 13
        assert catch_up(store, universe, SHORT_WINDOW_SETTINGS).isEmpty()
        assert refresh_features(store, SHORT_WINDOW_SETTINGS).isEmpty()
    assert_matches_backfill(store, week, universe)


def test_catch_up_fills_gaps_from_partial_runs(store, week, universe):
    store.quotes.append(week)
    features = refresh_features_exactly(store, SHORT_WINDOW_SETTINGS)
    score_latest(store, universe, SHORT_WINDOW_SETTINGS)
    store.contributions.append(contributions(features.where("symbol = 'B'"), universe))
    assert catch_up(store, universe, SHORT_WINDOW_SETTINGS).count() == 54
    assert_matches_backfill(store, week, universe)


def test_overwrite_invalidates_bookmarks(store, week, universe):
    store.quotes.append(week)
    catch_up(store, universe, SHORT_WINDOW_SETTINGS)
    backfill(
        store, between(week, 0, 2 * MINUTES_PER_DAY), universe, SHORT_WINDOW_SETTINGS
    )
    catch_up(store, universe, SHORT_WINDOW_SETTINGS)
    assert_matches_backfill(store, week, universe)


def test_extends_published_curves_without_reading_old_partitions(store, week, members):
    resumed_quote = create_local_df(
        store.spark,
        [(at(6 * MINUTES_PER_DAY), at(6 * MINUTES_PER_DAY), "GONE", 5.0)],
        schemas.QUOTES,
    )
    assert extend_curves(store, members).isEmpty()
    store.quotes.append(between(week, 0, 5 * MINUTES_PER_DAY + 3))
    extend_curves(store, members)
    store.quotes.append(
        between(week, 5 * MINUTES_PER_DAY + 3, 7 * MINUTES_PER_DAY).union(resumed_quote)
    )
    with unreadable_before(5, store.quotes):
        assert extend_curves(store, members).count() == 13
        assert extend_curves(store, members).isEmpty()
    expected = compound_returns(compute_anchored_returns(store.quotes.read(), members))
    assert_same_rows(
        growth_to_returns(get_published_curves_table(store).read()), expected
    )


def test_dashboard_skips_old_partitions_and_includes_late_quotes(store, week, members):
    def append_and_verify(quotes, old_days: int = 0) -> None:
        store.quotes.append(quotes)
        store.regime.replace(
            score_quotes(store.quotes.read(), make_universe_df(store.spark))
        )
        with unreadable_before(old_days, store.quotes) if old_days else nullcontext():
            dashboard = write_dashboard(store, members, length=timedelta(days=9))
        expected = compound_returns(
            compute_anchored_returns(store.quotes.read(), members)
        )
        assert_same_rows(dashboard.select(expected.columns), expected)

    def make_late_quote(minute: int):
        return create_local_df(
            store.spark, [(at(minute), at(minute), "GONE", 5.0)], schemas.QUOTES
        )

    append_and_verify(between(week, 0, 5 * MINUTES_PER_DAY + 3))
    append_and_verify(
        between(week, 5 * MINUTES_PER_DAY + 3, 7 * MINUTES_PER_DAY).union(
            make_late_quote(4 * MINUTES_PER_DAY)
        ),
        old_days=4,
    )
    append_and_verify(make_late_quote(MINUTES_PER_DAY))


def test_dashboard_plan_does_not_modify_provided_store(store, week, universe, awkward):
    assert regime_dashboard(store.spark, awkward.folder, store_dir=store.root).isEmpty()
    bootstrap(store, week, universe)
    partition_dirs = store.quotes.folders(), store.regime.folders()
    assert (
        regime_dashboard(store.spark, awkward.folder, store_dir=store.root).count() == 8
    )
    assert (store.quotes.folders(), store.regime.folders()) == partition_dirs


def test_refresh_features_reads_only_lookback_window(spark, store):
    # The latest stored minute is 20, so the lookback of 4 + 5 minutes starts at minute 11.
    prices = {
        "BUSY": list(range(1, 23)),
        "INSIDE": [*[None] * 10, 1, 2, *[None] * 9, 4],
        "OUTSIDE": [*[None] * 9, 1, 2, *[None] * 10, 4],
    }
    quotes = make_quotes_df(spark, prices)
    store.quotes.append(quotes.where(F.col("minute_ts") <= at(20)))
    refresh_features(store, SHORT_WINDOW_SETTINGS)
    store.quotes.append(quotes.where(F.col("minute_ts") > at(20)))
    assert sorted(values(refresh_features(store, SHORT_WINDOW_SETTINGS), "symbol")) == [
        "BUSY",
        "INSIDE",
    ]
    assert refresh_features(store, SHORT_WINDOW_SETTINGS).isEmpty()


def test_score_latest_is_idempotent(store, week, universe):
    assert score_latest(store, universe).isEmpty()
    assert store.regime.folders() == store.contributions.folders() == {}

    store.features.append(build_features(week))
    assert_same_rows(score_latest(store, universe), score_latest(store, universe))
    assert values(store.regime.read(), "minute_ts") == [at(6 * MINUTES_PER_DAY + 7)]
    assert values(store.contributions.read(), "symbol") == ["A"]


def test_restate_overwrites_only_changed_partitions(store, week, universe):
    live_quotes = week.where(F.col("minute_ts") != at(6 * MINUTES_PER_DAY + 2))
    store.regime.append(score_quotes(live_quotes, universe, SHORT_WINDOW_SETTINGS))
    # Add an orphan minute, in its own partition, that a full recompute would not produce.
    store.regime.append(
        create_local_df(
            store.spark, [(at(9 * MINUTES_PER_DAY), 0.0, "NEUTRAL")], schemas.REGIME
        )
    )

    restate(store, week, universe, SHORT_WINDOW_SETTINGS)
    assert_matches_backfill(store, week, universe)
    assert len(store.regime.superseded()) == 2

    tables = (store.features, store.contributions, store.regime)
    partition_dirs = [table.folders() for table in tables]
    assert (
        restate(store, week, universe, SHORT_WINDOW_SETTINGS)
        .where("label_changed")
        .isEmpty()
    )
    assert [table.folders() for table in tables] == partition_dirs


def test_partial_restate_uses_full_windows_and_preserves_older_rows(
    store, week, universe
):
    stale = score_quotes(week, universe, SHORT_WINDOW_SETTINGS).withColumn(
        "score", F.lit(9.0)
    )
    store.regime.append(stale)
    restate(
        store, week, universe, SHORT_WINDOW_SETTINGS, since=at(5 * MINUTES_PER_DAY + 2)
    )
    is_old = F.col("minute_ts") < at(5 * MINUTES_PER_DAY + 2)
    expected = (
        score_quotes(week, universe, SHORT_WINDOW_SETTINGS)
        .where(~is_old)
        .unionByName(stale.where(is_old))
    )
    assert_same_rows(store.regime.read(), expected)


def test_check_store_detects_missing_and_unreconciled_scores(store, week, universe):
    def get_violation_counts():
        report = maintenance.check_store(store).orderBy("trade_date")
        return values(report, "unscored_minutes", "unexplained_minutes")

    bootstrap(store, week, universe)
    assert get_violation_counts() == [(0, 0)] * 7
    store.regime.replace_days(
        create_local_df(
            store.spark, [(at(MINUTES_PER_DAY), 9.0, "RISK_ON")], schemas.REGIME
        )
    )
    assert get_violation_counts() == [(0, 0), (7, 1), *[(0, 0)] * 5]


def test_missing_store_produces_empty_reports(store, awkward):
    assert write_dashboard(store, awkward.basket_members).isEmpty()
    assert write_ranking(store).isEmpty()


def test_scored_minute_without_quotes_has_null_curves(store, awkward):
    store.regime.append(
        create_local_df(store.spark, [(at(0), 0.0, "NEUTRAL")], schemas.REGIME)
    )
    assert values(
        write_dashboard(store, awkward.basket_members), "score", "ret_fx"
    ) == [(0, None)]


def test_merge_backlog_is_idempotent(store, awkward):
    table = store.table("merged", maintenance.MERGED_QUOTES_SCHEMA)
    maintenance.merge_backlog(table, store.message_rejects, awkward.messages)
    merged = table.read()
    rejects = store.message_rejects.read()
    maintenance.merge_backlog(table, store.message_rejects, awkward.messages)
    assert not rejects.isEmpty()
    assert_same_rows(table.read(), merged)
    assert_same_rows(store.message_rejects.read(), rejects)


def test_compaction_deduplicates_by_earliest_arrival_and_is_idempotent(store, awkward):
    target, quarantine = (
        store.table(name, schemas.QUOTE_HISTORY) for name in ("kept", "bad")
    )
    for _ in range(2):
        report = maintenance.compact_quotes(awkward.history, target, quarantine)
    assert quarantine.read().count() == sum(values(report, "rows_unusable")) > 0
    quote_groups = awkward.history.exceptAll(quarantine.read()).groupBy(
        *awkward.quotes.columns
    )
    assert_same_rows(
        target.read(), quote_groups.agg(F.min("arrived_at").alias("arrived_at"))
    )

    rerun_report = maintenance.compact_quotes(target.read(), target, quarantine)
    assert set(values(rerun_report, "rows_unusable", "rows_repeated")) == {(0, 0)}


def test_retention_preserves_all_quotes_and_recent_features(store, week):
    store.quotes.append(week)
    for _ in range(2):
        retained = maintenance.archive_old_quotes(
            store, store.quotes.read(), settings=SHORT_WINDOW_SETTINGS
        )
    tail_counts = dict(values(retained.where("is_tail").groupBy("symbol").count(), "*"))
    assert tail_counts == {"A": 5, "B": 5, "GONE": 5}

    assert_same_rows(store.all_quotes(), week)
    is_recent = F.col("minute_ts") >= at(5 * MINUTES_PER_DAY)
    assert_same_rows(
        build_features(store.quotes.read(), SHORT_WINDOW_SETTINGS).where(is_recent),
        build_features(week, SHORT_WINDOW_SETTINGS).where(is_recent),
    )


def test_retention_does_not_rebase_dashboard(store, week, universe, awkward):
    bootstrap(store, week, universe, SHORT_WINDOW_SETTINGS)
    before = write_dashboard(store, awkward.basket_members)
    maintenance.archive_old_quotes(
        store, store.quotes.read(), settings=SHORT_WINDOW_SETTINGS
    )
    assert not store.archive.read().isEmpty()
    assert_same_rows(write_dashboard(store, awkward.basket_members), before)


def test_upsert_is_order_independent_and_idempotent(spark, store, awkward):
    changes = awkward.weight_changes
    for batch in (
        changes.where("change_id > 2"),
        awkward.universe,
        changes,
        changes.limit(3),
    ):
        actual = maintenance.upsert_instruments(store, batch)
    assert_same_rows(
        actual.drop("entry_id", "change_id"), universe_upsert(spark, awkward.folder)
    )
