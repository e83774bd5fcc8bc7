"""Build the dashboard and ranking chart data and write it to the store's ``reports`` folder.

A missing or empty store produces an empty report.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from marketvane import schemas
from marketvane.frames import get_time_bounds
from marketvane.jobs.curves import refresh_revised_curves
from marketvane.operators.baskets import growth_to_returns
from marketvane.operators.scoring import (
    filter_latest_minute,
    rank_contributions,
    filter_recent,
)
from marketvane.sources.store import Store

DASHBOARD_SCHEMA = (
    f"{schemas.REGIME}, ret_risk_on double, ret_risk_off double, ret_fx double"
)
RANKING_SCHEMA = f"place int, {schemas.CONTRIBUTIONS}"
DASHBOARD_LOOKBACK = timedelta(hours=6)


def write_dashboard(
    store: Store,
    members: DataFrame,
    as_of: datetime | None = None,
    length: timedelta = DASHBOARD_LOOKBACK,
) -> DataFrame:
    """Write recent scores joined with the basket curves, ordered by time.

    ``as_of`` defaults to the latest scored minute. The curves start at the earliest scored minute
    and are not rebased to the report window. The core tables are not modified.
    """
    report = store.table("reports/dashboard", DASHBOARD_SCHEMA, time_column=None)
    boundary_scores = store.regime.read_oldest_day().union(
        store.regime.read_newest_day()
    )
    anchor_ts, latest_ts = get_time_bounds(boundary_scores)
    if anchor_ts is None:
        return report.replace(report.read([]))
    as_of = as_of or latest_ts

    curves = refresh_revised_curves(store, members, anchor_ts, latest_ts).read_since(
        as_of - length
    )
    scores = filter_recent(store.regime.read_since(as_of - length), as_of, length)
    dashboard = scores.join(
        filter_recent(growth_to_returns(curves), as_of, length), "minute_ts", "left"
    )
    return report.replace(dashboard.orderBy("minute_ts")).orderBy("minute_ts")


def write_ranking(store: Store) -> DataFrame:
    """Write the contributions to the latest minute's score, ranked in descending order."""
    report = store.table("reports/contributions", RANKING_SCHEMA, time_column=None)
    ranking = rank_contributions(
        filter_latest_minute(store.contributions.read_newest_day())
    )
    return report.replace(ranking.orderBy("place")).orderBy("place")
