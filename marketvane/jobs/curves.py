"""Incrementally update stored basket curves from their last levels and each symbol's last price.

Published curves are append-only, so late-arriving quotes never revise them. Dashboard curves
are recomputed from the first day whose quotes have changed.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketvane import schemas
from marketvane.frames import get_time_bounds
from marketvane.operators import baskets
from marketvane.operators.quotes import filter_until, get_last_quotes
from marketvane.scratch import checkpointed
from marketvane.sources.store import Store
from marketvane.sources.table import Table, compute_content_tag

CURVES_SCHEMA = ", ".join(
    ["minute_ts timestamp"]
    + [
        f"{metric}_{basket} double"
        for metric in ("ret", "growth")
        for basket in baskets.BASKETS
    ]
)
_DAY = timedelta(days=1)


def get_published_curves_table(store: Store) -> Table:
    """Return the table that ``extend_curves`` appends to."""
    return store.table("curves", CURVES_SCHEMA)


def extend_curves(
    store: Store, members: DataFrame, until: datetime | None = None
) -> DataFrame:
    """Append and return the curve rows after the latest stored minute, up to ``until``.

    The first run starts at the earliest minute that has a return, and later runs keep that anchor.
    """
    curves = get_published_curves_table(store)
    curves.create()
    bookmark = store.bookmark(
        "curve_prices", schemas.QUOTES, [store.quotes, store.archive], curves
    )
    quotes = bookmark.current_rows()
    anchor, _ = get_time_bounds(curves.read_oldest_day())
    if anchor is None:
        factors = baskets.to_growth_factors(
            baskets.compute_anchored_returns(filter_until(quotes, until), members)
        )
        appended = curves.append(
            baskets.with_total_returns(baskets.compute_cumulative_growth(factors))
        )
    else:
        _, latest_ts = get_time_bounds(curves.read_newest_day())
        quotes_in_range = filter_until(quotes, until).where(
            F.col("minute_ts") >= anchor
        )
        new_curves = _compute_curves_after(
            curves.read_newest_day(), latest_ts, quotes_in_range, members
        )
        appended = curves.append(new_curves)
    if latest_ts := get_time_bounds(curves.read_newest_day())[1]:
        bookmark.save(_get_quotes_from_last_price(quotes, latest_ts))
    return appended


def refresh_revised_curves(
    store: Store, members: DataFrame, anchor: datetime, latest_ts: datetime
) -> Table:
    """Refresh and return the table of curves from ``anchor`` through the day of ``latest_ts``.

    The result reflects all stored quotes. The bookmark holds the last prices before the previous
    day. A run reads further back only if a late quote falls in that earlier period, or if the
    anchor or basket membership changes.
    """
    name = f"curves_{compute_content_tag(members, anchor)}"
    curves = store.table(f"state/{name}", CURVES_SCHEMA)
    bookmark = store.bookmark(
        f"{name}_prices", schemas.QUOTES, [store.quotes, store.archive]
    )
    stored_days = curves.days() if bookmark.is_saved else []
    first_day = (
        min([*bookmark.changed_days, stored_days[-1] + _DAY])
        if stored_days
        else anchor.date()
    )
    if first_day > latest_ts.date():
        return curves

    saved_quotes = bookmark.saved_rows()
    _, saved_until = get_time_bounds(saved_quotes) if stored_days else (None, None)
    if saved_until is None or saved_until.date() >= first_day:
        quotes = store.all_quotes(since=anchor)
    else:
        quotes = store.all_quotes(since=_start_of_day(saved_until.date() + _DAY)).union(
            saved_quotes
        )
    last_day = max([latest_ts.date(), *stored_days])
    quotes = filter_until(quotes, _end_of_day(last_day))

    levels = curves.read_newest_day(until=first_day - _DAY)
    revised = _compute_curves_after(
        levels, _end_of_day(first_day - _DAY), quotes, members
    )
    curves.replace_days(
        revised, [last_day, *(day for day in curves.days() if day >= first_day)]
    )
    bookmark.save(
        get_last_quotes(
            filter_until(quotes, _end_of_day(latest_ts.date() - 2 * _DAY)), 1
        )
    )
    return curves


def _compute_curves_after(
    levels: DataFrame, cutoff: datetime, quotes: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute the curves after ``cutoff``, continuing from the latest row of ``levels``."""
    is_new = F.col("minute_ts") > cutoff
    sums = baskets.compute_return_sums(
        _get_quotes_from_last_price(quotes, cutoff), members
    ).where(is_new)
    factors = baskets.to_growth_factors(baskets.compute_mean_returns(sums))
    # Seed the cumulative product by treating the latest levels as an earlier minute's factors.
    seed = levels.orderBy(F.desc("minute_ts")).limit(1).select(factors.columns)
    growth = baskets.compute_cumulative_growth(checkpointed(factors.union(seed)))
    return baskets.with_total_returns(growth.where(is_new))


def _get_quotes_from_last_price(quotes: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each symbol's last quote as of ``cutoff``, plus all later quotes."""
    last_quotes = checkpointed(get_last_quotes(filter_until(quotes, cutoff), 1))
    return last_quotes.union(quotes.where(F.col("minute_ts") > cutoff))


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def _end_of_day(day: date) -> datetime:
    return datetime.combine(day, time.max, UTC)
