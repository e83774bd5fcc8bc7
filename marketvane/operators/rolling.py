"""Rolling standard deviations and z-scores over a fixed number of rows.

Spark recomputes a sliding frame for every row, which makes ``stddev_samp`` over 61 rows the most
expensive step of a backfill. Here each row holds partial aggregates for a short stride of rows,
and each window merges them: about ``2 * sqrt(n)`` lags instead of ``n`` updates.

For numerical stability, sums are centred on a value within the window and nothing is subtracted
from a running total. An outlier therefore leaves no rounding error in later windows, and constant
values give a standard deviation of exactly 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketvane.functions.numbers import nan_to_null

# Longer windows would make the generated code too large; they use Spark's built-in aggregates.
_MAX_STRIDED_ROWS = 400


class RollingStatistic(NamedTuple):
    """A column computed from the moments of a window of ``length`` rows."""

    length: int
    column: Column


def rolling_stddev(preceding: int) -> RollingStatistic:
    """Return the rolling sample standard deviation, which is null for a single value."""
    length = preceding + 1
    return RollingStatistic(length, nan_to_null(f"_deviation{length}"))


def rolling_zscore(preceding: int) -> RollingStatistic:
    """Return the rolling z-score, which is null if all values in the window are equal."""
    length, stddev = rolling_stddev(preceding)
    return RollingStatistic(
        length, nan_to_null(F.try_divide(f"_above_mean{length}", stddev))
    )


def rolling_count(preceding: int) -> RollingStatistic:
    """Return the count of non-null values over the current row and ``preceding`` earlier rows."""
    length = preceding + 1
    return RollingStatistic(length, F.col(f"_n{length}").cast("long"))


def with_rolling_statistics(
    rows: DataFrame,
    window: WindowSpec,
    value: str,
    statistics: Mapping[str, RollingStatistic],
) -> DataFrame:
    """Add a column for each named rolling statistic of ``value``.

    Rows with a null value count towards the window length but are excluded from the aggregates.
    Their own statistics are null.
    """
    lengths = sorted({statistic.length for statistic in statistics.values()})
    add_moments = (
        _with_strided_moments
        if lengths[-1] <= _MAX_STRIDED_ROWS
        else _with_framed_moments
    )
    has_value = F.col(value).isNotNull()
    return add_moments(rows, window, value, lengths).select(
        *rows.columns,
        *(
            F.when(has_value, column).alias(name)
            for name, (_, column) in statistics.items()
        ),
    )


def _with_framed_moments(
    rows: DataFrame, window: WindowSpec, value: str, lengths: list[int]
) -> DataFrame:
    moments = {}
    for length in lengths:
        frame = window.rowsBetween(1 - length, 0)
        moments[f"_n{length}"] = F.count(value).over(frame)
        moments[f"_above_mean{length}"] = F.col(value) - F.avg(value).over(frame)
        moments[f"_deviation{length}"] = F.stddev_samp(value).over(frame)
    return rows.withColumns(moments)


def _with_strided_moments(
    rows: DataFrame, window: WindowSpec, value: str, lengths: list[int]
) -> DataFrame:
    stride = math.ceil(math.sqrt(lengths[-1]))
    # Split each window into (lag, size) segments: full strides, then the remainder.
    segments_by_length = {
        length: [(lag, min(stride, length - lag)) for lag in range(0, length, stride)]
        for length in lengths
    }
    distinct_segments = sorted(
        {segment for segments in segments_by_length.values() for segment in segments}
    )

    rows = _with_partial_aggregates(
        rows, window, value, stride, {size for _, size in distinct_segments}
    )
    rows = rows.withColumns(
        {
            f"_piece{lag}_{size}": _lag(f"_summary{size}", lag, window)
            for lag, size in distinct_segments
        }
    )
    sums, moments = {}, {}
    for length, segments in segments_by_length.items():
        # Re-centre each segment's sums from its pivot to the current row's value.
        segment_cols = [f"_piece{lag}_{size}" for lag, size in segments]
        shift = f"({{0}}.pivot - `{value}`)"
        n = f"_n{length}"
        total = f"_total{length}"
        sum_sq = f"_squares{length}"
        sums[n] = _sum_of("coalesce({0}.n, 0)", segment_cols)
        sums[total] = _sum_of(
            f"coalesce({{0}}.total + {{0}}.n * {shift}, 0)", segment_cols
        )
        sums[sum_sq] = _sum_of(
            f"coalesce({{0}}.squares + {shift} * (2 * {{0}}.total + {{0}}.n * {shift}), 0)",
            segment_cols,
        )
        moments[f"_above_mean{length}"] = F.expr(f"0 - try_divide({total}, {n})")
        moments[f"_deviation{length}"] = F.expr(
            f"sqrt(try_divide({sum_sq} - try_divide({total} * {total}, {n}), {n} - 1))"
        )
    return rows.withColumns(sums).withColumns(moments)


def _with_partial_aggregates(
    rows: DataFrame, window: WindowSpec, value: str, stride: int, sizes: set[int]
) -> DataFrame:
    """Add the count, sum and sum of squares of the last ``size`` values, centred on the latest."""
    lag_cols = [f"_value{lag}" for lag in range(stride)]
    centred_cols = [f"_offset{lag}" for lag in range(stride)]
    partial_aggs = {
        f"_summary{size}": F.struct(
            F.coalesce(*lag_cols[:size]).alias("pivot"),
            _sum_of("int({0} is not null)", lag_cols[:size]).alias("n"),
            _sum_of("{0}", centred_cols[:size]).alias("total"),
            _sum_of("{0} * {0}", centred_cols[:size]).alias("squares"),
        )
        for size in sorted(sizes)
    }
    centred_exprs = [F.expr(f"coalesce({name} - _pivot, 0)") for name in lag_cols]
    return (
        rows.withColumns(
            {name: _lag(value, lag, window) for lag, name in enumerate(lag_cols)}
        )
        .withColumn("_pivot", F.coalesce(*lag_cols))
        .withColumns(dict(zip(centred_cols, centred_exprs, strict=True)))
        .withColumns(partial_aggs)
    )


def _lag(column: str, offset: int, window: WindowSpec) -> Column:
    return F.lag(column, offset).over(window) if offset else F.col(column)


def _sum_of(template: str, columns: Iterable[str]) -> Column:
    """Sum the SQL expression ``template`` across ``columns``, substituting each for ``{0}``."""
    return F.expr(" + ".join(template.format(column) for column in columns))
