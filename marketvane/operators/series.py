"""Window functions over series that are too large for a single task.

``Window.partitionBy("symbol")`` processes all of a symbol's rows in one task, and an unpartitioned
window does so for the whole dataset. A ``Series`` splits long series into consecutive blocks and
evaluates the window per block. Each block gets the context it needs from the others: a few overlap
rows or one row of aggregates. Results match those of a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketvane.frames import estimate_num_partitions
from marketvane.functions.times import MINUTES_PER_DAY, minute_number
from marketvane.scratch import materialized
from marketvane.session import get_shuffle_partitions

MIN_BLOCK_ROWS = "spark.marketvane.series.minBlockRows"

_DEFAULT_MIN_BLOCK_ROWS = 50_000
_BLOCKS_PER_PARTITION = 8
_MAX_BLOCKS = 50_000
_SAMPLES_PER_BLOCK = 20

_BLOCK = "_block"
_COPY = "_copy"
_LENT = "_lent"
_LONG = "_long"
_TIME = "_time"


class RunningAggregate(NamedTuple):
    """A cumulative aggregate of ``value``, including the current row if ``inclusive`` is set.

    The aggregate must be able to merge its own partial results: sum, product, min or max.
    """

    aggregate: Callable[[str], Column]
    value: Column
    inclusive: bool = True

    def over(self, column: str, window: WindowSpec) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.aggregate(column).over(frame)


def row_count() -> RunningAggregate:
    """Return a running count that numbers the rows of a series from 1."""
    return RunningAggregate(F.sum, F.lit(1))


def make_shift_transform(
    **shifts: tuple[str, int],
) -> Callable[[DataFrame, WindowSpec], DataFrame]:
    """Build the lead/lag transform of ``Series.with_shifted`` for ``Series.with_windows``."""
    return lambda df, window: df.withColumns(
        {
            name: F.lead(column, offset).over(window)
            for name, (column, offset) in shifts.items()
        }
    )


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted ascending by ``order``; no keys means one series.

    The first order column must not be null, and tied rows must be interchangeable. ``is_cut`` is a
    predicate matching the series that are split into blocks, or None if there are none.
    ``parts`` is the number of shuffle partitions, or None to let Spark decide.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: Column | None = None
    parts: int | None = None

    @classmethod
    def balanced(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Series:
        """Eagerly count the rows per series, and split those large enough to cause skew.

        Block boundaries are sampled from the data, so blocks are evenly sized however the rows
        are distributed over time. Sampling only affects partitioning, never results. If no series
        needs splitting, this uses a plain window with a single shuffle.
        """
        keys, order = tuple(keys), tuple(order)
        series_id = F.xxhash64(F.lit(0), *keys)
        series_counts = df.groupBy(series_id).count()
        total_rows, max_series_rows = series_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        block_size = _compute_block_size(df, total_rows or 0)
        if not total_rows or max_series_rows <= 2 * block_size:
            return cls(df, keys, order)

        boundaries = _sample_block_boundaries(
            df, _position(df, series_id, order), block_size
        )
        if len(set(boundaries)) < len(boundaries):
            # Duplicates of one row fill a whole block. Add a unique ID as a tiebreaker, and
            # materialize it so that the IDs stay the same across task retries.
            df = materialized(df.withColumn(_COPY, F.monotonically_increasing_id()))
            order = (*order, _COPY)
            boundaries = _sample_block_boundaries(
                df, _position(df, series_id, order), block_size
            )
        if not boundaries:
            return cls(df, keys, order)
        is_split = series_id.isin(sorted({series for series, _ in boundaries}))
        sort_key = F.when(is_split, _position(df, series_id, order))
        return cls(
            _with_block(df, sort_key, [boundary for _, boundary in boundaries]),
            keys,
            order,
            is_split,
        )

    @classmethod
    def by_calendar(
        cls,
        df: DataFrame,
        keys: Sequence[str] = (),
        time_col: str = "minute_ts",
        days: int = 1,
        newest_first: bool = False,
    ) -> Series:
        """Split into blocks of ``days`` days, for series with at most about one row per minute.

        The interval bounds the block size, so no upfront count is needed.
        """
        sign = -1 if newest_first else 1
        block_id = F.floor(minute_number(time_col) / (days * MINUTES_PER_DAY))
        df = df.withColumns(
            {_BLOCK: block_id * sign, _TIME: F.unix_micros(time_col) * sign}
        )
        return cls(df, tuple(keys), (_TIME,), F.lit(True))

    def frame(self) -> DataFrame:
        """Return the DataFrame without the internal block-tracking columns."""
        return self.rows.drop(_BLOCK, _COPY, _LONG, _TIME)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply ``func`` to add columns or filter rows. It must pass unknown columns through."""
        return replace(self, rows=func(self.rows))

    def where(self, condition: Column) -> Series:
        """Keep the rows that meet ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def in_bounded_parts(self) -> Series:
        """Eagerly count the rows and size later shuffles to limit the rows per partition."""
        return replace(self, parts=estimate_num_partitions(self.rows))

    def settled(
        self, materialize: Callable[[DataFrame], DataFrame] = materialized
    ) -> Series:
        """Materialize the rows if any series is split, so the next step does not recompute them."""
        return self if self.is_cut is None else self.transform(materialize)

    def with_long_series_saved(self) -> Series:
        """Materialize only the split series, ahead of multiple window steps.

        Overlap rows and block aggregates are then read from that copy, so all the steps together
        need only one more scan of the source.
        """
        if self.is_cut is None:
            return self
        split_df = materialized(self.rows.where(self.is_cut)).withColumn(
            _LONG, F.lit(True)
        )
        unsplit_df = self.rows.where(~self.is_cut).withColumn(_LONG, F.lit(False))
        return replace(
            self,
            rows=unsplit_df.union(split_df),
            keys=(*self.keys, _LONG),
            is_cut=F.col(_LONG),
        )

    def with_windows(
        self,
        func: Callable[[DataFrame, WindowSpec], DataFrame],
        before: int = 0,
        after: int = 0,
        running: Mapping[str, RunningAggregate] | None = None,
    ) -> Series:
        """Apply ``func`` to add window columns using ``before`` preceding, ``after`` following rows.

        ``running`` aggregates are computed in the same shuffle. When they are given, ``func`` may
        see one row of nulls before the first row of a series.
        """
        running = running or {}
        df = self.rows.withColumns({name: agg.value for name, agg in running.items()})
        keys = self.keys
        if self.is_cut is not None:
            overlaps = ((before, F.desc), (after, F.asc))
            context_dfs = [
                self._edge_rows(size, sort_order)
                for size, sort_order in overlaps
                if size
            ]
            if running:
                context_dfs.append(self._earlier_totals(df, running))
            df = df.withColumn(_LENT, F.lit(False))
            for context_df in context_dfs:
                context_df = context_df.withColumn(_LENT, F.lit(True))
                df = df.unionByName(context_df, allowMissingColumns=True)
            keys = (*keys, _BLOCK)
        if self.parts and keys:
            df = df.repartition(self.parts, *keys)

        window = Window.partitionBy(*keys).orderBy(*self.order)
        df = df.withColumns(
            {name: agg.over(name, window) for name, agg in running.items()}
        )
        df = func(df, window)
        return replace(self, rows=df if self.is_cut is None else _drop_overlap_rows(df))

    def with_shifted(self, **shifts: tuple[str, int]) -> Series:
        """Add a lead column for each ``name=(column, offset)``; a negative offset gives a lag."""
        offsets = [0, *(offset for _, offset in shifts.values())]
        return self.with_windows(
            make_shift_transform(**shifts), before=-min(offsets), after=max(offsets)
        )

    def with_running(self, **aggregates: RunningAggregate) -> Series:
        """Add a column for each running aggregate."""
        return self.with_windows(lambda df, _: df, running=aggregates)

    def _earlier_totals(
        self, df: DataFrame, running: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Return a row per block aggregating all earlier blocks. Null sort keys place it first."""
        preceding_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        agg_exprs = {name: agg.aggregate(name) for name, agg in running.items()}
        return (
            df.where(self.is_cut)
            .groupBy(*self.keys, _BLOCK)
            .agg(*(column.alias(name) for name, column in agg_exprs.items()))
            .withColumns(
                {
                    name: column.over(preceding_window)
                    for name, column in agg_exprs.items()
                }
            )
        )

    def _edge_rows(
        self, num_rows: int, sort_order: Callable[[str], Column]
    ) -> DataFrame:
        """Return the ``num_rows`` overlap rows on one side of each block.

        Spark applies the rank filter before the shuffle, so only boundary rows are shuffled. Each
        is then replicated to every block with a row within ``num_rows`` positions of it, so an
        overlap can span multiple blocks.
        """
        block_window = Window.partitionBy(*self.keys, _BLOCK).orderBy(
            *map(sort_order, self.order)
        )
        series_window = Window.partitionBy(*self.keys).orderBy(
            sort_order(_BLOCK), "_rank"
        )
        nearby_blocks = F.collect_set(_BLOCK).over(
            series_window.rowsBetween(-num_rows, -1)
        )
        return (
            self.rows.where(self.is_cut)
            .withColumn("_rank", F.row_number().over(block_window))
            .where(F.col("_rank") <= num_rows)
            .withColumn("_near", nearby_blocks)
            .withColumn(_BLOCK, F.explode(F.array_remove("_near", F.col(_BLOCK))))
            .drop("_rank", "_near")
        )


def _drop_overlap_rows(df: DataFrame) -> DataFrame:
    return df.where(~F.col(_LENT)).drop(_LENT)


def _compute_block_size(df: DataFrame, total_rows: int) -> int:
    """Return the rows per block, scaled with the input to give at most ``_MAX_BLOCKS`` blocks."""
    spark = df.sparkSession
    num_blocks = min(_BLOCKS_PER_PARTITION * get_shuffle_partitions(spark), _MAX_BLOCKS)
    min_block_size = int(spark.conf.get(MIN_BLOCK_ROWS, str(_DEFAULT_MIN_BLOCK_ROWS)))
    return max(min_block_size, math.ceil(total_rows / num_blocks))


def _position(df: DataFrame, series_id: Column, order: Sequence[str]) -> Column:
    """Build the row's sort key as a struct that round-trips through JSON."""
    dtypes = dict(df.dtypes)
    sort_fields = [
        F.unix_micros(name).alias(name) if dtypes[name] == "timestamp" else name
        for name in order
    ]
    return F.struct(series_id.alias("series"), *sort_fields)


def _sample_block_boundaries(
    df: DataFrame, sort_key: Column, block_size: int
) -> list[tuple[int, str]]:
    """Return sorted (series ID, JSON sort key) pairs about ``block_size`` rows apart per series."""
    stride = min(_SAMPLES_PER_BLOCK, block_size)
    series_window = Window.partitionBy("position.series")
    ranked_df = (
        df.sample(stride / block_size, seed=0)
        .select(sort_key.alias("position"))
        .select(
            "position",
            F.row_number().over(series_window.orderBy("position")).alias("rank"),
            F.count("*").over(series_window).alias("sampled"),
        )
    )
    has_enough_remaining = F.col("sampled") - F.col("rank") >= stride / 2
    boundaries_df = ranked_df.where(
        (F.col("rank") % stride == 0) & has_enough_remaining
    )
    boundary_rows = boundaries_df.select(
        "position.series", "rank", F.to_json("position")
    ).collect()
    return [(series_id, boundary) for series_id, _, boundary in sorted(boundary_rows)]


def _with_block(df: DataFrame, sort_key: Column, boundaries: list[str]) -> DataFrame:
    """Assign each row a block ID: the number of sorted ``boundaries`` at or before ``sort_key``.

    The binary search is unrolled into one projection per step, which keeps it in generated code.
    """
    df = df.withColumns({"_position": sort_key, _BLOCK: F.lit(0)})
    key_type = dict(df.dtypes)["_position"]
    boundary_array = F.parse_json(F.lit(f"[{','.join(boundaries)}]")).cast(
        f"array<{key_type}>"
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        in_upper_half = F.get(boundary_array, F.col(_BLOCK) + (2**bit - 1)) <= F.col(
            "_position"
        )
        df = df.withColumn(
            _BLOCK, F.col(_BLOCK) + F.when(in_upper_half, 2**bit).otherwise(0)
        )
    return df.drop("_position")
