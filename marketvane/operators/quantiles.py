"""Quantiles for groups too large to sort in a single partition."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketvane.operators.lookup import lookup
from marketvane.operators.series import Series, RunningAggregate
from marketvane.scratch import checkpointed

# An estimate is one of the group's n values, with a rank error of up to about n / ACCURACY.
ACCURACY = 10_000
_BRACKET_MARGIN = 10 / ACCURACY


def approx_quantiles(
    value_col: Column | str, levels: Mapping[str, float]
) -> list[Column]:
    """Return aggregate columns that estimate the named quantiles from one mergeable sketch."""
    quantiles = F.percentile_approx(value_col, list(levels.values()), ACCURACY)
    return [quantiles[index].alias(name) for index, name in enumerate(levels)]


def compute_score_percentiles(
    regime: DataFrame, percentiles: Sequence[int] = (1, 5, 10, 20, 50, 80, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the per-minute score, as candidate label thresholds."""
    thresholds = F.percentile_approx(
        "score", [pct / 100 for pct in percentiles], ACCURACY
    )
    threshold_map = F.map_from_arrays(F.lit(list(percentiles)), thresholds)
    return (
        regime.agg(
            F.count("*").alias("minute_count"), threshold_map.alias("by_percent")
        )
        .select("minute_count", F.explode("by_percent").alias("pct", "threshold"))
        .select("pct", "minute_count", "threshold")
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` of non-null ``value_col`` per group. Reads ``df`` twice.

    A quantile sketch brackets the median. Only the count of values outside the bracket matters, so
    they are clamped and aggregated before the shuffle, and only the few inside are sorted.
    """
    df = df.where(F.col(value_col).isNotNull())
    brackets = df.groupBy(*keys).agg(
        F.count("*").alias("size"),
        *approx_quantiles(
            value_col, {"low": 0.5 - _BRACKET_MARGIN, "high": 0.5 + _BRACKET_MARGIN}
        ),
    )
    # In a small group the bracket is narrower than one row and may miss a middle value.
    is_bracketed = F.col("size") * _BRACKET_MARGIN >= 2
    clamped = (
        F.when(is_bracketed & (F.col(value_col) < F.col("low")), -math.inf)
        .when(is_bracketed & (F.col(value_col) > F.col("high")), math.inf)
        .otherwise(F.col(value_col))
    )
    value_counts = checkpointed(
        df.join(lookup(checkpointed(brackets)), list(keys))
        .groupBy(*keys, "size", clamped.alias("value"))
        .agg(F.count("*").alias("copies"))
    )
    rank = RunningAggregate(F.sum, F.col("copies"))
    ranked = Series.balanced(value_counts, keys, ["value"]).with_running(rank=rank)
    median_rank = F.col("size") / 2
    median_rows = ranked.frame().where(
        median_rank.between(F.col("rank") - F.col("copies"), F.col("rank"))
    )
    return median_rows.groupBy(*keys).agg(F.avg("value").alias("median"))
