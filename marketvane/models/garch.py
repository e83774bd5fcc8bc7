"""A GARCH(1,1) model per symbol, fitted by grid search.

With the long-run variance fixed at the mean squared return, the conditional variance at ``t`` is
``base * (1 + alpha * sum(beta ** k * (ret[t - 1 - k] ** 2 / base - 1)))``. Older terms decay below
double precision, so a long series can be split into overlapping chunks whose losses are summed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketvane.functions.numbers import is_finite
from marketvane.models.kernels import register_pickle_by_value
from marketvane.operators.lookup import lookup
from marketvane.scratch import checkpointed, materialized

register_pickle_by_value(__name__)

# (alpha, beta) pairs in steps of 0.05, plus a finer grid where volatility persistence is highest.
PARAM_GRID = [(a / 20, b / 20) for b in range(20) for a in range(20 - b)] + [
    ((total - b) / 100, b / 100)
    for b in (80, 85, 88, 90, 92, 95)
    for total in (96, 97, 98, 99)
]

_NEGLIGIBLE_WEIGHT = 1e-32
_OVERLAP_ROWS = math.ceil(
    math.log(_NEGLIGIBLE_WEIGHT, max(beta for _, beta in PARAM_GRID))
)


def fit_garch(
    returns: DataFrame, min_returns: int = 100, chunk_rows: int = 20_000
) -> DataFrame:
    """Fit ``alpha`` and ``beta`` for each symbol and forecast ``next_vol``.

    ``returns`` is the output of ``build_numbered_returns``.
    """
    squared_returns = materialized(
        returns.select("symbol", "position", F.pow("ret_1m", 2).alias("square"))
    )
    symbol_stats = checkpointed(
        squared_returns.groupBy("symbol")
        .agg(F.count("*").alias("return_count"), F.avg("square").alias("base_variance"))
        .where(F.col("return_count") >= min_returns)
        .where(is_finite("base_variance") & (F.col("base_variance") > 0))
    )
    position = F.col("position")
    primary_chunk = F.floor(position / chunk_rows)
    last_chunk = F.floor(F.least(position + _OVERLAP_ROWS, "return_count") / chunk_rows)
    best_fits = (
        squared_returns.join(lookup(symbol_stats), "symbol")
        .withColumn("chunk", F.explode(F.sequence(primary_chunk, last_chunk)))
        .select(
            "symbol",
            "chunk",
            position,
            (F.col("chunk") == primary_chunk).alias("is_own"),
            (F.col("square") / F.col("base_variance")).alias("shock"),
        )
        .groupBy("symbol", "chunk")
        .applyInPandas(
            _compute_chunk_losses,
            "symbol string, chunk bigint, alpha double, beta double, loss double, level double",
        )
        .groupBy("symbol", "alpha", "beta")
        .agg(F.sum("loss").alias("loss"), F.max_by("level", "chunk").alias("level"))
        .groupBy("symbol")
        .agg(F.min(F.struct("loss", "alpha", "beta", "level")).alias("fit"))
    )
    return symbol_stats.join(best_fits, "symbol").select(
        *symbol_stats.columns,
        "fit.alpha",
        "fit.beta",
        (F.log("base_variance") + F.col("fit.loss") / F.col("return_count")).alias(
            "loss"
        ),
        F.sqrt(F.col("base_variance") * F.col("fit.level")).alias("next_vol"),
    )


def _compute_chunk_losses(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Return a chunk's total loss and final variance per grid point, relative to base variance."""
    rows = rows.sort_values("position")
    shocks = rows["shock"].to_numpy()
    start = int((~rows["is_own"]).sum())
    excess = {
        beta: _decayed_cumsum(shocks - 1, beta)[start:]
        for beta in {beta for _, beta in PARAM_GRID}
    }
    results = []
    for alpha, beta in PARAM_GRID:
        variance_ratios = 1 + alpha * excess[beta]
        loss = np.sum(
            np.log(variance_ratios[:-1]) + shocks[start:] / variance_ratios[:-1]
        )
        results.append((*key, alpha, beta, loss, variance_ratios[-1]))
    return pd.DataFrame(results)


def _decayed_cumsum(values: np.ndarray, decay: float) -> np.ndarray:
    """Return 0 followed by ``decay * previous + value`` for each value.

    Uses a vectorized prefix scan that doubles the offset at each step.
    """
    sums, offset = np.concatenate([[0.0], values]), 1
    while offset < len(sums) and decay**offset > _NEGLIGIBLE_WEIGHT:
        sums[offset:] += decay**offset * sums[:-offset]
        offset *= 2
    return sums
