"""Asset-class weight estimation. Spark aggregates the history into one covariance matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketvane.frames import create_local_df
from marketvane.functions.times import minutes
from marketvane.models.signals import (
    class_names,
    class_signals,
    signal_vectors,
    vector_moments,
)
from marketvane.operators.baskets import aggregate_basket_returns, compute_mean_returns
from marketvane.scratch import checkpointed, materialized

BASIS_POINTS = 10_000

_MIN_EIGENVALUE = 1e-12
# Below this threshold, the Newton decrement shrinks on every step until rounding error dominates.
_NEWTON_DAMPING_THRESHOLD = 0.25


def fit_equal_risk_weights(features: DataFrame, universe: DataFrame) -> DataFrame:
    """Fit risk parity weights: positive, summing to 1, with equal variance contribution per class.

    The result is empty unless the signals' covariance matrix is positive definite.
    """
    signals = checkpointed(class_signals(features, universe).dropna())
    classes = class_names(signals)
    count, _, covariance = vector_moments(
        signal_vectors(signals, classes), len(classes)
    )
    rows = []
    if count > 1 and covariance.diagonal().all():
        stddevs = np.sqrt(covariance.diagonal())
        correlation = covariance / np.outer(stddevs, stddevs)
        if np.linalg.eigvalsh(correlation)[0] > _MIN_EIGENVALUE:
            weights = _solve_risk_parity(correlation) / stddevs
            volatility = stddevs * np.sqrt(count / (count - 1))
            rows = zip(classes, volatility, weights / weights.sum(), strict=True)
    schema = "asset_class string, signal_vol double, weight double"
    return create_local_df(features.sparkSession, rows, schema)


def _solve_risk_parity(matrix: np.ndarray) -> np.ndarray:
    """Solve ``x * (matrix @ x) == 1`` for positive ``x`` using the damped Newton method.

    The solution minimises the convex function ``x @ matrix @ x / 2 - sum(log(x))``.
    """
    x = np.full(len(matrix), np.sqrt(len(matrix) / matrix.sum()))
    prev_decrement = np.inf
    while True:
        gradient = matrix @ x - 1 / x
        step = np.linalg.solve(matrix + np.diag(x**-2), gradient)
        decrement = np.sqrt(abs(gradient @ step))
        if not (
            decrement < prev_decrement or prev_decrement >= _NEWTON_DAMPING_THRESHOLD
        ):
            return x
        x = x - step / (1 + decrement)
        prev_decrement = decrement


def fit_predictive_weights(
    features: DataFrame, universe: DataFrame, members: DataFrame, penalty: float = 0.01
) -> DataFrame:
    """Fit a ridge regression of the next minute's basket spread (basis points) on class signals."""
    classes = class_names(universe)
    features = materialized(
        features.select("minute_ts", "symbol", "ret_1m", "zret_60m")
    )
    targets = compute_mean_returns(
        aggregate_basket_returns(features, members, ["minute_ts"])
    ).select(
        (F.col("minute_ts") - minutes(1)).alias("minute_ts"),
        (BASIS_POINTS * (F.col("ret_risk_on") - F.col("ret_risk_off"))).alias("target"),
    )
    samples = (
        signal_vectors(class_signals(features, universe), classes)
        .join(targets.dropna(), "minute_ts")
        .select(F.array_append("vector", F.col("target")).alias("vector"))
    )
    _, means, covariance = vector_moments(samples, len(classes) + 1)
    regularised_cov = covariance[:-1, :-1] + penalty * np.eye(len(classes))
    weights = np.linalg.solve(regularised_cov, covariance[:-1, -1])
    intercept = means[-1] - weights @ means[:-1]
    rows = [
        (name, weight, intercept) for name, weight in zip(classes, weights, strict=True)
    ]
    schema = "asset_class string, weight double, intercept double"
    return create_local_df(features.sparkSession, rows, schema)
