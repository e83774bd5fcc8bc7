"""The dominant common factor of all symbols' z-scores.

The loadings are the top eigenvector of the Gram matrix ``Z @ Z.T``, where ``Z`` has a row per
symbol and a column per minute. The Gram matrix is never materialized: each matrix-vector product
takes two joins. A Krylov basis built from these products, stored as one array per symbol, finds the
eigenvector in about ten iterations. Only the small projected matrices are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketvane.operators.lookup import fits_broadcast, prepare_join_side
from marketvane.scratch import checkpointed, materialized

ZERO_LOADING = 1e-8

_TOLERANCE = 1e-9
_MAX_BASIS = 24
_MAX_PRODUCTS = 1000


def compute_factor_loadings(vectors: DataFrame) -> DataFrame:
    """Compute each symbol's ``loading`` and the factor's ``explained_share``.

    The sign is chosen so that the loading with the largest magnitude is positive.
    """
    entries = materialized(vectors)
    symbols = checkpointed(
        entries.groupBy("symbol").agg(F.sum(F.col("z") ** 2).alias("energy"))
    )
    trace = symbols.agg(F.sum("energy")).first()[0]
    if trace is None:
        return symbols.toDF("symbol", "loading").withColumn(
            "explained_share", F.lit(0.0)
        )

    eigenvalue, eigenvector = _find_top_eigenpair(
        symbols, _make_gram_operator(entries, symbols)
    )
    sign = eigenvector.agg(F.signum(F.max_by("value", F.abs("value")))).first()[0]
    loading = F.when(F.abs("value") >= ZERO_LOADING, F.col("value") * sign).otherwise(
        0.0
    )
    share = F.lit(eigenvalue / trace)
    return eigenvector.select(
        "symbol", loading.alias("loading"), share.alias("explained_share")
    )


def _make_gram_operator(
    entries: DataFrame, symbols: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies ``Z @ Z.T`` to a vector of (``symbol``, ``value``) rows."""
    can_broadcast = {
        "symbol": fits_broadcast(symbols),
        "minute_ts": fits_broadcast(entries.groupBy("minute_ts").count()),
    }

    def matvec(vector: DataFrame, join_key: str, group_key: str) -> DataFrame:
        joined = entries.join(
            prepare_join_side(vector, can_broadcast[join_key]), join_key
        )
        return joined.groupBy(group_key).agg(
            F.sum(F.col("z") * F.col("value")).alias("value")
        )

    return lambda vector: matvec(
        matvec(vector, "symbol", "minute_ts"), "minute_ts", "symbol"
    )


def _find_top_eigenpair(
    symbols: DataFrame, matvec: Callable[[DataFrame], DataFrame]
) -> tuple[float, DataFrame]:
    """Find the top eigenpair by extending the basis with the Ritz residual until convergence."""
    empty_array = F.array().cast("array<double>")
    state = symbols.select(
        "symbol", empty_array.alias("basis"), empty_array.alias("images")
    )
    # Start from a deterministic pseudo-random vector, so that symmetry in the data cannot make it
    # orthogonal to the top eigenvector.
    direction = F.xxhash64("symbol") / 2.0**63
    basis_size = 0
    for _ in range(_MAX_PRODUCTS):
        image = matvec(state.select("symbol", direction.alias("value")))
        extended_cols = {
            "basis": F.array_append("basis", direction),
            "images": F.array_append("images", F.col("value")),
        }
        state = checkpointed(
            state.join(image, "symbol").withColumns(extended_cols).drop("value")
        )
        basis_size += 1

        eigenvalue, coefs = _compute_ritz_pair(state, basis_size)
        ritz_vector = _linear_combination("basis", coefs)
        ritz_image = _linear_combination("images", coefs)
        eigenvector = state.select("symbol", ritz_vector.alias("value"))
        residual = ritz_image - eigenvalue * ritz_vector
        residual_norm = state.agg(F.sqrt(F.sum(residual**2))).first()[0]
        if residual_norm <= _TOLERANCE * eigenvalue:
            return eigenvalue, eigenvector
        if basis_size == _MAX_BASIS:
            state = state.withColumns(
                {"basis": F.array(ritz_vector), "images": F.array(ritz_image)}
            )
            residual = F.col("images")[0] - eigenvalue * F.col("basis")[0]
            basis_size = 1
        direction = residual / residual_norm
    raise ArithmeticError(f"no single factor dominates after {_MAX_PRODUCTS} products")


def _compute_ritz_pair(state: DataFrame, basis_size: int) -> tuple[float, np.ndarray]:
    """Return the largest Ritz value and the basis coefficients of its unit Ritz vector."""
    dot_products = [
        F.expr(
            f"array({', '.join(f'sum(value * {column}[{i}])' for i in range(basis_size))})"
        )
        for column in ("basis", "images")
    ]
    by_vector = state.select(
        "*", F.posexplode("basis").alias("index", "value")
    ).groupBy("index")
    _, basis_gram, projected = zip(
        *sorted(by_vector.agg(*dot_products).collect()), strict=True
    )
    inv_cholesky = np.linalg.inv(np.linalg.cholesky(basis_gram))
    eigenvalues, eigenvectors = np.linalg.eigh(
        inv_cholesky @ projected @ inv_cholesky.T
    )
    return float(eigenvalues[-1]), inv_cholesky.T @ eigenvectors[:, -1]


def _linear_combination(column: str, coefs: np.ndarray) -> Column:
    return F.expr(
        " + ".join(
            f"{column}[{i}] * {coef!r}D" for i, coef in enumerate(coefs.tolist())
        )
    )
