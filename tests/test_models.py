"""Tests for the models against brute-force NumPy references or held-out data."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from marketvane import schemas
from marketvane.frames import create_local_df
from marketvane.models import hidden_states
from marketvane.models.class_weights import fit_equal_risk_weights
from marketvane.models.components import connected_components
from marketvane.models.factor import compute_factor_loadings
from marketvane.models.garch import fit_garch
from marketvane.operators.scoring import LABELS
from marketvane.plans import common_sql
from marketvane.plans.common import Market
from tests.compare import as_pandas, run_sql
from tests.rows import MINUTES_PER_DAY, at, values

on_both_markets = pytest.mark.parametrize("market", ["sample", "awkward"])


def select(data_dir: str, query: str) -> pd.DataFrame:
    means_cte = common_sql.basket_means_cte("ticks")
    return as_pandas(
        run_sql(data_dir, f"WITH {common_sql.HISTORY_REGIME}, {means_cte} {query}")
    )


def z_matrix(data_dir: str) -> pd.DataFrame:
    query = "SELECT symbol, minute_ts, avg(zret_60m) AS z FROM features GROUP BY ALL HAVING z <> 0"
    return (
        select(data_dir, query)
        .pivot(index="symbol", columns="minute_ts", values="z")
        .fillna(0)
    )


def signal_matrix(data_dir: str) -> pd.DataFrame:
    query = "SELECT minute_ts, asset_class, avg(zret_60m * orientation) s FROM terms GROUP BY ALL"
    signals = select(data_dir, query).dropna()
    return signals.pivot(index="minute_ts", columns="asset_class", values="s").fillna(0)


def as_vectors(spark, matrix: pd.DataFrame):
    rows = [
        (symbol, at(minute), z) for (symbol, minute), z in matrix.stack().items() if z
    ]
    return create_local_df(spark, rows, "symbol string, minute_ts timestamp, z double")


def sector_matrix(sectors: int, size: int, minutes: int = 150) -> pd.DataFrame:
    """Simulate a few days of data per symbol as a sector factor plus noise of varying scale."""
    rng = np.random.default_rng(5)
    factors = np.repeat(rng.normal(size=(sectors, minutes)), size, axis=0)
    noise = rng.normal(size=factors.shape) * rng.uniform(
        0.4, 1.3, size=(len(factors), 1)
    )
    symbols = [f"S{index}" for index in range(len(factors))]
    return pd.DataFrame(
        factors + noise, symbols, range(0, 29 * minutes, 29)
    ).sort_index()


def compute_similarity_edges(matrix: pd.DataFrame) -> pd.DataFrame:
    unit_vectors = matrix.div(np.linalg.norm(matrix, axis=1), axis=0)
    cosines = (
        (unit_vectors @ unit_vectors.T)
        .rename_axis(index="symbol", columns="peer")
        .stack()
    )
    return (
        cosines.rename("similarity")
        .reset_index()
        .query("similarity >= 0.5 and symbol != peer")
    )


def assert_peers_match_reference(actual: pd.DataFrame, matrix: pd.DataFrame) -> None:
    ranked = compute_similarity_edges(matrix).sort_values(
        ["similarity", "peer"], ascending=[False, True]
    )
    expected, actual = (
        df.set_index(["symbol", "peer"]).sort_index()
        for df in (ranked.groupby("symbol").head(5), actual)
    )
    assert len(expected)
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-9)


def assert_groups_match_reference(actual: pd.DataFrame, matrix: pd.DataFrame) -> None:
    edges = compute_similarity_edges(matrix)
    groups = {symbol: {symbol} for symbol in matrix.index}
    for edge in edges.itertuples():
        merged = groups[edge.symbol] | groups[edge.peer]
        groups.update(dict.fromkeys(merged, merged))
    degrees = edges["symbol"].value_counts()
    expected = [
        (s, min(group), len(group), degrees.get(s, 0)) for s, group in groups.items()
    ]
    assert sorted(actual.itertuples(index=False)) == sorted(expected)


def assert_loadings_match_reference(actual: pd.DataFrame, matrix: pd.DataFrame) -> None:
    eigenvalues, eigenvectors = np.linalg.eigh(matrix @ matrix.T)
    pc1 = eigenvectors[:, -1] * np.sign(max(eigenvectors[:, -1], key=abs))
    assert len(actual) == len(matrix)
    np.testing.assert_allclose(
        actual.set_index("symbol").loading[matrix.index], pc1, atol=2e-8
    )
    np.testing.assert_allclose(
        actual.explained_share, eigenvalues[-1] / eigenvalues.sum()
    )


def assert_good_garch_fit(fit, returns: np.ndarray) -> None:
    grid = [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    alpha, beta = np.array([(fit.alpha, fit.beta), *grid]).T
    base_var = np.mean(returns**2)
    variance, loss = np.full(len(alpha), base_var), 0
    for squared_ret in returns**2:
        loss += (np.log(variance) + squared_ret / variance) / len(returns)
        variance = base_var * (1 - alpha - beta) + alpha * squared_ret + beta * variance
    assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
    assert loss[0] <= loss.min() + 1e-9
    actual = (fit.return_count, fit.base_variance, fit.loss, fit.next_vol)
    assert actual == pytest.approx(
        (len(returns), base_var, loss[0], variance[0] ** 0.5), rel=1e-9
    )


def split_volatility_levels(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split volatility levels into training (earlier dates) and holdout (latest date) sets."""
    levels = select(
        data_dir,
        """SELECT symbol, time_bucket(INTERVAL 15 MINUTE, minute_ts) AS block_ts,
            ln(0.00001 + avg(abs(ret_1m))) AS current_level
        FROM features GROUP BY ALL""",
    )
    is_latest_date = levels.block_ts >= levels.block_ts.max().normalize()
    return levels[~is_latest_date], levels[is_latest_date]


def assert_beats_baselines(forecasts: pd.DataFrame, data_dir: str) -> None:
    def compute_mse(prediction) -> float:
        return np.mean((forecasts.next_level - prediction).to_numpy() ** 2)

    train, _ = split_volatility_levels(data_dir)
    assert compute_mse(forecasts.predicted_level) < compute_mse(
        train.current_level.mean()
    )
    assert compute_mse(forecasts.predicted_level) < compute_mse(forecasts.current_level)


@on_both_markets
@pytest.mark.parametrize("plan", ["regime_analogs"])
def test_analogs_are_nearest_neighbors_among_earlier_paths(result, data_dir):
    scores = select(data_dir, "FROM regime").set_index("minute_ts").score.sort_index()

    def shift_scores(offsets: range) -> pd.DataFrame:
        return pd.DataFrame(
            {step: scores.shift(-step, "min") for step in offsets}, scores.index
        )

    paths = shift_scores(range(-29, 1)).dropna()
    outcomes = shift_scores(range(1, 16)).mean(axis=1)
    actual = as_pandas(result).set_index("minute_ts").sort_index()
    gap = pd.Timedelta(minutes=45)
    assert len(actual) and list(actual.index) == list(
        paths[paths.index[0] + gap :].index
    )
    for row in actual.itertuples():
        distances = ((paths[: row.Index - gap] - paths.loc[row.Index]) ** 2).sum(
            axis=1
        ) ** 0.5
        assert (
            row.distance == pytest.approx(distances.min()) == distances[row.analog_ts]
        )
    np.testing.assert_allclose(actual.score, scores[actual.index], atol=1e-12)
    np.testing.assert_allclose(
        actual.score_after, outcomes[actual.analog_ts], atol=1e-12
    )
    assert result["score_after"].null_count == actual.score_after.isna().sum()


def test_factor_loadings_raise_on_nonconvergence(spark, monkeypatch):
    monkeypatch.setattr("marketvane.models.factor._MAX_PRODUCTS", 1)
    with pytest.raises(ArithmeticError, match="no single factor"):
        compute_factor_loadings(as_vectors(spark, sector_matrix(sectors=3, size=2)))


def test_long_chain_forms_single_connected_component(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = create_local_df(
        spark, [*zip(chain, chain[1:]), (500, 501), (7, 7)], "a int, b int"
    )
    expected = [*((node, 0) for node in range(1, 200)), (501, 500)]
    assert sorted(values(connected_components(edges), "node", "parent")) == expected


def test_factor_loadings_match_reference_with_small_eigengap(spark):
    matrix = sector_matrix(sectors=8, size=5)
    assert_loadings_match_reference(
        as_pandas(compute_factor_loadings(as_vectors(spark, matrix))), matrix
    )


def test_chunked_garch_fit_matches_recursion(spark):
    rng = np.random.default_rng(4)
    variance = 1e-6
    returns = []
    for shock in rng.normal(size=5000):
        returns.append(shock * variance**0.5)
        variance = 5e-8 + 0.15 * returns[-1] ** 2 + 0.8 * variance
    rows = [("A", position, ret) for position, ret in enumerate(returns, start=1)]
    returns_df = create_local_df(
        spark, rows, "symbol string, position bigint, ret_1m double"
    )
    fit = fit_garch(returns_df, chunk_rows=1000).first()
    assert_good_garch_fit(fit, np.array(returns))
    assert (fit.alpha, fit.beta) == pytest.approx((0.15, 0.8), abs=0.051)


def test_identical_classes_have_no_equal_risk_weights(spark, data_dirs):
    universe = create_local_df(
        spark, [(n, "UP", "UP", 1, 0.5, str(n)) for n in (1, 2)], schemas.UNIVERSE
    )
    assert fit_equal_risk_weights(
        Market(spark, data_dirs["awkward"]).features(), universe
    ).isEmpty()


def test_hmm_recovers_simulated_regimes_and_transition_probabilities(spark):
    rng = random.Random(6)
    state = 1
    true_labels = []
    rows = []
    for minute in range(2 * MINUTES_PER_DAY):
        state = state if rng.random() < 0.94 else (state + rng.choice([1, 2])) % 3
        true_labels.append(LABELS[state])
        for asset_class in rng.sample(["bonds", "equity", "metal"], 2):
            rows.append((at(minute), asset_class, rng.gauss(1 - state, 0.7)))
    signals = create_local_df(
        spark, rows, "minute_ts timestamp, asset_class string, signal double"
    )
    classes, sequences = hidden_states.build_daily_sequences(signals)
    model = hidden_states.fit_hmm(classes, sequences)
    predicted = values(
        hidden_states.compute_regime_probabilities(model, sequences).orderBy(
            "minute_ts"
        ),
        "regime",
    )
    assert np.mean(np.array(predicted) == true_labels) > 0.92
    np.testing.assert_allclose(model.switching.diagonal(), 0.94, atol=0.03)
