"""A hidden Markov model of the market regime, fitted by Baum-Welch.

Each of the three states has a Gaussian emission per asset-class signal. Missing signals are left
out of that minute's likelihood. Days are independent sequences, so a task processes one day at a
time, and each EM iteration collects only sufficient statistics summed over all days.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketvane.frames import create_local_df
from marketvane.models.kernels import register_pickle_by_value
from marketvane.models.signals import class_names, signal_vectors
from marketvane.operators.scoring import LABELS
from marketvane.scratch import checkpointed

register_pickle_by_value(__name__)

MODEL_SCHEMA = (
    "regime string, start_probability double, switch_to map<string, double>, "
    "signal_mean map<string, double>, signal_variance map<string, double>"
)

_SUFFICIENT_STATS_SCHEMA = "name string, cell int, sum double"
_NUM_STATES = len(LABELS)
_MIN_VARIANCE = 1e-2
# Weight of the prior (the initial model) in every estimate, as a pseudo-count of minutes.
_PRIOR_MINUTES = 1.0


class HiddenMarkovModel(NamedTuple):
    """HMM parameters in ``LABELS`` order; ``means`` and ``variances`` have a column per class."""

    classes: list[str]
    start: np.ndarray
    switching: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def build_daily_sequences(
    signals: DataFrame, classes: list[str] | None = None
) -> tuple[list[str], DataFrame]:
    """Return the asset classes and one row per day with its timestamps and signal vectors.

    To apply a fitted model, pass its ``classes``. Defaults to all classes that have a signal.
    """
    signals = checkpointed(signals.dropna())
    classes = class_names(signals) if classes is None else classes
    num_partitions = signals.sparkSession.sparkContext.defaultParallelism
    sequences = (
        signal_vectors(signals, classes, missing=math.nan)
        .groupBy(F.to_date("minute_ts"))
        .agg(F.sort_array(F.collect_list(F.struct("minute_ts", "vector"))).alias("day"))
        .select(
            F.col("day.minute_ts").alias("minutes"),
            F.flatten("day.vector").alias("signals"),
        )
    )
    return classes, checkpointed(sequences.repartition(num_partitions))


def fit_hmm(
    classes: list[str], sequences: DataFrame, tolerance: float = 1e-3
) -> HiddenMarkovModel:
    """Run Baum-Welch until the log-likelihood per minute improves by less than ``tolerance``.

    The variance floor bounds the likelihood, which guarantees termination.
    """
    prior = model = HiddenMarkovModel(
        classes,
        start=np.full(_NUM_STATES, 1 / _NUM_STATES),
        switching=0.7 * np.eye(_NUM_STATES) + 0.3 / _NUM_STATES,
        means=np.outer([0.7, 0.0, -0.7], np.ones(len(classes))),
        variances=np.full((_NUM_STATES, len(classes)), 0.5),
    )
    previous_log_likelihood = -math.inf
    improvement = math.inf
    while classes and improvement >= tolerance:
        totals = (
            sequences.select("signals")
            .mapInPandas(
                partial(_compute_sufficient_stats, model=model),
                _SUFFICIENT_STATS_SCHEMA,
            )
            .groupBy("name", "cell")
            .agg(F.sum("sum").alias("sum"))
            .toPandas()
            .sort_values("cell")
        )
        stats = {
            name: cells["sum"].to_numpy() for name, cells in totals.groupby("name")
        }
        model = _reestimate(stats, prior)
        log_likelihood = stats["likelihood"][0] / stats["minutes"][0]
        previous_log_likelihood, improvement = (
            log_likelihood,
            log_likelihood - previous_log_likelihood,
        )
    return model


def compute_regime_probabilities(
    model: HiddenMarkovModel, sequences: DataFrame
) -> DataFrame:
    """Compute each minute's filtered state probabilities and the probability of a regime switch.

    Filtering uses only the day so far, so for a fixed model the results match live scoring.
    """
    probability_columns = [f"p_{label.lower()}" for label in LABELS]

    def decode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for day in (day for batch in batches for day in batch.itertuples()):
            emissions, _ = _compute_emission_densities(
                day.signals.reshape(len(day.minutes), -1), model
            )
            filtered_probs, _ = _forward(emissions, model)
            yield pd.DataFrame(filtered_probs, columns=probability_columns).assign(
                minute_ts=day.minutes,
                regime=np.array(LABELS)[filtered_probs.argmax(axis=1)],
                switch_probability=filtered_probs @ (1 - model.switching.diagonal()),
            )

    probability_fields = ", ".join(f"{name} double" for name in probability_columns)
    schema = f"minute_ts timestamp, regime string, {probability_fields}, switch_probability double"
    return sequences.mapInPandas(decode, schema)


def model_to_dataframe(spark: SparkSession, model: HiddenMarkovModel) -> DataFrame:
    """Convert the model to a DataFrame with one ``MODEL_SCHEMA`` row per regime."""
    rows = [
        (
            label,
            model.start[state],
            list(zip(LABELS, model.switching[state], strict=True)),
            list(zip(model.classes, model.means[state], strict=True)),
            list(zip(model.classes, model.variances[state], strict=True)),
        )
        for state, label in enumerate(LABELS)
    ]
    return create_local_df(spark, rows, MODEL_SCHEMA)


def load_model(spark: SparkSession, path: str) -> HiddenMarkovModel:
    """Load a model from ``model_to_dataframe`` output saved as Parquet."""
    rows = sorted(
        spark.read.parquet(path).collect(), key=lambda row: LABELS.index(row.regime)
    )
    classes = sorted(rows[0].signal_mean)
    return HiddenMarkovModel(
        classes,
        start=np.array([row.start_probability for row in rows]),
        switching=np.array(
            [[row.switch_to[label] for label in LABELS] for row in rows]
        ),
        means=np.array([[row.signal_mean[name] for name in classes] for row in rows]),
        variances=np.array(
            [[row.signal_variance[name] for name in classes] for row in rows]
        ),
    )


def _compute_emission_densities(
    signals: np.ndarray, model: HiddenMarkovModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return emission densities divided by each minute's maximum, and the log of that maximum."""
    squared_z = (signals[:, None] - model.means) ** 2 / model.variances
    log_densities = -0.5 * np.nansum(
        squared_z + np.log(2 * np.pi * model.variances), axis=2
    )
    max_log_densities = log_densities.max(axis=1, keepdims=True)
    return np.exp(log_densities - max_log_densities), max_log_densities


def _forward(
    emissions: np.ndarray, model: HiddenMarkovModel
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward pass, returning filtered state probabilities and scaling factors."""
    filtered_probs = np.empty_like(emissions)
    scales = np.empty(len(emissions))
    predicted_probs = model.start
    for minute in range(len(emissions)):
        scales[minute] = predicted_probs @ emissions[minute]
        filtered_probs[minute] = predicted_probs * emissions[minute] / scales[minute]
        predicted_probs = filtered_probs[minute] @ model.switching
    return filtered_probs, scales


def _forward_backward(
    signals: np.ndarray, model: HiddenMarkovModel
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return one day's state posteriors, expected transition counts and log-likelihood."""
    emissions, max_log_densities = _compute_emission_densities(signals, model)
    forward, scales = _forward(emissions, model)
    backward = np.ones_like(emissions)
    emissions /= scales[:, None]
    for minute in range(len(emissions) - 1, 0, -1):
        backward[minute - 1] = model.switching @ (emissions[minute] * backward[minute])
    transitions = model.switching * (forward[:-1].T @ (emissions * backward)[1:])
    return (
        forward * backward,
        transitions,
        np.log(scales).sum() + max_log_densities.sum(),
    )


def _compute_sufficient_stats(
    batches: Iterable[pd.DataFrame], model: HiddenMarkovModel
) -> Iterator[pd.DataFrame]:
    for flat_signals in (
        flat_signals for batch in batches for flat_signals in batch["signals"]
    ):
        signals = flat_signals.reshape(-1, len(model.classes))
        posteriors, transitions, log_likelihood = _forward_backward(signals, model)
        filled_signals = np.nan_to_num(signals)
        stats = {
            "minutes": len(signals),
            "likelihood": log_likelihood,
            "starts": posteriors[0],
            "switches": transitions,
            "seen": posteriors.T @ ~np.isnan(signals),
            "signals": posteriors.T @ filled_signals,
            "squares": posteriors.T @ filled_signals**2,
        }
        cells = [
            (name, *cell) for name in stats for cell in enumerate(np.ravel(stats[name]))
        ]
        yield pd.DataFrame(cells, columns=["name", "cell", "sum"])


def _reestimate(
    stats: dict[str, np.ndarray], prior: HiddenMarkovModel
) -> HiddenMarkovModel:
    def add_prior(name: str, prior_values: np.ndarray) -> np.ndarray:
        return stats[name].reshape(prior_values.shape) + _PRIOR_MINUTES * prior_values

    starts = add_prior("starts", prior.start)
    transitions = add_prior("switches", prior.switching)
    counts = add_prior("seen", np.ones_like(prior.means))
    means = add_prior("signals", prior.means) / counts
    variances = (
        add_prior("squares", prior.variances + prior.means**2) / counts - means**2
    )
    # Sort states by mean signal to match their labels, with the highest as risk-on.
    order = np.argsort(-means.sum(axis=1))
    return prior._replace(
        start=(starts / starts.sum())[order],
        switching=(transitions / transitions.sum(axis=1, keepdims=True))[
            np.ix_(order, order)
        ],
        means=means[order],
        variances=np.maximum(variances, _MIN_VARIANCE)[order],
    )
