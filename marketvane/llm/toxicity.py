"""Toxicity scoring with a weighted lexicon.

A text's score is the logistic function of a bias plus its length-normalised sum of term weights.
A lexicon can be written by hand, learned from labelled texts, or both.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketvane.llm.batches import TextKernel, map_texts
from marketvane.llm.columns import sanitize_text, with_struct_fields
from marketvane.llm.lexicon import STEM_WILDCARD, TermMatcher, plain_texts
from marketvane.models.kernels import register_pickle_by_value
from marketvane.operators.lookup import lookup
from marketvane.scratch import materialized

register_pickle_by_value(__name__)

# Common English insults, context-dependent insults, and harmless phrases that contain them.
_INSULTS = "asshole bastard bitch cretin dumbass idiot imbecile jackass moron scumbag"
_HARSH_WORDS = "clown disgusting dumb filth freak garbage jerk loser pathetic scum stupid trash ugly worthless"
_HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "freak accident",
    "garbage collect*",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
    "ugly duckling",
)

_SHORT_TEXT_WORDS = 200
_STEM_LENGTHS = range(4, 9)
_MIN_EVIDENCE = 8.0
_MIN_PRECISION = 0.5
_L2_PENALTY = 0.05
_TOLERANCE = 1e-2


class Lexicon(NamedTuple):
    """Term weights, phrases exempt from matching, and the log odds of a text with no matches."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


ENGLISH_LEXICON = Lexicon(
    dict.fromkeys(_INSULTS.split(), 6.0) | dict.fromkeys(_HARSH_WORDS.split(), 3.0),
    _HARMLESS_PHRASES,
)


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_LEXICON,
    text_col: str = "text",
    threshold: float = 0.7,
) -> DataFrame:
    """Add each document's toxicity ``score`` (0 to 1), ``predicted`` label and matched ``terms``.

    ``predicted`` is 1 if the score is at least ``threshold``, else 0. Null and empty texts are
    scored as having no matches. Scoring is row-wise, needs no shuffle and preserves duplicates.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    def classify(
        hits: Mapping[int, int], word_count: int
    ) -> tuple[float, int, list[str]]:
        weighted_sum = sum(weights[term_id] * count for term_id, count in hits.items())
        score = _logistic(lexicon.bias + weighted_sum / _length_scale(word_count))
        return (
            score,
            int(score >= threshold),
            sorted(terms[term_id] for term_id in hits),
        )

    schema = "score double, predicted int, terms array<string>"
    return with_struct_fields(
        docs, map_texts(text_col, _make_matcher_factory(lexicon, classify), schema)
    )


def fit_lexicon(
    examples: DataFrame,
    base_lexicon: Lexicon = ENGLISH_LEXICON,
    max_terms: int = 500_000,
    max_examples: int = 200_000,
) -> Lexicon:
    """Extend and reweight ``base_lexicon`` from the ``text`` of examples with ``toxic`` 0 or 1.

    Examples are deduplicated by text and label. Candidate words and stems are selected from counts
    over all examples. Each task holds every candidate in memory, so more than ``max_terms`` raises
    ``ValueError``. Weights are then fitted jointly on a hash-based sample of at most
    ``max_examples`` rows, so a word that only co-occurs with insults gets zero weight. Returns
    ``base_lexicon`` unchanged unless both classes are present.
    """
    labelled = examples.where(F.col("toxic").isin(0, 1))
    labelled = materialized(
        labelled.select(sanitize_text("text").alias("text"), "toxic").distinct()
    )
    total_count, toxic_count = labelled.agg(F.count("*"), F.sum("toxic")).first()
    if not total_count or toxic_count in (0, total_count):
        return base_lexicon
    base_terms = {text.strip() for text in plain_texts(list(base_lexicon.weights))}
    new_terms = [
        term
        for term in _select_candidate_terms(labelled, max_terms)
        if term not in base_terms
    ]
    prior = base_lexicon._replace(
        weights=dict.fromkeys(new_terms, 0.0) | dict(base_lexicon.weights)
    )

    def to_features(
        hits: Mapping[int, int], word_count: int
    ) -> list[tuple[int, float]]:
        return [
            (term_id, count / _length_scale(word_count))
            for term_id, count in hits.items()
        ]

    hash_bucket = F.pmod(F.xxhash64(F.to_json(F.struct("*"))), F.lit(total_count))
    hits = map_texts(
        "text",
        _make_matcher_factory(prior, to_features),
        "array<struct<term int, value double>>",
    )
    sampled_texts = labelled.withColumn("draw", hash_bucket).where(
        F.col("draw") < max_examples
    )
    sample = sampled_texts.select("draw", "toxic", hits.alias("hits")).orderBy(
        "draw", "toxic", "hits"
    )
    bias, *weights = _fit_weights(sample.limit(max_examples).toArrow(), prior)
    fitted = {
        term: weight
        for term, weight in zip(prior.weights, weights, strict=True)
        if weight
    }
    return Lexicon(fitted, base_lexicon.exceptions, bias)


def _length_scale(word_count: int) -> float:
    """Return a square-root length normaliser: padding dilutes one insult but cannot mask many."""
    return (1 + word_count / _SHORT_TEXT_WORDS) ** 0.5


def _logistic(log_odds: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _make_matcher_factory(
    lexicon: Lexicon, summarise: Callable
) -> Callable[[], TextKernel]:
    def build_kernel() -> TextKernel:
        matcher = TermMatcher(list(lexicon.weights), lexicon.exceptions)
        return lambda texts: [
            summarise(hits, word_count) for hits, word_count in matcher.find(texts)
        ]

    return build_kernel


def _select_candidate_terms(labelled: DataFrame, max_terms: int) -> list[str]:
    """Return words and stems associated with toxicity, by descending log-likelihood ratio."""
    plain_text = map_texts("text", lambda: plain_texts, "string")
    word_counts = materialized(
        labelled.select("toxic", plain_text.alias("plain"))
        .select(
            "toxic", F.explode(F.array_distinct(F.split("plain", " "))).alias("word")
        )
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("uses"))
    )
    base_rate = word_counts.agg(F.sum("toxic") / F.sum("uses")).first()[0]
    stems = [
        F.when(
            F.length("word") >= length,
            F.concat(F.left("word", F.lit(length)), F.lit(STEM_WILDCARD)),
        )
        for length in _STEM_LENGTHS
    ]
    toxic_rate = F.col("toxic") / F.col("uses")
    non_toxic_llr = (F.col("uses") - F.col("toxic")) * F.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    llr = F.col("toxic") * F.log(toxic_rate / base_rate) + F.coalesce(
        non_toxic_llr, F.lit(0.0)
    )
    terms = word_counts.select(
        "toxic", "uses", F.explode(F.array("word", *stems)).alias("term")
    )
    # Prune early: most terms have too few toxic occurrences to qualify even at 100% precision.
    toxic_by_term = terms.where((F.col("toxic") > 0) & (F.col("term") != "")).groupBy(
        "term"
    )
    upper_bounds = toxic_by_term.agg(
        (-F.log(F.lit(base_rate)) * F.sum("toxic")).alias("evidence")
    )
    candidates = materialized(
        upper_bounds.where(F.col("evidence") >= _MIN_EVIDENCE).select("term")
    )
    selected = materialized(
        terms.join(lookup(candidates), "term", "semi")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))
        .where((toxic_rate > max(base_rate, _MIN_PRECISION)) & (llr >= _MIN_EVIDENCE))
        .select("term", llr.alias("evidence"))
    )
    if (count := selected.count()) > max_terms:
        raise ValueError(f"a lexicon of {count} learned terms needs a larger max_terms")
    ranked = selected.toArrow().sort_by(
        [("evidence", "descending"), ("term", "ascending")]
    )
    return ranked["term"].to_pylist()


def _fit_weights(sample: pa.Table, prior: Lexicon) -> list[float]:
    """Fit a logistic regression, L2-regularised towards ``prior``.

    Returns the bias followed by the non-negative term weights.
    """
    hits = pc.list_flatten(sample["hits"])
    labels = sample["toxic"].to_numpy()
    rows = np.append(np.arange(len(labels)), pc.list_parent_indices(sample["hits"]))
    columns = np.append(
        np.zeros(len(labels), int), pc.struct_field(hits, "term").to_numpy() + 1
    )
    values = np.append(np.ones(len(labels)), pc.struct_field(hits, "value"))
    prior_coefs = np.array([prior.bias, *prior.weights.values()])

    def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = np.bincount(rows, values * coefs[columns])
        delta = coefs - prior_coefs
        loss = (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + _L2_PENALTY * delta @ delta / 2
        errors = (_logistic(log_odds) - labels)[rows]
        return (
            loss,
            np.bincount(columns, values * errors, len(coefs)) + _L2_PENALTY * delta,
        )

    curvature = np.sqrt(np.bincount(columns, values**2, len(prior_coefs))) + _L2_PENALTY
    lower_bounds = np.append(-np.inf, np.zeros(len(prior.weights)))
    return _minimise(loss_and_gradient, prior_coefs, lower_bounds, curvature).tolist()


def _minimise(
    objective: Callable, x: np.ndarray, lower_bounds: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    """Minimise a strongly convex function with lower bounds, using spectral projected gradient."""
    loss, gradient = objective(x)
    recent_losses, step_size = [loss], 1.0
    while np.abs(np.maximum(lower_bounds, x - gradient) - x).max() > _TOLERANCE:
        step = np.maximum(lower_bounds, x - step_size * gradient / curvature) - x
        loss, new_gradient = objective(x + step)
        if loss > max(recent_losses) + 1e-4 * gradient @ step:
            step_size /= 2
            continue
        step_size = (step * curvature) @ step / (step @ (new_gradient - gradient))
        x = x + step
        gradient = new_gradient
        recent_losses = [*recent_losses[-9:], loss]
    return x
