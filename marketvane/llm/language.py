"""Language identification using unigram models that marginalize over all segmentations.

Each language is a probability distribution over the pieces of a shared, fixed byte-level
vocabulary. A text's likelihood is summed over all of its segmentations, so it does not depend on a
particular tokenizer. Pieces never cross word boundaries, so the sum is computed once per distinct
word.

See Kudo, "Subword Regularization" (2018), for the model and its training.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketvane.llm.batches import (
    SLICE_BYTES,
    map_texts,
    with_memory_release,
    iter_text_slices,
)
from marketvane.llm.columns import sanitize_text, with_struct_fields
from marketvane.llm.lattice import Lattice, PieceIndex
from marketvane.llm.words import split_words
from marketvane.models.kernels import register_pickle_by_value
from marketvane.scratch import materialized

register_pickle_by_value(__name__)

UNDETERMINED = "und"

_LETTER_CATEGORIES = "LM"
_WORD_PIECE = re.compile(rb" | ?[a-z\x80-\xff]+")
_FIT_SUMS_SCHEMA = "lang string, size long, fit double, square double"
_UNIFORM_SMOOTHING_WEIGHT = 1e-3
_TEXT_SLICE_BYTES = 2 * SLICE_BYTES
_LATTICE_CELLS = 1 << 18
_MAX_CACHED_SCORES = 1 << 21

# How many standard deviations a text's per-byte log likelihood may fall below its language's training
# mean: a fixed margin for topic, plus one for sampling noise that scales with 1 / sqrt(word count).
_SUBJECT_DEVIATIONS = 2.0
_CHANCE_DEVIATIONS = 3.0


class LanguageModel(NamedTuple):
    """Piece log probabilities, with one column per language.

    A calibrated model also has one ``usual_fit`` row per language: the mean and standard deviation
    of the per-byte log likelihood of its training words.
    """

    languages: list[str]
    pieces: PieceIndex
    log_probabilities: np.ndarray
    usual_fit: np.ndarray | None = None


def read_pieces(rank_file: str | Path) -> list[bytes]:
    """Read a byte-level rank file and return the pieces that can occur in a lowercase word."""
    entries = Path(rank_file).read_bytes().split()[::2]
    return [
        piece
        for piece in map(base64.b64decode, entries)
        if _WORD_PIECE.fullmatch(piece)
    ]


def fit_languages(
    training_df: DataFrame,
    pieces: Sequence[bytes],
    passes: int = 3,
    max_model_bytes: int = 256 << 20,
    calibrated: bool = False,
) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a ``lang`` and at least one word.

    Word counts are aggregated once, then ``passes`` iterations of expectation-maximization run over
    the distinct words. More passes fit the training words more closely. For a given vocabulary,
    model size depends only on the number of languages, and exceeding ``max_model_bytes`` raises
    ``ValueError``. Setting ``calibrated`` adds a pass that lets the model detect texts in unknown
    languages.
    """
    index = PieceIndex(pieces)
    labelled_df = training_df.where(F.col("lang").isNotNull())
    word_counts_df = materialized(
        labelled_df.select(
            F.col("lang").cast("string"), sanitize_text("text").alias("text")
        )
        .mapInArrow(
            with_memory_release(_count_words), "lang string, word string, count long"
        )
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    max_languages = max_model_bytes // (8 * index.size)
    languages = sorted(
        row.lang
        for row in word_counts_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"a model of more than {max_languages} languages needs a larger max_model_bytes"
        )

    piece_counts = np.ones((index.size, len(languages)))
    for _ in range(passes if languages else 0):
        piece_counts = _compute_expected_counts(
            word_counts_df,
            LanguageModel(languages, index, _estimate_log_probabilities(piece_counts)),
        )
    model = LanguageModel(languages, index, _estimate_log_probabilities(piece_counts))
    return (
        model._replace(usual_fit=_compute_calibration_stats(word_counts_df, model))
        if calibrated
        else model
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add each full text's most likely language, ``lang_pred``, and its ``score`` from 0 to 1.

    The score is the language's posterior probability, temperature-scaled by the square root of the
    word count because words are not independent. Ties go to the language that sorts first. A null
    text, a text without letters or a model without languages yields ``und`` and 0. The posterior
    compares only the model's languages, so a calibrated model also adds ``is_typical``, which is
    false for ``und`` and for texts far less likely per byte than their language's training words.
    Rows are scored independently without a shuffle, and duplicates are preserved.
    """
    result_schema = "lang_pred string, score double"
    if model.usual_fit is not None:
        result_schema += ", is_typical boolean"
    return with_struct_fields(
        docs_df,
        map_texts(text, lambda: _Scorer(model), result_schema, _TEXT_SLICE_BYTES),
    )


class _Scorer:
    """A per-task text scorer that keeps a bounded cache of word likelihoods across batches."""

    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._forget()

    def __call__(self, texts: list[str]) -> list[tuple]:
        languages = self._model.languages
        is_calibrated = self._model.usual_fit is not None
        undetermined = (
            (UNDETERMINED, 0.0, False) if is_calibrated else (UNDETERMINED, 0.0)
        )
        if not languages:
            return [undetermined] * len(texts)
        words = split_words(texts, _LETTER_CATEGORIES)
        codes, unique_indices = _factorize(words.hashes)
        if self._scores.size > _MAX_CACHED_SCORES:
            self._forget()
        cache_rows = self._known.get_indexer(words.hashes[unique_indices])
        uncached_indices = unique_indices[cache_rows < 0]
        cache_rows[cache_rows < 0] = len(self._known) + np.arange(len(uncached_indices))
        self._remember(words.hashes[uncached_indices], words.spelled(uncached_indices))

        text_indices = words.owners
        word_scores = self._scores[cache_rows].T
        text_scores = np.array(
            [np.bincount(text_indices, row[codes], len(texts)) for row in word_scores],
            float,
        )
        calibration_columns = []
        if is_calibrated:
            byte_lengths = np.bincount(
                text_indices,
                _get_word_byte_lengths(words.spelled(unique_indices))[codes],
                len(texts),
            )
            calibration_columns = [
                self._is_typical(
                    text_scores, byte_lengths, np.diff(words.offsets)
                ).tolist()
            ]
        text_scores /= np.sqrt(np.maximum(1, np.diff(words.offsets)))
        posteriors = 1 / np.exp(text_scores - text_scores.max(axis=0)).sum(axis=0)
        results = zip(
            texts,
            text_scores.argmax(axis=0),
            posteriors,
            *calibration_columns,
            strict=True,
        )
        return [
            (
                (languages[best_index], *scores)
                if any(map(str.isalpha, text))
                else undetermined
            )
            for text, best_index, *scores in results
        ]

    def _is_typical(
        self, text_scores: np.ndarray, byte_lengths: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        mean, stddev = self._model.usual_fit[text_scores.argmax(axis=0)].T
        sampling_margin = _CHANCE_DEVIATIONS / np.sqrt(np.maximum(1, word_counts))
        return text_scores.max(axis=0) >= byte_lengths * (
            mean - (_SUBJECT_DEVIATIONS + sampling_margin) * stddev
        )

    def _remember(self, hashes: np.ndarray, words: list[str]) -> None:
        _, pieces, log_probabilities, _ = self._model
        chunks = iter_text_slices(
            pa.array(words, pa.string()), _LATTICE_CELLS // log_probabilities.shape[1]
        )
        scores = [
            Lattice(pieces, words[chunk]).log_likelihoods(log_probabilities)
            for chunk in chunks
        ]
        self._known = pd.Index(np.append(self._known, hashes))
        self._scores = np.concatenate([self._scores, *scores])

    def _forget(self) -> None:
        self._known = pd.Index([], np.uint64)
        self._scores = np.empty((0, len(self._model.languages)))


def _factorize(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes for the hashes and the index of one occurrence of each distinct hash."""
    codes, unique_hashes = pd.factorize(hashes)
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def _get_word_byte_lengths(words: list[str]) -> np.ndarray:
    """Return each word's UTF-8 byte length, including a leading space."""
    return np.array([len(word.encode()) + 1 for word in words], int)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for code, language in enumerate(languages.dictionary.to_pylist()):
            yield language, batch.filter(languages.indices.to_numpy() == code)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for chunk in iter_text_slices(batch["text"], _TEXT_SLICE_BYTES):
            words = split_words(batch["text"][chunk].to_pylist(), _LETTER_CATEGORIES)
            codes, unique_indices = _factorize(words.hashes)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(unique_indices)),
                    "word": pa.array(words.spelled(unique_indices), pa.string()),
                    "count": np.bincount(codes),
                }
            )


def _compute_expected_counts(
    word_counts_df: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Compute the expected count of each piece in each language (the E-step)."""
    column_by_language = {
        language: column for column, language in enumerate(model.languages)
    }
    shape = (model.pieces.size, len(column_by_language))

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(shape)
        for language, batch in _split_by_language(batches):
            log_probabilities = model.log_probabilities[
                :, column_by_language[language]
            ].copy()
            for chunk in iter_text_slices(batch["word"], _LATTICE_CELLS):
                lattice = Lattice(model.pieces, batch["word"][chunk].to_pylist())
                word_counts = batch["count"][chunk].to_numpy()
                piece_counts[
                    :, column_by_language[language]
                ] += lattice.expected_counts(log_probabilities, word_counts)
        cells = np.flatnonzero(piece_counts)
        yield pa.record_batch({"cell": cells, "uses": piece_counts.flat[cells]})

    partial_counts_df = word_counts_df.mapInArrow(
        with_memory_release(compute_partial_counts), "cell long, uses double"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    piece_counts = np.zeros(shape)
    piece_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return piece_counts


def _compute_calibration_stats(
    word_counts_df: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Compute each language's mean per-byte log likelihood and its standard deviation over words."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            log_probabilities = model.log_probabilities[
                :, [model.languages.index(language)]
            ]
            for chunk in iter_text_slices(batch["word"], _LATTICE_CELLS):
                words = batch["word"][chunk].to_pylist()
                byte_lengths = _get_word_byte_lengths(words)
                per_byte_scores = (
                    Lattice(model.pieces, words).log_likelihoods(log_probabilities)[
                        :, 0
                    ]
                    / byte_lengths
                )
                weights = byte_lengths * batch["count"][chunk].to_numpy()
                sums = [
                    [language],
                    [weights.sum()],
                    [weights @ per_byte_scores],
                    [weights @ per_byte_scores**2],
                ]
                yield pa.record_batch(sums, ["lang", "size", "fit", "square"])

    partial_sums_df = word_counts_df.mapInArrow(
        with_memory_release(compute_partial_sums), _FIT_SUMS_SCHEMA
    )
    mean, mean_square = (F.sum(name) / F.sum("size") for name in ("fit", "square"))
    stddev = F.sqrt(F.greatest(mean_square - mean * mean, F.lit(0.0)))
    stats_by_language = dict(
        partial_sums_df.groupBy("lang").agg(F.array(mean, stddev)).collect()
    )
    return np.array([stats_by_language[language] for language in model.languages])


def _estimate_log_probabilities(piece_counts: np.ndarray) -> np.ndarray:
    """Estimate smoothed log probabilities from piece counts (the M-step).

    A piece unseen in every language gets the same low probability in all of them.
    """
    smoothed = (1 - _UNIFORM_SMOOTHING_WEIGHT) * piece_counts / piece_counts.sum(
        axis=0
    ) + _UNIFORM_SMOOTHING_WEIGHT / len(piece_counts)
    return np.vstack([np.log(smoothed), np.full(piece_counts.shape[1], -np.inf)])
