"""Nearest-neighbour search for the historical score window most similar to each minute's.

Score windows are close to noise, so an index cannot prune candidates and the search is exhaustive.
Cost is bounded by the time range: there is one score per minute regardless of quote volume. Scores
are packed into one row per two-day block. Each block is compared with itself and every earlier
block using one matrix product per pair, and tasks emit only the best match for each minute.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketvane.functions.times import MINUTES_PER_DAY, minute_number
from marketvane.models.kernels import register_pickle_by_value
from marketvane.operators.series import Series, row_count
from marketvane.scratch import checkpointed, materialized
from marketvane.session import get_shuffle_partitions

register_pickle_by_value(__name__)

_BLOCK_MINUTES = 2 * MINUTES_PER_DAY
_MATCHES_SCHEMA = (
    "minute long, score double, distance double, analog long, score_after double"
)


def find_nearest_analogs(
    regime: DataFrame, length: int = 30, horizon: int = 15
) -> DataFrame:
    """Match each window of ``length`` consecutive scored minutes to its nearest earlier window.

    The ``horizon`` minutes after a match must end before the query window starts; their mean score
    is ``score_after``. ``distance`` is Euclidean.
    """
    minute = minute_number("minute_ts").alias("minute")
    block_range = [
        F.floor((minute + offset) / _BLOCK_MINUTES) for offset in (-horizon, length - 1)
    ]
    points = F.sort_array(F.collect_list(F.struct("minute", "score")))
    block_struct = F.struct(
        "block", *(points[name].alias(name) for name in ("minute", "score"))
    )
    blocks = checkpointed(
        regime.select(
            minute, "score", F.explode(F.sequence(*block_range)).alias("block")
        )
        .groupBy("block")
        .agg(block_struct.alias("stretch"))
    )
    numbered = (
        Series.balanced(blocks, [], ["block"]).with_running(number=row_count()).frame()
    )
    numbered = materialized(numbered.select("number", "stretch"))
    candidate_number = F.explode(F.sequence(F.lit(1).cast("long"), "number")).alias(
        "number"
    )

    def search_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query, candidate in zip(batch["own"], batch["stretch"], strict=True):
                yield from _find_best_matches(query, candidate, length, horizon)

    return (
        numbered.select(F.col("stretch").alias("own"), candidate_number)
        .join(numbered, "number")
        .repartition(get_shuffle_partitions(regime.sparkSession), "own.block", "number")
        .mapInPandas(search_partition, _MATCHES_SCHEMA)
        .groupBy("minute", "score")
        .agg(F.min(F.struct("distance", "analog", "score_after")).alias("best"))
        .select(
            F.timestamp_seconds(60 * F.col("minute")).alias("minute_ts"),
            "score",
            F.timestamp_seconds(60 * F.col("best.analog")).alias("analog_ts"),
            "best.distance",
            "best.score_after",
        )
    )


def _paths(block: Mapping, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the end minutes and scores of the gap-free windows that end within ``block``."""
    minutes = np.asarray(block["minute"])
    scores = np.asarray(block["score"])
    if len(minutes) < length:
        return minutes[:0], np.empty((0, length))
    ends = minutes[length - 1 :]
    is_contiguous = ends - minutes[: len(ends)] == length - 1
    is_valid = is_contiguous & (ends // _BLOCK_MINUTES == block["block"])
    return ends[is_valid], sliding_window_view(scores, length)[is_valid]


def _find_best_matches(
    query: Mapping, candidate: Mapping, length: int, horizon: int
) -> Iterator[pd.DataFrame]:
    (ends, windows), (candidate_ends, candidate_windows) = _paths(
        query, length
    ), _paths(candidate, length)
    is_eligible = candidate_ends <= ends[:, None] - length - horizon
    has_match = is_eligible.any(axis=1)
    if not has_match.any():
        return
    ends = ends[has_match]
    windows = windows[has_match]
    rank_key = (
        np.square(candidate_windows).sum(axis=1) - 2 * windows @ candidate_windows.T
    )
    best_idx = np.where(
        is_eligible[has_match] & ~np.isnan(rank_key), rank_key, np.inf
    ).argmin(axis=1)

    horizon_minutes = candidate_ends[best_idx, None] + np.arange(1, horizon + 1)
    horizon_scores = pd.Series(candidate["score"], candidate["minute"]).reindex(
        horizon_minutes.ravel()
    )
    yield pd.DataFrame(
        {
            "minute": ends,
            "score": windows[:, -1],
            "distance": np.linalg.norm(windows - candidate_windows[best_idx], axis=1),
            "analog": candidate_ends[best_idx],
            "score_after": pd.DataFrame(
                horizon_scores.to_numpy().reshape(horizon_minutes.shape)
            ).mean(axis=1),
        }
    )
