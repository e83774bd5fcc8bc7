"""Marginalize over all segmentations of words into vocabulary pieces."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from marketvane.models.kernels import register_pickle_by_value

register_pickle_by_value(__name__)

_NO_PIECE = -1


class PieceIndex:
    """A trie of vocabulary pieces, with vectorized matching at every offset of a byte array."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = edges.setdefault(256 * node + byte, len(edges) + 1)
            terminal_nodes.append(node)
        self.size = len(pieces)
        self._edges = pd.Index(list(edges))
        self._piece_of = np.full(len(edges) + 1, _NO_PIECE, np.int32)
        self._piece_of[terminal_nodes] = np.arange(len(pieces))

    def matches(self, data: np.ndarray) -> np.ndarray:
        """Return matching piece IDs by ``[length - 1, start]``. Pieces must not contain null bytes."""
        starts, nodes = np.flatnonzero(data), 0
        matches_by_length = []
        while len(starts):
            nodes = (
                self._edges.get_indexer(
                    256 * nodes + data[starts + len(matches_by_length)]
                )
                + 1
            )
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            matches_by_length.append(np.full(len(data), _NO_PIECE, np.int32))
            matches_by_length[-1][starts] = self._piece_of[nodes]
        return np.stack(matches_by_length[:-1])


class Lattice:
    """A segmentation lattice for one or more words, each prefixed with a space.

    Log probability tables have one row per piece, plus a final sentinel row of negative infinity
    for positions with no matching piece.
    """

    def __init__(self, index: PieceIndex, words: Sequence[str]) -> None:
        encoded = (" " + "\0 ".join(words) + "\0").encode()
        data = np.frombuffer(encoded, np.uint8).astype(np.int64)
        self._ends = np.flatnonzero(data == 0)
        self._starts = np.append(0, self._ends[:-1] + 1)
        self._pieces = index.matches(data)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each word's marginal log likelihood per table column with the forward algorithm."""
        return self._sweep(log_probabilities, forward=True)[self._ends]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts under one model, weighted by ``word_counts``."""
        log_alpha = self._sweep(log_probabilities[:, None], forward=True)[:, 0]
        log_beta = self._sweep(log_probabilities[:, None], forward=False)[:, 0]
        log_alpha += np.repeat(
            np.log(word_counts) - log_alpha[self._ends], self._ends - self._starts + 1
        )
        length_indices, starts = np.nonzero(self._pieces != _NO_PIECE)
        piece_ids = self._pieces[length_indices, starts]
        edge_counts = np.exp(
            log_alpha[starts]
            + log_probabilities[piece_ids]
            + log_beta[starts + length_indices + 1]
        )
        return np.bincount(piece_ids, edge_counts, len(log_probabilities) - 1)

    def _sweep(self, log_probabilities: np.ndarray, forward: bool) -> np.ndarray:
        """Compute the word's prefix (forward) or suffix (backward) log probability at each position."""
        scores = np.zeros((self._pieces.shape[1], log_probabilities.shape[1]))
        direction = 1 if forward else -1
        positions, stops = (self._starts, self._ends)[::direction]
        step = 0
        while len(positions):
            positions, step = positions + direction, step + 1
            lengths = np.arange(1, min(step, len(self._pieces)) + 1)[:, None]
            origins = positions - direction * lengths
            piece_ids = self._pieces[lengths - 1, np.minimum(origins, positions)]
            path_scores = scores.take(origins, axis=0) + log_probabilities.take(
                piece_ids, axis=0
            )
            max_scores = path_scores.max(axis=0)
            scores[positions] = max_scores + np.log(
                np.exp(path_scores - max_scores, dtype=np.float32).sum(axis=0)
            )
            positions, stops = positions[positions != stops], stops[positions != stops]
        return scores
