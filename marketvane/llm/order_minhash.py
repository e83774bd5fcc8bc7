"""Order MinHash sketching and banded alignment of shingle sequences.

Two texts are aligned by inserting and deleting shingles. Their similarity is the fraction of
alignment columns that match. This equals their Jaccard similarity when the shared shingles appear
in the same order, and is lower when they are reordered.

See Marcais et al., "Locality-sensitive hashing for the edit distance" (2019), and Hyyro,
"Bit-parallel LCS-length computation revisited" (2004).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from marketvane.llm.words import mix64, split_words, hash_windows
from marketvane.models.kernels import register_pickle_by_value

register_pickle_by_value(__name__)

_SKETCH_CELLS = 1 << 20
_STRIPE = 1024
_NARROW_BAND = 64
_OVERLAP_COLUMNS = 4096


class SimilarityConfig(NamedTuple):
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Each of the ``sketches`` uses its own hash function to select the ``sampled`` shingles with the
    lowest hashes. A pair exactly at the threshold is missed with at most ``miss_probability``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketches: int = 40
    sampled: int = 2
    miss_probability: float = 2e-4

    @property
    def agreements(self) -> int:
        """Minimum number of matching sketches for two texts to be a candidate pair."""
        p = max(0.0, 1 - self.sampled * (1 - self.threshold))
        n = self.sketches
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        if min_agreements := sum(
            cdf <= self.miss_probability for cdf in accumulate(binomial_pmf)
        ):
            return min_agreements
        raise ValueError(
            "this threshold needs more sketches, or fewer shingles in each"
        )

    def matches_needed(self, total_length: np.ndarray) -> np.ndarray:
        """Return how many shingles must align, given the combined shingle count of two texts."""
        return np.ceil(
            total_length * self.threshold / (1 + self.threshold) - 1e-9
        ).astype(int)


def compute_shingle_sequences(texts: Sequence[str], width: int) -> list[np.ndarray]:
    """Return each text's shingle hashes in order. Fewer than ``width`` words form one shingle."""
    words = split_words(texts)
    windows = hash_windows(words.hashes, width)
    return [
        (
            windows[start : stop - width + 1]
            if stop - start >= width
            else hash_windows(words.hashes[start:stop], max(1, stop - start))
        )
        for start, stop in pairwise(words.offsets.tolist())
    ]


def compute_order_sketch(
    shingles: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """For each hash function, hash the lowest-ranked labelled shingles in text order."""
    labelled = _label_repeated_shingles(shingles)
    seeds = mix64(np.arange(1, similarity.sketches + 1, dtype=np.uint64)) | np.uint64(1)
    positions = np.empty((len(seeds), min(similarity.sampled, len(labelled))), np.intp)
    batch_size = max(1, _SKETCH_CELLS // len(labelled))
    for start in range(0, len(seeds), batch_size):
        ranks = seeds[start : start + batch_size, None] * labelled
        for min_positions in positions[start : start + batch_size].T:
            min_positions[:] = ranks.argmin(axis=1)
            ranks[np.arange(len(ranks)), min_positions] = np.iinfo(np.uint64).max
    for sampled_positions in np.sort(positions).T:
        seeds = mix64(seeds + labelled[sampled_positions])
    return seeds.view(np.int64)


def cluster_near_duplicates(
    texts: list[str], labels: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Map each label (0, 1, ...) to the minimum label in its near-duplicate connected component.

    Alignment is skipped for texts that share a label, whether initially or after a merge.
    """
    sequences = compute_shingle_sequences(texts, similarity.shingle_words)
    lengths = np.array([len(sequence) for sequence in sequences])
    min_matches = similarity.matches_needed(lengths[:, None] + lengths)
    candidate_mask = np.triu(_count_shared_shingles(sequences) >= min_matches, 1)
    roots = labels.copy()
    for i, is_candidate in enumerate(candidate_mask):
        for j in np.flatnonzero(is_candidate & (roots != roots[i])):
            low, high = sorted((roots[i], roots[j]))
            if low != high and has_common_subsequence(
                sequences[i], sequences[j], min_matches[i, j]
            ):
                roots[roots == high] = low
    return roots[np.unique(labels, return_index=True)[1]]


def has_common_subsequence(
    first: np.ndarray, second: np.ndarray, min_length: int
) -> bool:
    """Return whether two sequences have a common subsequence of at least ``min_length``.

    Such an alignment skips few elements, so it stays within a band around the diagonal. Most stay
    much closer, so a narrow band is tried first.
    """
    max_band = max(len(first), len(second)) - min_length
    rows, columns = first.tolist(), second.tolist()
    bands = sorted({min(_NARROW_BAND, max_band), max_band})
    return any(_compute_banded_lcs(rows, columns, band) >= min_length for band in bands)


def _compute_banded_lcs(rows: list[int], columns: list[int], band: int) -> int:
    """Compute the LCS length within ``band`` of the diagonal, one column stripe at a time."""
    carries, lcs_length = [0] * len(rows), 0
    for start in range(0, len(columns), _STRIPE):
        stripe = columns[start : start + _STRIPE]
        position_masks: dict[int, int] = defaultdict(int)
        for bit, value in enumerate(stripe):
            position_masks[value] |= 1 << bit
        unmatched = stripe_mask = (1 << len(stripe)) - 1
        for row in range(
            max(0, start - band), min(len(rows), start + len(stripe) + band)
        ):
            match_bits = unmatched & position_masks.get(rows[row], 0)
            total = unmatched + match_bits + carries[row]
            carries[row] = total >> len(stripe)
            unmatched = (total | (unmatched - match_bits)) & stripe_mask
        lcs_length += len(stripe) - unmatched.bit_count()
    return lcs_length


def _label_repeated_shingles(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by rehashing them with their occurrence number."""
    sorted_shingles = np.sort(shingles)
    if not (sorted_shingles[1:] == sorted_shingles[:-1]).any():
        return shingles
    prior_counts = np.empty(len(shingles), np.uint64)
    sorted_prior_counts = np.arange(len(shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    prior_counts[np.argsort(shingles, kind="stable")] = sorted_prior_counts
    return np.where(prior_counts > 0, mix64(shingles + prior_counts), shingles)


def _count_shared_shingles(sequences: Sequence[np.ndarray]) -> np.ndarray:
    """Count the shingles each pair shares in any order, an upper bound on the LCS length."""
    sequence_ids = np.repeat(
        np.arange(len(sequences)), [len(sequence) for sequence in sequences]
    )
    codes, _ = pd.factorize(
        np.concatenate([_label_repeated_shingles(sequence) for sequence in sequences])
    )
    is_shared = np.bincount(codes)[codes] > 1
    sequence_ids, (columns, shared_codes) = sequence_ids[is_shared], pd.factorize(
        codes[is_shared]
    )
    overlaps = np.zeros((len(sequences), len(sequences)))
    for start in range(0, len(shared_codes), _OVERLAP_COLUMNS):
        in_batch = (columns >= start) & (columns < start + _OVERLAP_COLUMNS)
        incidence = np.zeros(
            (len(sequences), min(_OVERLAP_COLUMNS, len(shared_codes) - start)),
            np.float32,
        )
        incidence[sequence_ids[in_batch], columns[in_batch] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
