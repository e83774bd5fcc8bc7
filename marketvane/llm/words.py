"""Vectorised word tokenisation and hashing for batches of texts.

A word is a case-insensitive run of letters, marks and digits. Scripts written without spaces
produce one word per character. Runs longer than ``MAX_WORD_LENGTH`` are split into several words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from marketvane.models.kernels import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_WORD_LENGTH = 256

_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")
_SINGLE_CHAR_WORD_FLAG = 1 << 31

# The constants of the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


class Words(NamedTuple):
    """A tokenised batch of texts. Text ``i`` has the word indices ``offsets[i]:offsets[i + 1]``."""

    points: np.ndarray
    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Return the words at ``indices`` as lowercase strings."""
        lengths = self.ends[indices] - self.starts[indices] + 1
        code_points = (
            self.folded[concat_ranges(self.starts[indices], lengths)]
            % _SINGLE_CHAR_WORD_FLAG
        )
        code_points[np.cumsum(lengths) - 1] = ord(" ")
        return from_code_points(code_points).split(" ")[:-1]


def split_words(texts: Sequence[str], categories: str = "LMN") -> Words:
    """Tokenise ``texts`` into words made of characters in the given Unicode categories."""
    code_points, text_offsets = to_code_points(texts)
    folded = map_code_points(
        code_points, lambda character: _fold_character(character, categories)
    )
    is_word_char = folded > 0
    is_spaced_script = is_word_char & (folded < _SINGLE_CHAR_WORD_FLAG)
    is_boundary = ~(is_spaced_script[1:] & is_spaced_script[:-1])
    starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
    ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
    if (ends - starts).max(initial=0) > MAX_WORD_LENGTH:
        num_chunks = -((starts - ends) // MAX_WORD_LENGTH)
        starts = np.repeat(starts, num_chunks) + MAX_WORD_LENGTH * concat_ranges(
            np.zeros_like(num_chunks), num_chunks
        )
        ends = np.minimum(np.repeat(ends, num_chunks), starts + MAX_WORD_LENGTH)
    hashes = _hash_words(folded, starts)
    return Words(
        code_points, folded, starts, ends, hashes, np.searchsorted(starts, text_offsets)
    )


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``texts`` into one code point array, with a newline before and after each text.

    Returns the array and the offsets of those newline separators.
    """
    joined = "\n".join(["", *texts, ""])
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), offsets


def from_code_points(code_points: np.ndarray) -> str:
    """Decode an array of code points into a string."""
    return code_points.tobytes().decode("utf-32-le")


def map_code_points(code_points: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map every code point through ``func``, calling it once per distinct character."""
    lookup_table = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lookup_table[code_points] = 1
    distinct_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_points] = [
        func(chr(code_point)) for code_point in distinct_points
    ]
    return lookup_table[code_points]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes. The result is indexed by window start."""
    num_windows = max(0, len(hashes) - width + 1)
    combined = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        combined *= np.uint64(_HASH_BASE)
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    for shift, multiplier in _SPLITMIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _fold_character(character: str, categories: str) -> int:
    if unicodedata.category(character)[0] not in categories:
        return 0
    if unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS):
        return ord(character) + _SINGLE_CHAR_WORD_FLAG
    folded = character.casefold()
    return ord(folded if len(folded) == 1 else character.lower()[0])


def _hash_words(folded: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash per word. Separators are zero, so they do not affect the hash."""
    powers = np.cumprod(np.full(len(folded), _HASH_BASE, np.uint64))
    aligned_hashes = (
        np.add.reduceat(folded * powers, starts) * powers[len(folded) - starts]
    )
    return mix64(aligned_hashes * np.uint64(pow(_HASH_BASE, -len(folded), 1 << 64)))
