"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

A word is a run of letters, digits, whitespace or other characters. The last whitespace character
before another run is split from its own run, and if it is a plain space it joins the next one. An
English contraction such as ``'ll`` is a separate word if its apostrophe would start a word.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from marketvane.llm.words import map_code_points
from marketvane.models.kernels import register_pickle_by_value

register_pickle_by_value(__name__)

_CHAR_CLASS_PATTERNS = (r"\s", r"\p{L}", r"\p{N}")
_WHITESPACE_CLASS = 0
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


def split_for_bpe(
    texts: Sequence[str], special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 words of all texts, and each text's first word index plus an end offset.

    Each special token is a separate word and acts as a text boundary for the surrounding text.
    """
    joined = "".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    special_re = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, reverse=True))) or "(?!)"
    )
    special_spans = [
        (start + match.start(), start + match.end())
        for text, start in zip(texts, text_offsets[:-1], strict=True)
        for match in special_re.finditer(text)
    ]
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[text_offsets] = is_boundary[np.array(special_spans, int)] = True
    is_start = _find_word_starts(joined, is_boundary)
    for start, end in special_spans:
        is_start[start + 1 : end] = False

    data = np.frombuffer(f"{joined} ".encode(), np.uint8)
    is_start_byte = data >> 6 != 0b10
    is_start_byte[is_start_byte] = is_start
    byte_offsets = np.flatnonzero(is_start_byte).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)
    return words, np.flatnonzero(is_start).searchsorted(text_offsets)


def _find_word_starts(text: str, is_boundary: np.ndarray) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    char_classes = _classify_code_points(code_points)
    is_start = is_boundary.copy()
    is_space = char_classes == _WHITESPACE_CLASS
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    is_start[last_spaces] = True
    is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")
    for start, end in map(re.Match.span, _CONTRACTION.finditer(text)):
        if is_start[start] and not is_boundary[start + 1 : end].any():
            is_start[start + 1], is_start[end] = False, True
    return is_start


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    Uses the tokenizers library's regex engine, since engines disagree on recent Unicode additions.
    """
    removers = [
        normalizers.Replace(Regex(pattern), "").normalize_str
        for pattern in _CHAR_CLASS_PATTERNS
    ]

    def classify_char(character: str) -> int:
        return [*(remove(character) for remove in removers), ""].index("")

    return map_code_points(code_points, classify_char)
