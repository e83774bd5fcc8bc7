"""Template tokenization: replace numbers, names, units and pronouns with typed slots."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from marketvane.llm.words import Words, split_words, hash_windows
from marketvane.models.kernels import register_pickle_by_value

register_pickle_by_value(__name__)

LITERAL, NUMBER, NAME, UNIT, PRONOUN = range(5)

# Known English words by kind. Literals are never treated as names, even at the start of a sentence.
_WORD_KINDS = {
    LITERAL: "a after all an and are as at be before but by can did do does each every for from"
    " had has have how i if in is it its more less no not of on or per so than that the their"
    " then there these they this to was we were what when where which while who why will with you"
    " divided equals minus multiplied plus times",
    NUMBER: "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    " fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty"
    " ninety hundred thousand million billion dozen",
    UNIT: "mm cm km meter meters metre metres kilometer kilometers kilometre kilometres inch inches"
    " foot feet yard yards mile miles mg kg gram grams kilogram kilograms ounce ounces pound"
    " pounds ton tons ml liter liters litre litres cup cups gallon gallons second seconds minute"
    " minutes hour hours day days week weeks month months year years cent cents dollar dollars"
    " euro euros percent degree degrees mph",
    PRONOUN: "he him his himself she her hers herself",
}

_NUMERAL = re.compile(r"[0-9](?:[.,:/]?[0-9])*(?:(?:st|nd|rd|th)\b)?")
_NUMERAL_TRANSLATION = str.maketrans(".:/", "pcs", ",")


class Tokens(NamedTuple):
    """Tokens for a batch of texts. Text ``i`` spans tokens ``offsets[i]:offsets[i + 1]``.

    ``places`` holds the batch-wide index of each token's first word, followed by an end sentinel.
    """

    kinds: np.ndarray
    values: np.ndarray
    places: np.ndarray
    offsets: np.ndarray

    def hashes(self, width: int) -> np.ndarray:
        """Hash the window starting at each token, representing slots by their kind only."""
        masked_values = np.where(
            self.kinds == LITERAL, self.values, self.kinds.astype(np.uint64)
        )
        return hash_windows(masked_values, width)

    def owners(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given token."""
        return np.searchsorted(self.offsets, token_indices, side="right") - 1


def tokenize_verbatim_and_template(texts: Sequence[str]) -> tuple[Tokens, Tokens]:
    """Return case-insensitive verbatim tokens and template tokens with typed slots."""
    words = split_words(
        [_NUMERAL.sub(_encode_numeral, _normalize_text(text)) for text in texts]
    )
    num_words = len(words.hashes)
    verbatim = Tokens(
        np.zeros(num_words, np.int8),
        words.hashes,
        np.arange(num_words + 1),
        words.offsets,
    )

    # Merge each multi-word name or number into a single slot.
    kinds = _classify_words(words)
    is_continuation = np.zeros(num_words + 1, bool)
    is_adjacent = words.starts[1:] - words.ends[:-1] <= 1
    is_continuation[1:num_words] = (
        (kinds[1:] != LITERAL) & (kinds[1:] == kinds[:-1]) & is_adjacent
    )
    is_continuation[words.offsets] = False
    boundaries = np.flatnonzero(~is_continuation)
    values = np.add.reduceat(words.hashes, boundaries[:-1])
    return verbatim, Tokens(
        kinds[boundaries[:-1]],
        values,
        boundaries,
        boundaries.searchsorted(words.offsets),
    )


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).replace("ß", "ss")


def _encode_numeral(numeral: re.Match) -> str:
    return f" {numeral[0].translate(_NUMERAL_TRANSLATION)} "


def _classify_words(words: Words) -> np.ndarray:
    """Return each word's kind.

    Unknown words are names if capitalised, or else units if they follow a number ("3 apples").
    """
    known_words = split_words(list(_WORD_KINDS.values()))
    known_indices = pd.Index(known_words.hashes).get_indexer(words.hashes)
    first_pos = words.starts
    second_pos = words.starts + 1
    initials = words.points[first_pos]
    is_name = (initials != words.folded[first_pos]) & (
        words.points[second_pos] == words.folded[second_pos]
    )

    kinds = np.where(is_name, NAME, LITERAL).astype(np.int8)
    kinds[(initials >= ord("0")) & (initials <= ord("9"))] = NUMBER
    is_known = known_indices >= 0
    kinds[is_known] = np.array(list(_WORD_KINDS))[known_words.owners][
        known_indices[is_known]
    ]
    follows_number = np.append(False, kinds == NUMBER)
    follows_number[words.offsets] = False
    kinds[follows_number[:-1] & (kinds == LITERAL) & ~is_known] = UNIT
    return kinds
