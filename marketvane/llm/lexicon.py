"""Match lexicon terms in text, including obfuscated spellings."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np

from marketvane.llm.words import from_code_points, to_code_points, map_code_points
from marketvane.models.kernels import register_pickle_by_value

register_pickle_by_value(__name__)

STEM_WILDCARD = "*"

# Cyrillic, Greek and phonetic homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "аАαΑɑᴀ",
    "b": "вВьЬβΒʙ",
    "c": "сСςᴄ",
    "d": "ԁđĐᴅ",
    "e": "еЕєЄεΕᴇ",
    "g": "ɡɢ",
    "h": "нНһҺΗʜ",
    "i": "іІιΙıɪ",
    "j": "јЈϳᴊ",
    "k": "кКκΚᴋ",
    "l": "ӏłŁʟ",
    "m": "мМΜᴍ",
    "n": "пПηΝɴ",
    "o": "оОοΟσøØᴏ",
    "p": "рРρΡᴘ",
    "q": "ԛԚ",
    "r": "гГʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υμᴜ",
    "v": "ѵѴνᴠ",
    "w": "ԝԜωᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "Ζᴢ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Leetspeak is ambiguous: a symbol may be punctuation or a letter, and 1 may be i or l, so every
# translation is tried. A period is the placeholder for all other punctuation.
_LEET_CHARS = "01345789@$!|."
_LEET_TRANSLATIONS = [
    bytes.maketrans(_LEET_CHARS.encode(), letters)
    for letters in (
        b"oieastbg     ",
        b"oieastbgasii ",
        b"oleastbg     ",
        b"oleastbgasil ",
    )
]

_INVISIBLE_CATEGORIES = ("Mn", "Me", "Cf")
_SPACE, _LINE_BREAK = ord(" "), ord("\n")
_EXCEPTION = -1


class TermMatcher:
    """An Aho-Corasick matcher for terms, with exception phrases that suppress matches inside them.

    A term matches a whole word or phrase, or a prefix if it ends in ``*``. Case, invisible
    characters, homoglyphs and leetspeak are normalized. An unaccented term also matches accented
    text, but an accented term requires its accents, since they may distinguish it from another word.
    """

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str] = ()) -> None:
        self._automaton = ahocorasick.Automaton()
        entries = [*terms, *exceptions]
        term_ids = [*range(len(terms)), *[_EXCEPTION] * len(exceptions)]
        for term_id, entry, normalized in zip(
            term_ids, entries, plain_texts(entries), strict=True
        ):
            if words := normalized.split():
                key = f" {' '.join(words)}" + (
                    "" if entry.endswith(STEM_WILDCARD) else " "
                )
                self._automaton.add_word(key, (term_id, len(key)))
        self._automaton.make_automaton()

    def find(self, texts: Sequence[str]) -> Iterator[tuple[Counter[int], int]]:
        """Yield each text's match counts, keyed by term index, and its word count."""
        normalized = _normalize_texts(texts)
        unaccented = map_code_points(normalized, _strip_accent)
        for spellings in zip(
            _decode_lines(normalized), _decode_lines(unaccented), strict=True
        ):
            yield self._hits([f" {text} " for text in spellings]), spellings[0].count(
                " "
            ) + 1

    def _hits(self, spellings: list[str]) -> Counter[int]:
        candidates = {
            text.encode().translate(table)
            for text in {*spellings}
            for table in _LEET_TRANSLATIONS
        }
        spans = {
            (end - length + 1, end, term_id)
            for candidate in (candidates if len(self._automaton) else ())
            for end, (term_id, length) in self._automaton.iter(candidate.decode())
        }
        match_counts: Counter[int] = Counter()
        exception_end = -1
        for start, end, term_id in sorted(spans, key=lambda span: (span[0], span[2])):
            if term_id == _EXCEPTION:
                exception_end = max(exception_end, end)
            elif end > exception_end and not spellings[0][start + 1 : end].isdigit():
                match_counts[term_id] += 1
        return match_counts


def plain_texts(texts: Sequence[str]) -> list[str]:
    """Normalize texts to space-separated words using the default leetspeak translation."""
    return [
        text.encode().translate(_LEET_TRANSLATIONS[0]).decode()
        for text in _decode_lines(_normalize_texts(texts))
    ]


def _normalize_texts(texts: Sequence[str]) -> np.ndarray:
    """Return normalized code points, one line per text.

    Letters are folded and whitespace is collapsed. Digits and leetspeak symbols are preserved.
    """
    code_points, boundaries = to_code_points(
        [unicodedata.normalize("NFC", text) for text in texts]
    )
    folded = map_code_points(code_points, _fold_character)
    folded[boundaries] = _LINE_BREAK
    folded = folded[folded > 0]
    is_space = folded == _SPACE
    return folded[~(is_space & np.roll(is_space, 1))]


def _decode_lines(code_points: np.ndarray) -> list[str]:
    return from_code_points(code_points).split("\n")[1:-1]


def _fold_character(character: str) -> int:
    category = unicodedata.category(character)
    if category in _INVISIBLE_CATEGORIES:
        return 0
    if character.isspace() or category == "Pd":
        return _SPACE
    if len(normalized := unicodedata.normalize("NFKC", character)) == 1:
        character = normalized
    if character.isalnum() or category == "Mc" or character in _LEET_CHARS:
        lower = character.lower()[0]
        return ord(
            _HOMOGLYPH_TO_LATIN.get(character) or _HOMOGLYPH_TO_LATIN.get(lower, lower)
        )
    return ord(".")


def _strip_accent(character: str) -> int:
    base, *rest = unicodedata.normalize("NFD", character)
    return ord(
        _HOMOGLYPH_TO_LATIN.get(base, base)
        if all(map(unicodedata.combining, rest))
        else character
    )
