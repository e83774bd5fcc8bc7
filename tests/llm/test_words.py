"""Tests for vectorized word splitting, using a regular expression as the reference."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketvane.llm.batches import iter_text_slices
from marketvane.llm.words import MAX_WORD_LENGTH, split_words


def get_words_per_text(texts):
    words = split_words(texts)
    word_strings = words.spelled(np.arange(len(words.hashes)))
    return [word_strings[start:stop] for start, stop in pairwise(words.offsets)]


@settings(deadline=None)
@given(st.lists(st.text("abAÉéß1 ,\n\0🙂", max_size=12), max_size=5))
def test_words_are_runs_of_letters_and_digits(texts):
    assert get_words_per_text(texts) == [
        re.findall(r"\w+", text.lower()) for text in texts
    ]


def test_word_hash_is_independent_of_position():
    hashes = split_words(["one, TWO", "   two one won"]).hashes.tolist()
    assert (
        hashes[:2] == [hashes[3], hashes[2]] == split_words(["one two"]).hashes.tolist()
    )
    assert len(set(hashes)) == 3


def test_splits_unspaced_scripts_and_words_over_max_length():
    max_length_word = "z" * MAX_WORD_LENGTH
    assert get_words_per_text(["ab中文cd", max_length_word + "zz"]) == [
        ["ab", "中", "文", "cd"],
        [max_length_word, "zz"],
    ]


def test_slices_cover_all_texts_once():
    slices = list(iter_text_slices(pa.array(["", "abc", "x" * 20, "", "de", ""]), 3))
    assert [(text_slice.start, text_slice.stop) for text_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
    ]
