"""Tests for vectorised word splitting against a regex reference implementation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakecensus.llm.words import NOT_WHITESPACE, split_words
from tests.llm.corpus import split_on_whitespace

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aaab\0é😀 \n\x0b\x1c ", max_size=60), min_size=2
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_splits_and_hashes_words_in_sliced_array(texts):
    words = split_words(pa.array(texts, pa.string())[1:], NOT_WHITESPACE)
    expected = [split_on_whitespace(text) for text in texts[1:]]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    actual = words.strings(np.arange(len(words.starts))).to_pylist()
    assert actual == [word for tokens in expected for word in tokens]
    assert (
        len(set(actual))
        == len(set(words.hashes))
        == len(set(zip(actual, words.hashes)))
    )
