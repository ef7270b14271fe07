"""Tests for vectorized word splitting against a regex reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.words import Words, steps
from tests.llm.texts import words_of

texts = st.lists(
    st.none() | st.text("ab1é.! \t\n\v\f\r\x00\x1c ", max_size=12), max_size=6
)
hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def to_word_lists(words: Words) -> list[list[str]]:
    vocabulary, indices = words.vocabulary()
    flat_words = [vocabulary[index][:-1].decode() for index in indices]
    return [
        flat_words[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]


@hypothesis_settings
@given(texts)
def test_splits_words_on_ascii_whitespace(input_texts):
    column = pa.array(["left out", *input_texts], pa.string())[1:]
    assert to_word_lists(Words.of(column)) == list(map(words_of, input_texts))


@hypothesis_settings
@given(texts)
def test_optionally_splits_punctuation_and_digits(input_texts):
    expected = [
        re.findall("[abé ]+|1+|[.!\x00\x1c]+", text or "") for text in input_texts
    ]
    assert (
        to_word_lists(Words.of(pa.array(input_texts, pa.string()), signs_apart=True))
        == expected
    )


@hypothesis_settings
@given(texts)
def test_batches_cover_every_text_exactly_once(input_texts):
    batches = [
        input_texts[batch_slice]
        for batch_slice in steps(pa.array(input_texts, pa.string()), size=8)
    ]
    assert sum(batches, []) == input_texts and all(batches)
