"""Tests for text normalization, using examples from several scripts and property-based checks."""

import unicodedata

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitchledger.llm.folding import TextNormalizer

FOLDINGS = {keep_digits: TextNormalizer(keep_digits) for keep_digits in (False, True)}
# Exclude the Greek iota subscript, the only combining mark that case folding turns into a letter.
TEXTS = st.text().filter(
    lambda text: "\u0345" not in unicodedata.normalize("NFD", text)
)


def spelled(text: str, keep_digits: bool = True) -> str:
    return FOLDINGS[keep_digits](text.encode()).tobytes().decode("utf-32-le")


@pytest.mark.parametrize(
    "text, words",
    [
        ("", " "),
        ("Straße, No. 5!", " strasse no 5 "),
        ("E\u0301COLE", " école "),
        ("hy\u00adphen zero\u200bwidth \ufeffmark", " hyphen zerowidth mark "),
        ("हिन्दी भाषा", " हिन्दी भाषा "),
        ("abc漢字かなxyz", " abc 漢 字 か な xyz "),
        ("ที่นี่", " ที่ นี่ "),
        ("\u0301 !\u0301\u0302 ❤\ufe0f", " "),
    ],
)
def test_normalizes_text_to_space_delimited_words(text, words):
    assert spelled(text) == words


@given(TEXTS)
def test_composed_and_decomposed_texts_normalize_identically(text):
    assert spelled(unicodedata.normalize("NFD", text)) == spelled(text)


@given(TEXTS)
def test_output_contains_words_iff_input_contains_letters(text):
    normalized = spelled(text, keep_digits=False)
    assert (normalized != " ") == any(map(str.isalpha, text))
    assert normalized[0] == normalized[-1] == " " and "  " not in normalized
