from functools import partial

import pytest

from tests import brute_force, samples
from tests.support import apply_column_function
from windrow.functions.text import has_words, is_number, mask_numbers, words

TOKENIZATION_CASES = {
    "Hello hello, WORLD!": ["hello", "hello", "world"],
    " a ": ["", "a"],
    "": [""],
    "!!!": [],
    "\n": [],
    "> Don't foo_bar 3.14!": ["", "don", "t", "foo_bar", "3", "14"],
    "Café ÜBER 日本語": ["café", "über", "日本語"],
    "cafe\u0301\u00a0x🙂y": ["cafe\u0301", "x", "y"],
    "ΟΔΟΣ İz Ⓐ": ["οδος", "i\u0307z", "ⓐ"],
    "zero\u200dwidth x² ٣": ["zero\u200dwidth", "x", "٣"],
    None: None,
}


def test_words_returns_expected_tokens(spark):
    actual = apply_column_function(
        spark, partial(words, keep_empty=True), list(TOKENIZATION_CASES), "STRING"
    )
    assert actual == list(TOKENIZATION_CASES.values())


@pytest.mark.parametrize("keep_empty", [False, True])
def test_words_matches_reference_implementation(spark, keep_empty):
    texts = [line.value for line in samples.lines() if line.value is not None]
    expected = [brute_force.words(text, keep_empty) for text in texts]
    assert (
        apply_column_function(
            spark, partial(words, keep_empty=keep_empty), texts, "STRING"
        )
        == expected
    )
    has_words_flags = apply_column_function(
        spark, partial(has_words, keep_empty=keep_empty), texts, "STRING"
    )
    assert has_words_flags == [bool(tokens) for tokens in expected]


def test_tokenizes_long_text_without_truncation(spark):
    [tokens] = apply_column_function(
        spark, words, ["." * 50_000 + "word " * 100_000 + "last"], "STRING"
    )
    assert (len(tokens), tokens[-1]) == (100_001, "last")


def test_only_ascii_digits_are_numbers(spark):
    assert (
        apply_column_function(spark, is_number, ["42", "4x", "٣", "4\n"], "STRING")
        == [True] + [False] * 3
    )
    assert apply_column_function(
        spark, mask_numbers, ["Peer 12 of 3.40 ٣"], "STRING"
    ) == ["Peer # of #.# ٣"]
