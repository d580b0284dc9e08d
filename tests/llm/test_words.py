"""Test vectorized tokenization and hashing against regex reference implementations."""

import re

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_string_array
from tillsift.llm.words import (
    alphanumeric_words,
    natural_words,
    shingle_sets,
    spaced_words,
)

TEXT_STRATEGY = st.lists(
    st.text("abAB1 \t\n\x0b\x1c\0.,_éÉж한🙂́ ", max_size=40), max_size=6
)


def ascii_lower(text):
    return text.encode().lower().decode()


def assert_hashes_match_equality(hashes, expected):
    """Assert that two tokens have the same hash if and only if they are equal."""
    assert [len(row) for row in hashes] == [len(row) for row in expected]
    pairs = {
        pair
        for row, tokens in zip(hashes, expected)
        for pair in zip(row.tolist(), tokens)
    }
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({token for _, token in pairs})
    )


@pytest.mark.parametrize(
    ("cut", "by_pattern"),
    [
        (
            spaced_words,
            lambda text: re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)),
        ),
        (
            alphanumeric_words,
            lambda text: re.findall(r"[^\0-/:-`{-\x7f]+", ascii_lower(text)),
        ),
        (
            natural_words,
            lambda text: regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()),
        ),
    ],
)
@settings(deadline=None, database=None)
@given(texts=TEXT_STRATEGY)
def test_tokenizer_matches_reference_regex(cut, by_pattern, texts):
    assert_hashes_match_equality(
        cut(make_string_array(texts)).hashes, [by_pattern(text) for text in texts]
    )


def test_long_word_hash_depends_on_every_byte_and_block_order():
    base = "abcdefgh" * 2 + "ijklmnop" * 2
    variants = [base[:pos] + "z" + base[pos + 1 :] for pos in range(len(base))]
    texts = [base, base + "\0", base[16:] + base[:16], *variants]
    assert len(set(spaced_words(make_string_array(texts)).hashes.values)) == len(texts)


def test_short_text_yields_one_shingle_and_shingles_are_deduplicated():
    shingles = shingle_sets(
        spaced_words(
            make_string_array(["", "a", "a b", "b a", "a b a b a b a"])
        ).hashes,
        3,
    )
    assert shingles.sizes.tolist() == [0, 1, 1, 1, 2]
    assert len(set(shingles.values)) == 5
