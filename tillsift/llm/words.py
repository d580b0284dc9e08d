"""Vectorized tokenization of text batches into hashed words and shingles."""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillsift.llm.arrays import (
    Ragged,
    hash_spans,
    mix64,
    odd_constants,
    sizes_to_offsets,
    concat_ranges,
)

LETTER, MARK, NUMBER, SPACE, OTHER = range(5)
_CLASS_PATTERNS = {
    LETTER: r"\p{L}+",
    MARK: r"\p{M}+",
    NUMBER: r"\p{N}+",
    SPACE: r"\p{White_Space}+",
}


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.full(len(characters), OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class of the character it belongs to."""
    table = character_classes()
    classes = table.take(data)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_offsets[widths == width]
        code_points = (data[starts] & (0x7F >> width)).astype(np.int32)
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        classes[starts[:, None] + np.arange(width)] = table[code_points][:, None]
    return classes


@dataclass(frozen=True)
class Words:
    """Each text's hashed words, with their start and stop offsets in the lowercased bytes."""

    hashes: Ragged
    content: Ragged
    starts: np.ndarray
    stops: np.ndarray


def spaced_words(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, lowercasing A-Z."""
    return _tokenize_words(
        pc.ascii_lower(texts),
        lambda data: (data != ord(" ")) & ~_in_byte_range(data, "\t\r"),
    )


def alphanumeric_words(texts: pa.Array) -> Words:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return _tokenize_words(
        pc.ascii_lower(texts),
        lambda data: _in_byte_range(data, "az")
        | _in_byte_range(data, "09")
        | (data >= 0x80),
    )


def natural_words(texts: pa.Array) -> Words:
    """Tokenize into lowercased runs of Unicode letters, marks and digits."""
    return _tokenize_words(
        pc.utf8_lower(texts), lambda data: classify_bytes(data) <= NUMBER
    )


def _in_byte_range(data: np.ndarray, bounds: str) -> np.ndarray:
    return (data >= ord(bounds[0])) & (data <= ord(bounds[1]))


def _tokenize_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
) -> Words:
    content = Ragged.of_bytes(texts)
    in_word = is_word_byte(content.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[content.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = hash_spans(content.values, starts, stops - starts)
    return Words(
        Ragged(hashes, np.searchsorted(starts, content.offsets)), content, starts, stops
    )


def shingles(words: Ragged, width: int, stride: int = 1) -> Ragged:
    """Hash every window of `width` consecutive values in each row, preserving order.

    If the values are already shingles of `stride` words, the overlapping ones can be skipped.
    """
    n_windows = max(len(words.values) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset, weight in zip(
        [*range(0, width - 1, stride), width - 1], odd_constants(width)
    ):
        hashes += words.values[offset : offset + n_windows] * weight
    sizes = np.maximum(words.sizes - width + 1, 0)
    return Ragged(
        mix64(hashes[concat_ranges(words.offsets[:-1], sizes)]), sizes_to_offsets(sizes)
    )


def shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return each row's distinct shingles. A non-empty row shorter than `width` is one shingle."""
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0)
    return shingles(
        Ragged(padded, sizes_to_offsets(words.sizes + pad_sizes)), width
    ).distinct()
