"""Split texts into pre-tokens. Byte-level BPE never merges across pre-token boundaries."""

import numpy as np

from tillsift.llm.arrays import Ragged
from tillsift.llm.words import MARK, OTHER, SPACE, classify_bytes

# The pre-tokenization regex for byte-level vocabularies, and the English contractions it matches.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def pretoken_offsets(texts: Ragged) -> np.ndarray:
    """Return the starting byte offset of each `SPLIT_PATTERN` match, plus the final end offset.

    Boundaries follow from the classes of neighboring characters, so they can be computed for a
    whole batch at once. This is several times faster than scanning with a regular expression.
    """
    data = texts.values
    classes = classify_bytes(data)
    classes[classes == MARK] = OTHER
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[texts.offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run. A plain space prefixes the next pre-token.
    is_space = classes == SPACE
    last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1])
    is_boundary[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation
    is_boundary[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset in range(1, len(contraction)):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[data[matches + offset] == contraction[offset]]
        is_boundary[matches + 1] = False
        is_boundary[matches + len(contraction)] = True
    return np.flatnonzero(is_boundary)
