"""Prefix-filtered containment join between a batch of texts and a block of benchmark items.

A *probe* is a passage of an item, represented as a set of shingles. A window that contains `needed`
of its n shingles must contain at least one of any n - needed + 1 of them, so only the rarest
n - needed + 1 are indexed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillsift.llm.arrays import (
    Ragged,
    TokenSet,
    lists_from_row_indices,
    lists_from_offsets,
    mix64,
    sizes_to_offsets,
    lookup_sorted,
    chunk_by_size,
    concat_ranges,
    make_struct_array,
)
from tillsift.llm.linking import to_exact_fraction
from tillsift.llm.words import alphanumeric_words, shingles

# Maximum number of candidate window words materialized per verification batch.
_VERIFY_BATCH_WORDS = 2**20


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for matching a benchmark item in a document.

    Every sliding window of `window_words` words in an item is a probe. If the item is shorter, or
    `window_words` is None, the whole item is one probe. A probe matches a document window of the
    same length that contains at least the fraction `containment` of its distinct shingles, in any
    order. With `verbatim`, the window must match the probe word for word.
    """

    window_words: int | None = 10
    shingle_words: int = 3
    containment: float = 1.0
    verbatim: bool = True

    def __post_init__(self):
        if self.shingle_words < 1 or (
            self.window_words is not None and self.window_words < 1
        ):
            raise ValueError("windows and shingles need at least one word")
        if to_exact_fraction(self.containment) < 1 and self.verbatim:
            raise ValueError("a verbatim occurrence has a containment of 1")


@dataclass(frozen=True)
class Probes:
    """Distinct probes of one shingle width, with their word hashes and source items."""

    words: Ragged
    items: Ragged
    width: int


def build_probes(items: pa.Array, rule: OverlapRule) -> list[Probes]:
    """Build probes grouped by shingle width. A probe shorter than a shingle becomes one shingle."""
    return build_probes_from_hashes(alphanumeric_words(items).hashes, rule)


def build_probes_from_hashes(words: Ragged, rule: OverlapRule) -> list[Probes]:
    """Build probes from precomputed word hashes. See `build_probes`."""
    sizes = np.minimum(words.sizes, rule.window_words or words.sizes)
    counts = np.where(sizes > 0, words.sizes - sizes + 1, 0)
    item_indices = np.repeat(np.arange(len(words)), counts)
    starts = concat_ranges(words.offsets[:-1], counts)
    widths = np.minimum(sizes[item_indices], rule.shingle_words)
    groups = []
    for width in np.unique(widths).tolist():
        item_idx = item_indices[widths == width]
        start = starts[widths == width]
        windows = Ragged(
            words.values[concat_ranges(start, sizes[item_idx])],
            sizes_to_offsets(sizes[item_idx]),
        )
        window_bytes = Ragged(
            windows.values.view(np.uint8), windows.values.itemsize * windows.offsets
        )
        probe_idx = window_bytes.to_binary().dictionary_encode().indices.to_numpy()
        order = np.argsort(probe_idx, kind="stable")
        offsets = sizes_to_offsets(np.bincount(probe_idx))
        items_by_probe = Ragged(item_idx[order], offsets)
        groups.append(Probes(windows.take(order[offsets[:-1]]), items_by_probe, width))
    return groups


def _hash_probe_shingle_pairs(probes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hash each (probe, shingle) pair into a single lookup key."""
    return tokens + mix64(probes.astype(np.uint64))


class PrefixIndex:
    """Inverted index of each probe's rarest shingles, enough that every match must contain one."""

    def __init__(
        self,
        probes: Probes,
        rule: OverlapRule,
        vocabulary: TokenSet,
        frequencies: np.ndarray,
    ):
        self.probes = probes
        self._verbatim = rule.verbatim
        probe_shingles = shingles(probes.words, probes.width)
        pair_hashes, first_idx = np.unique(
            _hash_probe_shingle_pairs(probe_shingles.owners, probe_shingles.values),
            return_index=True,
        )
        self._members = None if rule.verbatim else pair_hashes
        unique_shingles = probe_shingles.only(first_idx := np.sort(first_idx))
        threshold = to_exact_fraction(rule.containment)
        self._needed = -(
            -unique_shingles.sizes * threshold.numerator // threshold.denominator
        )

        shingle_freqs = frequencies[
            np.searchsorted(vocabulary.tokens, unique_shingles.values)
        ]
        rarest_first = first_idx[
            np.lexsort((unique_shingles.values, shingle_freqs, unique_shingles.owners))
        ]
        prefix = rarest_first[
            concat_ranges(
                unique_shingles.offsets[:-1], unique_shingles.sizes - self._needed + 1
            )
        ]
        prefix = prefix[np.argsort(probe_shingles.values[prefix])]
        self.prefix_tokens = TokenSet(probe_shingles.values[prefix])
        counts = np.unique(probe_shingles.values[prefix], return_counts=True)[1]
        self._postings = Ragged(probe_shingles.owners[prefix], sizes_to_offsets(counts))
        self._places_in_probe = prefix - probe_shingles.offsets[self._postings.values]

    def occurrences(self, words: Ragged) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of verified windows as (text index, start word, size, probe index)."""
        text_shingles = shingles(words, self.probes.width)
        hits, tokens = self.prefix_tokens.find(text_shingles.values)
        sizes = self.probes.words.sizes[self._postings.values]
        costs = self._postings.sums(sizes if self._verbatim else sizes**2)
        for chunk in chunk_by_size(costs[tokens], _VERIFY_BATCH_WORDS):
            counts = self._postings.sizes[tokens[chunk]]
            postings = concat_ranges(self._postings.offsets[tokens[chunk]], counts)
            hit_idx = np.repeat(hits[chunk], counts)
            text_idx = np.searchsorted(text_shingles.offsets, hit_idx, "right") - 1
            windows = self._windows(
                text_idx,
                hit_idx - text_shingles.offsets[text_idx],
                postings,
                words.sizes[text_idx],
            )
            if self._verbatim:
                is_match = self._equal(words, *windows)
            else:
                is_match = self._contained(text_shingles, *windows)
            yield tuple(column[is_match] for column in windows)

    def _windows(
        self,
        text_idx: np.ndarray,
        position: np.ndarray,
        postings: np.ndarray,
        n_words: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the candidate windows around each hit that pass the length and position filters."""
        probe_idx, width = self._postings.values[postings], self.probes.width
        size = self.probes.words.sizes[probe_idx]
        if self._verbatim:
            long_enough = n_words >= size
            min_start = max_start = position - self._places_in_probe[postings]
        else:
            long_enough = n_words - width + 1 >= self._needed[probe_idx]
            size = np.minimum(size, n_words)
            min_start = position + width - size
            max_start = position
        min_start = np.maximum(min_start, 0)
        max_start = np.minimum(max_start, n_words - size)
        counts = np.where(long_enough, np.maximum(max_start - min_start + 1, 0), 0)
        text_idx, size, probe_idx = (
            np.repeat(column, counts) for column in (text_idx, size, probe_idx)
        )
        return tuple(
            np.unique(
                [text_idx, concat_ranges(min_start, counts), size, probe_idx], axis=1
            )
        )

    def _equal(self, words: Ragged, text_idx, start, size, probe_idx) -> np.ndarray:
        expected = self.probes.words.take(probe_idx)
        actual = words.values[concat_ranges(words.offsets[text_idx] + start, size)]
        return expected.only(np.flatnonzero(actual != expected.values)).sizes == 0

    def _contained(
        self, text_shingles: Ragged, text_idx, start, size, probe_idx
    ) -> np.ndarray:
        counts = size - self.probes.width + 1
        tokens = text_shingles.values[
            concat_ranges(text_shingles.offsets[text_idx] + start, counts)
        ]
        windows = Ragged(
            _hash_probe_shingle_pairs(np.repeat(probe_idx, counts), tokens),
            sizes_to_offsets(counts),
        )
        overlap = windows.only(
            lookup_sorted(self._members, windows.values)[0]
        ).distinct()
        return overlap.sizes >= self._needed[probe_idx]


def find_probe_matches(
    texts: pa.Array, indexes: Sequence[PrefixIndex], item_ids: pa.Array
) -> pa.Array:
    """Return each text's `n_words`, plus the `hit_words` and `item_ids` of its matching probes."""
    words = alphanumeric_words(texts).hashes
    is_hit = np.zeros(len(words.values), bool)
    matches = np.empty((2, 0), np.int64)
    for index in indexes:
        for text_idx, start, size, probe_idx in index.occurrences(words):
            is_hit[concat_ranges(words.offsets[text_idx] + start, size)] = True
            text_idx, probe_idx = np.unique([text_idx, probe_idx], axis=1)
            items = index.probes.items.take(probe_idx)
            batch_matches = [text_idx[items.owners], items.values]
            matches = np.unique(np.hstack([matches, batch_matches]), axis=1)
    hits = np.flatnonzero(is_hit)
    hits_by_text = words.only(hits)
    text_idx, item_idx = matches
    return make_struct_array(
        n_words=words.sizes,
        hit_words=lists_from_offsets(
            hits_by_text.offsets, pa.array(hits - words.offsets[hits_by_text.owners])
        ),
        item_ids=lists_from_row_indices(text_idx, len(words), item_ids.take(item_idx)),
    )
