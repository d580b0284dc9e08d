"""Near-duplicate passage matching with compact windows (Peng, Wang and Deng, SIGMOD 2023).

Hash a text's tokens and build their Cartesian tree, whose root is the smallest hash. If a node at
`center` spans the tokens [left, right), every subsequence within that span which includes the
center has the node's hash as its min-hash. One *compact window* therefore represents all of them,
and a text of n tokens has only about 2n / t windows that contain a subsequence of t tokens.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillsift.llm.arrays import (
    Ragged,
    lists_from_row_indices,
    odd_constants,
    sizes_to_offsets,
    concat_ranges,
    stable_argsort,
    make_struct_array,
)
from tillsift.llm.linking import to_exact_fraction, meets_threshold
from tillsift.llm.words import shingles, spaced_words

# Maximum shift, in tokens, of a run's ends relative to its source due to insertions and deletions.
DRIFT = 4


def compact_windows(
    hashes: Ragged, min_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (left, center, right) of all Cartesian tree nodes spanning `min_width` tokens or more.

    Each row's tree is built level by level. Among tied minima the leftmost is the ancestor of the
    rest, but all are split in one step so that repetitive text does not produce a deep tree.
    """
    left = hashes.offsets[:-1]
    right = hashes.offsets[1:]
    # A qualifying node's center is the minimum over half of `min_width` on at least one side.
    positions = _find_window_minima(hashes.values, min_width // 2 + 1)
    local_minima = hashes.values[positions]
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide := right - left >= min_width).any():
        left, right = left[is_wide], right[is_wide]
        first = np.searchsorted(positions, left)
        sizes = np.searchsorted(positions, right) - first
        offsets = sizes_to_offsets(sizes)
        candidates = local_minima[concat_ranges(first, sizes)]
        minima = np.minimum.reduceat(candidates, offsets[:-1])
        min_indices = np.flatnonzero(candidates == np.repeat(minima, sizes))
        span = np.searchsorted(offsets, min_indices, "right") - 1
        center = positions[first[span] + min_indices - offsets[span]]
        start = np.maximum(left[span], np.append(0, center[:-1] + 1))
        levels.append(
            np.stack([start, center, right[span]])[:, right[span] - start >= min_width]
        )
        last_center = center[np.append(span[1:] != span[:-1], True)]
        left = np.sort(np.append(start, last_center + 1))
        right = np.sort(np.append(center, right))
    return tuple(np.hstack(levels))


def _find_window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the indices holding the minimum of the `width` values that start or end there."""
    minima, covered = values, 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    is_minimum = np.zeros(len(values), bool)
    is_minimum[: len(minima)] = values[: len(minima)] == minima
    is_minimum[width - 1 :] |= values[width - 1 :] == minima
    return np.flatnonzero(is_minimum)


@dataclass(frozen=True)
class PassageRule:
    """Match criteria and candidate generation settings for near-duplicate passages.

    Tokens are word shingles. A *run* of `run_words` consecutive words duplicates a run in another
    text if their token sets have a Jaccard similarity of at least `threshold` and it starts and
    ends with shared tokens. Two runs are compared if at least `least_hashes` of their `n_hashes`
    min-hashes match, which with the defaults gives 99.8% recall at the threshold.
    """

    run_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 6
    least_hashes: int = 2
    seed: int = 3

    def __post_init__(self):
        to_exact_fraction(self.threshold)
        if not 1 <= self.shingle_words <= self.run_words:
            raise ValueError("a run must hold at least one shingle")
        if not 1 <= self.least_hashes <= self.n_hashes:
            raise ValueError("between one and all of the hashes must agree")

    @property
    def run_tokens(self) -> int:
        """The number of tokens in a run."""
        return self.run_words - self.shingle_words + 1

    @property
    def reach(self) -> int:
        """The maximum distance from a window's center, in tokens, read when comparing its runs."""
        return self.run_tokens - 1 + DRIFT

    def tokens(self, texts: pa.Array) -> Ragged:
        """Return the shingle hashes of each text. Token i starts at word i."""
        return shingles(spaced_words(texts).hashes, self.shingle_words)

    def runs(self, tokens: Ragged) -> Ragged:
        """Return a hash of each run. Run i starts at word i."""
        return shingles(tokens, self.run_tokens, self.shingle_words)

    def windows(self, texts: pa.Array) -> pa.Array:
        """Compute each text's compact windows under all hash functions.

        Each window has a `min_hash`, a `center`, and the interval [start, stop) of start positions
        of the runs it represents. Windows whose runs all occur earlier in the same text are
        redundant and are dropped.
        """
        tokens = self.tokens(texts)
        windows_per_hash = []
        min_hashes = []
        for multiplier in odd_constants(self.n_hashes, self.seed):
            hashes = Ragged(tokens.values * multiplier, tokens.offsets)
            windows_per_hash.append(compact_windows(hashes, self.run_tokens))
            min_hashes.append(hashes.values[windows_per_hash[-1][1]])
        windows = np.hstack(windows_per_hash)
        order = np.argsort(windows[1])
        text_idx = np.searchsorted(tokens.offsets, windows[1, order], "right") - 1
        left, center, right = windows[:, order] - tokens.offsets[text_idx]
        start = np.maximum(left, center - self.run_tokens + 1)
        stop = np.minimum(center, right - self.run_tokens) + 1

        runs = self.runs(tokens)
        n_new = sizes_to_offsets(runs.first_places() == np.arange(len(runs.values)))
        has_new_run = (
            n_new[runs.offsets[text_idx] + stop] > n_new[runs.offsets[text_idx] + start]
        )
        min_hash = np.concatenate(min_hashes)[order].view(np.int64)
        structs = make_struct_array(
            min_hash=min_hash, center=center, start=start, stop=stop
        )
        return lists_from_row_indices(
            text_idx[has_new_run], len(tokens), structs.filter(has_new_run)
        )

    def repeating_runs(self, tokens: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Return a mask of the runs in `tokens` that duplicate the aligned run in `source`.

        `source` must have `DRIFT` extra tokens at each end.
        """
        width = self.run_tokens
        aligned = source[DRIFT:-DRIFT]
        n_runs = len(tokens) - width + 1
        is_shared = (sliding_window_view(source, len(tokens)) == tokens).any(axis=0)
        has_shared_ends = is_shared[:n_runs] & is_shared[width - 1 :]
        n_union = count_distinct_per_run(
            np.column_stack([tokens, aligned]).ravel(), 2 * width
        )[::2]
        n_common = (
            count_distinct_per_run(tokens, width)
            + count_distinct_per_run(aligned, width)
            - n_union
        )
        return has_shared_ends & meets_threshold(
            n_common, n_union, to_exact_fraction(self.threshold)
        )


def count_distinct_per_run(values: np.ndarray, width: int) -> np.ndarray:
    """Count distinct values per sliding window by subtracting its duplicates from `width`."""
    order = stable_argsort(values)
    prev_idx, next_idx = order[:-1], order[1:]
    is_duplicate = (values[prev_idx] == values[next_idx]) & (
        next_idx - prev_idx < width
    )
    n_entering = np.bincount(
        np.maximum(next_idx[is_duplicate] - width + 1, 0), minlength=len(values)
    )
    n_leaving = np.bincount(prev_idx[is_duplicate] + 1, minlength=len(values))
    return width - np.cumsum(n_entering - n_leaving)[: len(values) - width + 1]
