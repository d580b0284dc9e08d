"""Executor-side batch functions for verifying and removing repeated passages."""

import numpy as np
import pyarrow as pa

from tillsift.llm.arrays import (
    Ragged,
    lists_from_row_indices,
    lists_from_offsets,
    sizes_to_offsets,
    concat_ranges,
    make_struct_array,
)
from tillsift.llm.compact_windows import DRIFT, PassageRule
from tillsift.llm.words import shingles, spaced_words

TRIMMED_TEXT_SCHEMA = "text string, n_words long, passages array<struct<start: int, stop: int, source: int>>"
VERIFICATION_SCHEMA = """repeats array<struct<excerpt: int, start: int, stop: int>>,
    unexplained array<struct<run: long, start: int>>"""


def excerpts_of(
    rule: PassageRule, texts: pa.Array, begins: pa.Array, sizes: pa.Array
) -> pa.Array:
    """Extract the requested token spans from each text, zero-padding out-of-bounds positions."""
    requests = Ragged.of_lists(begins)
    sizes = Ragged.of_lists(sizes).values
    excerpts = _extract_spans(
        rule.tokens(texts), requests.owners, requests.values, sizes
    )
    return lists_from_offsets(requests.offsets, excerpts.to_lists())


def _extract_spans(
    tokens: Ragged, texts: np.ndarray, begins: np.ndarray, sizes: np.ndarray
) -> Ragged:
    text_idx = np.repeat(texts, sizes)
    positions = concat_ranges(begins, sizes)
    in_bounds = (positions >= 0) & (positions < tokens.sizes[text_idx])
    values = np.zeros(len(positions), np.uint64)
    values[in_bounds] = tokens.values[(tokens.offsets[text_idx] + positions)[in_bounds]]
    return Ragged(values, sizes_to_offsets(sizes))


def verify(
    rule: PassageRule,
    texts: pa.Array,
    starts: pa.Array,
    stops: pa.Array,
    excerpts: pa.Array,
) -> pa.Array:
    """Compare the concatenated source excerpts with their candidate tokens in one vectorized pass.

    Returns `VERIFICATION_SCHEMA` structs: the start-position intervals of repeated runs for each
    excerpt, and the hashes of runs that are in an interval without an excerpt and match no other
    excerpt.
    """
    tokens = rule.tokens(texts)
    intervals = Ragged.of_lists(starts)
    sources = Ragged.of_lists(excerpts.flatten())
    runs = rule.runs(tokens)
    n_runs = Ragged.of_lists(stops).values - intervals.values
    interval_idx = np.repeat(np.arange(len(sources)), n_runs)
    offset = concat_ranges(0, n_runs)
    text_idx = intervals.owners[interval_idx]
    start = intervals.values[interval_idx] + offset
    has_source = sources.sizes[interval_idx] > 0
    is_repeat = np.zeros(len(offset), bool)
    if has_source.any():
        candidates = _extract_spans(
            tokens, intervals.owners, intervals.values - DRIFT, sources.sizes
        ).values
        matches = rule.repeating_runs(
            candidates[DRIFT:-DRIFT], sources.values.view(np.uint64)
        )
        is_repeat[has_source] = matches[
            (sources.offsets[interval_idx] + offset)[has_source]
        ]

    is_continuation = np.append(is_repeat & np.roll(is_repeat, 1) & (offset > 0), False)
    is_first = is_repeat & ~is_continuation[:-1]
    is_last = is_repeat & ~is_continuation[1:]
    excerpt_idx = interval_idx[is_first] - intervals.offsets[text_idx[is_first]]
    repeats = make_struct_array(
        excerpt=excerpt_idx, start=start[is_first], stop=start[is_last] + 1
    )

    run_idx = runs.offsets[text_idx] + start
    is_resolved = runs.first_places() < np.arange(len(runs.values))
    is_resolved[run_idx[is_repeat]] = True
    is_unmatched = ~has_source & ~is_resolved[run_idx]
    unmatched = make_struct_array(
        run=runs.values[run_idx[is_unmatched]].view(np.int64), start=start[is_unmatched]
    )
    return make_struct_array(
        repeats=lists_from_row_indices(text_idx[is_first], len(tokens), repeats),
        unexplained=lists_from_row_indices(
            text_idx[is_unmatched], len(tokens), unmatched
        ),
    )


def cut_runs(
    rule: PassageRule,
    texts: pa.Array,
    starts: pa.Array,
    stops: pa.Array,
    sources: pa.Array,
) -> pa.Array:
    """Remove repeated runs and their trailing whitespace; return `TRIMMED_TEXT_SCHEMA` structs."""
    content = Ragged.of_bytes(texts)
    words = spaced_words(texts)
    intervals = Ragged.of_lists(starts)
    runs = rule.runs(shingles(words.hashes, rule.shingle_words))
    sizes = Ragged.of_lists(stops).values - intervals.values
    no_source = np.iinfo(np.int64).max
    run_sources = np.full(len(runs.values), no_source)
    first_idx = runs.first_places()
    matched_idx = first_idx[
        concat_ranges(runs.offsets[intervals.owners] + intervals.values, sizes)
    ]
    np.minimum.at(
        run_sources, matched_idx, np.repeat(Ragged.of_lists(sources).values, sizes)
    )

    # Merge overlapping or adjacent runs from the same source into one passage.
    run_idx = np.flatnonzero(run_sources[first_idx] < no_source)
    text_idx = runs.only(run_idx).owners
    source = run_sources[first_idx[run_idx]]
    is_continuation = np.zeros(len(run_idx) + 1, bool)
    is_continuation[1:-1] = (
        (np.diff(text_idx) == 0)
        & (np.diff(source) == 0)
        & (np.diff(run_idx) <= rule.run_words)
    )
    text_idx = text_idx[~is_continuation[:-1]]
    source = source[~is_continuation[:-1]]
    start = run_idx[~is_continuation[:-1]] - runs.offsets[text_idx]
    stop = run_idx[~is_continuation[1:]] - runs.offsets[text_idx] + rule.run_words

    is_removed = np.zeros(len(words.starts), bool)
    is_removed[concat_ranges(words.hashes.offsets[text_idx] + start, stop - start)] = (
        True
    )
    removed_idx = np.flatnonzero(is_removed)
    removed_words = words.hashes.only(removed_idx)
    next_starts = np.append(words.starts, len(content.values))[removed_idx + 1]
    ends = np.minimum(next_starts, content.offsets[removed_words.owners + 1])
    keep_mask = np.ones(len(content.values), bool)
    keep_mask[
        concat_ranges(words.starts[removed_idx], ends - words.starts[removed_idx])
    ] = False
    return make_struct_array(
        text=content.only(np.flatnonzero(keep_mask)).to_binary(),
        n_words=removed_words.sizes,
        passages=lists_from_row_indices(
            text_idx,
            len(runs),
            make_struct_array(start=start, stop=stop, source=source),
        ),
    )
