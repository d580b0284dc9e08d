"""Executor-side array operations for comparing runs with all earlier windows sharing a min-hash.

*Query* windows (`asks` is true) are compared with earlier *source* windows (the holders). A
window's *context* is the tokens within `rule.reach` of its center. Each token is flagged `_NEW` at
one position in the first document whose contexts contain it, and `_FINAL` at one position in the
last. A *mark* encodes such a first or last occurrence as `position << 2 | flags`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillsift.llm.arrays import (
    Ragged,
    lists_from_row_indices,
    mix64,
    odd_constants,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
    stable_argsort,
    make_struct_array,
)
from tillsift.llm.batches import iter_slices
from tillsift.llm.compact_windows import DRIFT, PassageRule, count_distinct_per_run
from tillsift.llm.linking import to_exact_fraction, meets_threshold

MARKS_SCHEMA = "shard int, nodes binary, marks binary"
KEYED_MARKS_SCHEMA = f"{MARKS_SCHEMA}, keys binary"
WINDOWS_SCHEMA = (
    "node long, min_hash long, center int, start int, stop int, asks boolean"
)
CONTEXTS_SCHEMA = f"{WINDOWS_SCHEMA}, rank long, tokens binary"
SPLIT_WINDOWS_SCHEMA = """node long, min_hash long, center int, asks boolean, context long,
    groups array<struct<min_hash: long, start: int, stop: int>>"""
SOURCES_SCHEMA = "node long, start int, source long"

_NEW, _FINAL = 1, 2

# Batch sizes: how many contexts, runs, candidates and context pairs are materialized at a time.
_CONTEXTS = 2**10
_RUNS = 2**14
_CANDIDATES = 2**18
_PAIRS = 2**11


def marks_in_batches(
    rule: PassageRule, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield the marks local to each slice of texts as `KEYED_MARKS_SCHEMA` rows, sharded by token.

    If two tokens collide on shard and key, a mark is lost, which only causes extra run comparisons.
    """
    # Pad each text with more unique tokens than a run may mismatch, so that its end is detectable.
    n_padding = int(rule.run_tokens * (1 - to_exact_fraction(rule.threshold))) + 1
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_slices(batch["text"])
    ):
        tokens = rule.tokens(rows["text"])
        starts = Ragged.of_lists(rows["starts"])
        begin = np.maximum(starts.values - rule.reach, 0)
        end = Ragged.of_lists(rows["ends"]).values + rule.reach + 1
        sizes = np.minimum(end, tokens.sizes[starts.owners] + n_padding) - begin
        text_idx = np.repeat(starts.owners, sizes)
        positions = concat_ranges(begin, sizes)
        nodes = rows["node"].to_numpy()[text_idx]
        is_padding = positions >= tokens.sizes[text_idx]
        values = tokens.values.take(tokens.offsets[text_idx] + positions, mode="clip")
        values[is_padding] = mix64(
            mix64(nodes[is_padding].view(np.uint64))
            + positions[is_padding].view(np.uint64)
        )
        keys = (values % (n_shards << 32)).view(np.int64)
        keys, nodes, marks = _keep_boundary_marks(
            keys, nodes, (positions << 2).astype(np.uint32)
        )
        yield _pack_by_shard(
            keys >> 32, nodes=nodes, marks=marks, keys=keys.astype(np.uint32)
        )


def marks_in_corpus(n_shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Reduce one shard of `KEYED_MARKS_SCHEMA` rows to corpus-wide first and last occurrences.

    Yields `MARKS_SCHEMA` rows, sharded by node.
    """
    if shard_batches := list(batches):
        table = pa.Table.from_batches(shard_batches)
        _, nodes, marks = _keep_boundary_marks(
            _unpack_binary_column(table, "keys", np.uint32), *_unpack_marks(table)
        )
        yield _pack_by_shard(nodes % n_shards, nodes=nodes, marks=marks)


def _keep_boundary_marks(
    keys: np.ndarray, nodes: np.ndarray, marks: np.ndarray
) -> tuple[np.ndarray, ...]:
    node_order = np.argsort(nodes, kind="stable")
    keys = keys[node_order]
    nodes = nodes[node_order]
    marks = marks[node_order]
    order = np.argsort(keys)
    group_starts = np.flatnonzero(_group_start_mask(keys[order]))
    flags = np.zeros(len(keys), np.uint32)
    flags[np.minimum.reduceat(order, group_starts)] = _NEW
    flags[np.maximum.reduceat(order, group_starts)] |= _FINAL
    flagged_idx = np.flatnonzero(flags)
    return (
        keys[flagged_idx],
        nodes[flagged_idx],
        marks[flagged_idx] >> 2 << 2 | flags[flagged_idx],
    )


def _group_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _pack_by_shard(shards: np.ndarray, **columns: np.ndarray) -> dict:
    order = np.argsort(shards.astype(np.min_scalar_type(shards.max())), kind="stable")
    group_starts = np.flatnonzero(_group_start_mask(shards[order]))
    offsets = np.append(group_starts, len(order))
    return {"shard": shards[order[group_starts]]} | {
        name: Ragged(
            values[order].view(np.uint8), offsets * values.itemsize
        ).to_binary()
        for name, values in columns.items()
    }


def _unpack_binary_column(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    return Ragged.of_bytes(table[name].combine_chunks()).values.view(dtype)


def _unpack_marks(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_binary_column(table, "nodes", np.int64), _unpack_binary_column(
        table, "marks", np.uint32
    )


def able_windows(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Prune one node shard's windows using their marks, and yield the rest as `WINDOWS_SCHEMA` rows.

    A run cannot repeat another if either endpoint or too many of its tokens are first occurrences.
    It cannot be a source if too many of its tokens are last occurrences.
    """
    if not (shard_batches := list(batches)):
        return
    table = pa.Table.from_batches(shard_batches)
    width = rule.run_tokens
    node_windows = table.select(["node", "windows"]).drop_null()
    window_lists = node_windows["windows"].combine_chunks()
    windows = pa.RecordBatch.from_struct_array(window_lists.flatten())
    columns = {name: np.asarray(windows[name]) for name in windows.column_names}
    columns["node"] = np.repeat(
        node_windows["node"].to_numpy(), window_lists.value_lengths().to_numpy()
    )

    # Concatenate the contexts, skipping the text between them.
    unique_nodes, (nodes, marks) = np.unique(columns["node"]), _unpack_marks(table)
    centers = (np.searchsorted(unique_nodes, columns["node"]) << 32) + columns["center"]
    centers, center_idx = np.unique(centers, return_inverse=True)
    packed_centers = rule.reach + sizes_to_offsets(
        np.minimum(np.diff(centers), 2 * rule.reach + 1)
    )
    positions = (np.searchsorted(unique_nodes, nodes) << 32) + (marks >> 2)
    positions += (packed_centers - centers)[
        np.searchsorted(centers, positions - rule.reach)
    ]
    is_first, is_last = np.zeros((2, packed_centers[-1] + rule.reach + 1), bool)
    is_first[positions[marks & _NEW > 0]] = is_last[positions[marks & _FINAL > 0]] = (
        True
    )

    def can_meet_threshold(flags: np.ndarray) -> np.ndarray:
        prefix_sum = sizes_to_offsets(flags)
        return meets_threshold(
            width - prefix_sum[width:] + prefix_sum[:-width],
            width,
            to_exact_fraction(rule.threshold),
        )

    def has_eligible_run(flags: np.ndarray) -> np.ndarray:
        prefix_sum = sizes_to_offsets(flags)
        shift = packed_centers[center_idx] - columns["center"]
        return (
            prefix_sum[columns["stop"] + shift] > prefix_sum[columns["start"] + shift]
        )

    has_seen_endpoints = ~is_first[: len(is_first) - width + 1] & ~is_first[width - 1 :]
    can_repeat = has_eligible_run(can_meet_threshold(is_first) & has_seen_endpoints)
    can_be_source = has_eligible_run(can_meet_threshold(is_last))
    is_candidate = np.where(columns["asks"], can_repeat, can_be_source)
    yield {name: values[is_candidate] for name, values in columns.items()}


def contexts(rule: PassageRule, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the contexts of each text's windows as `CONTEXTS_SCHEMA` rows.

    A source window precedes a query window if its `rank` is lower.
    """
    for columns, tokens in _iter_context_batches(rule, batches):
        rank = np.where(columns["asks"], columns["rank"], columns["node"])
        token_bytes = Ragged(
            tokens.ravel().view(np.uint8), np.arange(len(rank) + 1) * tokens[0].nbytes
        )
        yield columns | {"rank": rank, "tokens": token_bytes.to_binary()}


def _iter_context_batches(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield batches of windows as (window and document columns, context token matrix)."""
    span = 2 * rule.reach + 1
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_slices(batch["text"])
    ):
        tokens = rule.tokens(rows["text"])
        padded = np.insert(tokens.values, np.repeat(tokens.offsets, rule.reach), 0)
        windows = pa.RecordBatch.from_struct_array(rows["windows"].flatten())
        text_idx = np.repeat(
            np.arange(len(rows)), rows["windows"].value_lengths().to_numpy()
        )
        columns = {name: np.asarray(windows[name]) for name in windows.column_names}
        for name in set(rows.column_names) - {"text", "windows"}:
            columns[name] = rows[name].to_numpy()[text_idx]
        context_starts = (
            tokens.offsets[text_idx] + text_idx * rule.reach + columns["center"]
        )
        for chunk in (
            slice(offset, offset + _CONTEXTS)
            for offset in range(0, len(text_idx), _CONTEXTS)
        ):
            context_tokens = sliding_window_view(padded, span)[context_starts[chunk]]
            # Treat padding positions outside the text as distinct tokens.
            context_tokens = np.where(
                context_tokens == 0, np.arange(span, dtype=np.uint64), context_tokens
            )
            yield {
                name: values[chunk] for name, values in columns.items()
            }, context_tokens


def split_windows(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield `SPLIT_WINDOWS_SCHEMA` rows with each window's `context` hash and `groups`.

    Groups subdivide a min-hash. Each has a key that replaces the min-hash, and the range of the
    window's runs that belong to it.
    """
    for columns, tokens in _iter_context_batches(rule, batches):
        start = columns.pop("start")
        stop = columns.pop("stop")
        span = tokens.shape[1]
        shift = np.arange(len(tokens)) * span + rule.reach - columns["center"]
        runs = concat_ranges(start + shift, stop - start)
        first, last, keys = _compute_run_keys(rule, tokens, columns["asks"], runs)

        order = np.lexsort((keys, first // span))
        group_starts = np.flatnonzero(
            _group_start_mask(keys[order]) | _group_start_mask(first[order] // span)
        )
        row = first[order[group_starts]] // span
        groups = make_struct_array(
            min_hash=columns["min_hash"][row]
            ^ mix64(keys[order[group_starts]]).view(np.int64),
            start=np.minimum.reduceat(first[order], group_starts) - shift[row],
            stop=np.maximum.reduceat(last[order], group_starts) - shift[row] + 1,
        )
        yield columns | {
            "context": _hash_contexts(tokens),
            "groups": lists_from_row_indices(row, len(tokens), groups),
        }


def _hash_contexts(tokens: np.ndarray) -> np.ndarray:
    return (tokens @ odd_constants(tokens.shape[1])).view(np.int64)


def _compute_run_keys(
    rule: PassageRule, tokens: np.ndarray, is_query: np.ndarray, runs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (first run, last run, key) such that a run shares a key with every source it repeats.

    Uses prefix filtering: under a global token order, two sets that meet the threshold share a
    token before either exceeds its allowed mismatches. A run with few distinct tokens has a short
    prefix, whose tokens become its keys. The center token, common to all runs, sorts last. Other
    runs get key 0. A source run gets the keys for each size class of query run it could match.
    """
    width = rule.run_tokens
    max_small_size = rule.run_tokens // 2
    threshold = to_exact_fraction(rule.threshold)
    flat_tokens = (tokens - tokens[:, [rule.reach]] - 1).ravel()
    row = runs // tokens.shape[1]
    sizes = count_distinct_per_run(flat_tokens, width)
    union_sizes = count_distinct_per_run(flat_tokens, width + 1)
    is_new_set = union_sizes[runs - 1] > np.minimum(sizes[runs - 1], sizes[runs])
    group_starts = np.flatnonzero(is_new_set | _group_start_mask(row))
    first = runs[group_starts]
    last = np.maximum.reduceat(runs, group_starts)
    size = sizes[first]
    is_query = is_query[row[group_starts]]
    small_idx = np.flatnonzero(
        np.where(
            is_query,
            size <= max_small_size,
            meets_threshold(max_small_size, size, threshold),
        )
    )
    large_idx = np.flatnonzero(
        np.where(
            is_query,
            size > max_small_size,
            meets_threshold(size, max_small_size + 1, threshold),
        )
    )

    sorted_tokens = np.sort(
        sliding_window_view(flat_tokens, width)[first[small_idx]], axis=1
    )
    is_distinct = np.ones(sorted_tokens.shape, bool)
    is_distinct[:, 1:] = sorted_tokens[:, 1:] != sorted_tokens[:, :-1]
    n_keys = (
        size[small_idx]
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
        + 1
    )
    keys = sorted_tokens[is_distinct][
        concat_ranges(sizes_to_offsets(size[small_idx])[:-1], n_keys)
    ]
    group_idx = np.append(np.repeat(small_idx, n_keys), large_idx)
    return (
        first[group_idx],
        last[group_idx],
        np.append(keys, np.zeros(len(large_idx), np.uint64)),
    )


def earliest_sources(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield `SOURCES_SCHEMA` rows with the earliest source that each query run repeats.

    Input rows must be grouped by tile and sorted so that the source windows before each query
    window are exactly those that are earlier than it.
    """
    pending = []
    for batch in batches:
        last_tile_start = np.flatnonzero(_group_start_mask(batch["tile"].to_numpy()))[
            -1
        ]
        if last_tile_start:
            yield from _ContextTiles(
                rule, pa.Table.from_batches([*pending, batch[:last_tile_start]])
            ).sources()
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield from _ContextTiles(rule, pa.Table.from_batches(pending)).sources()


class _ContextTiles:
    """A token matrix with one context per row, and an inverted index over it.

    Each query cell has a posting list of the earlier source windows that contain its token.
    """

    def __init__(self, rule: PassageRule, rows: pa.Table):
        self.rule, self.span = rule, 2 * rule.reach + 1
        tile = rows["tile"].to_numpy()
        is_query = rows["asks"].to_numpy()
        tokens = _unpack_binary_column(rows, "tokens", np.uint64).reshape(-1, self.span)
        keep_mask = is_query.copy()
        keep_mask[
            np.unique(_hash_contexts(tokens) + tile + is_query, return_index=True)[1]
        ] = True
        self.rows = rows.drop_columns("tokens").filter(keep_mask)
        tile = tile[keep_mask]
        self.asks = is_query[keep_mask]
        self.tokens = tokens[keep_mask]

        keys = (self.tokens + mix64(tile.view(np.uint64))[:, None]).ravel()
        order = stable_argsort(keys)
        row = order // self.span
        is_group_start = _group_start_mask(keys[order])
        is_duplicate = ~is_group_start & ~_group_start_mask(row)
        is_query_cell = self.asks[row]
        is_posting = ~(is_query_cell | is_duplicate)
        self.holders = row[is_posting]
        offsets = sizes_to_offsets(is_posting)[:-1]
        query_idx = np.flatnonzero(is_query_cell)
        posting_starts = np.maximum.accumulate(offsets * is_group_start)[query_idx]
        self.begins, self.counts = np.zeros((2, len(keys)), np.int32)
        self.begins[order[query_idx]], self.counts[order[query_idx]] = (
            posting_starts,
            offsets[query_idx] - posting_starts,
        )
        self.n_unheld = sizes_to_offsets(self.counts == 0)

        duplicate_idx = np.flatnonzero(is_duplicate)
        self.previous = np.full(len(keys), -1, np.int32)
        self.previous[order[duplicate_idx]] = order[duplicate_idx - 1]
        self.n_doubles = np.bincount(row[duplicate_idx], minlength=len(tile))
        max_duplicates = np.maximum.reduceat(
            self.n_doubles * ~self.asks, np.flatnonzero(_group_start_mask(tile))
        )
        self.least_held = (
            rule.run_tokens - max_duplicates[np.cumsum(_group_start_mask(tile)) - 1]
        )

    def sources(self) -> Iterator[dict]:
        """Yield `SOURCES_SCHEMA` rows for these tiles.

        Internally, a run is identified by the flat matrix index of its first token.
        """
        node, center, start, stop = (
            self.rows[name].to_numpy() for name in ("node", "center", "start", "stop")
        )
        shift = np.arange(len(node)) * self.span + self.rule.reach - center
        sizes = (stop - start) * self.asks
        for chunk in chunk_by_size(sizes, _RUNS):
            runs = concat_ranges((start + shift)[chunk], sizes[chunk])
            earliest = self._first_repeated(runs)
            runs = runs[earliest < len(node)]
            earliest = earliest[earliest < len(node)]
            row = runs // self.span
            yield {
                "node": node[row],
                "start": runs - shift[row],
                "source": node[earliest],
            }

    def _spare(self, row: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return how many of a run's distinct tokens may be missing from a matching source.

        The bound is higher against a source with fewer distinct tokens.
        """
        numerator, denominator = to_exact_fraction(
            self.rule.threshold
        ).as_integer_ratio()
        max_missing = (denominator * sizes - numerator * self.least_held[row]) // (
            numerator + denominator
        )
        return np.minimum(max_missing, sizes * (denominator - numerator) // denominator)

    def _probes(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (run, cell) probes whose posting lists together cover every source of each run.

        It is enough to probe either endpoint of the run, or any set of distinct tokens larger than
        the number allowed to be missing.
        """
        width = self.rule.run_tokens
        row = runs // self.span
        min_missing = (
            self.n_unheld[runs + width] - self.n_unheld[runs]
        ) - self.n_doubles[row]
        has_endpoints = (self.counts[runs] > 0) & (self.counts[runs + width - 1] > 0)
        eligible_idx = np.flatnonzero(
            has_endpoints & (min_missing <= self._spare(row, width))
        )
        runs, row = runs[eligible_idx], row[eligible_idx]

        is_duplicate = sliding_window_view(self.previous, width)[runs] >= runs[:, None]
        costs = np.where(
            is_duplicate,
            len(self.tokens),
            sliding_window_view(self.counts, width)[runs],
        )
        cells = runs[:, None] + np.argsort(costs, axis=1)
        is_probe = (
            np.arange(width)
            <= self._spare(row, width - is_duplicate.sum(axis=1))[:, None]
        )
        endpoint = np.where(
            self.counts[runs] <= self.counts[runs + width - 1], runs, runs + width - 1
        )
        use_endpoint = self.counts[endpoint] <= (self.counts[cells] * is_probe).sum(
            axis=1
        )
        cells[use_endpoint, 0], is_probe[use_endpoint, 1:] = (
            endpoint[use_endpoint],
            False,
        )
        return eligible_idx[np.nonzero(is_probe)[0]], cells[is_probe]

    def _first_repeated(self, runs: np.ndarray) -> np.ndarray:
        """Return the first matching source row for each run, or the row count if none matches."""
        run_idx, cell = self._probes(runs)
        cursor = self.begins[cell]
        remaining = self.counts[cell]
        earliest = np.full(len(runs), len(self.tokens))
        step = 1
        while True:
            active = np.flatnonzero(remaining > 0)
            active = active[self.holders[cursor[active]] < earliest[run_idx[active]]]
            if not len(active):
                return earliest
            run_idx = run_idx[active]
            cursor = cursor[active]
            remaining = remaining[active]
            step = min(step, _CANDIDATES // len(run_idx) + 1)
            batch_sizes = np.minimum(remaining, step)
            pair_run_idx = np.repeat(run_idx, batch_sizes)
            source_rows = self.holders[concat_ranges(cursor, batch_sizes)]
            is_match = self._repeats(runs[pair_run_idx], source_rows)
            np.minimum.at(earliest, pair_run_idx[is_match], source_rows[is_match])
            cursor = cursor + batch_sizes
            remaining = remaining - batch_sizes
            step = 2 * step

    def _repeats(self, runs: np.ndarray, source_rows: np.ndarray) -> np.ndarray:
        row, column = np.divmod(runs, self.span)
        pairs, pair_idx = np.unique(
            row * len(self.tokens) + source_rows, return_inverse=True
        )
        match_masks = []
        for chunk in np.split(pairs, range(_PAIRS, len(pairs), _PAIRS)):
            query, source = (
                self.tokens[rows].ravel() for rows in np.divmod(chunk, len(self.tokens))
            )
            is_repeat = self.rule.repeating_runs(query[DRIFT:-DRIFT], source)
            match_masks.append(
                sliding_window_view(is_repeat, self.rule.run_tokens)[:: self.span]
            )
        return np.vstack(match_masks)[pair_idx, column - DRIFT]
