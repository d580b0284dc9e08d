"""Ragged arrays backed by flat NumPy arrays, with 64-bit hashing utilities."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_constants(count: int, seed: int = 0) -> np.ndarray:
    """Generate deterministic pseudorandom odd multipliers, each of which permutes uint64 values."""
    counters = np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix64(counters * _GOLDEN_GAMMA) | np.uint64(1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size)."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices totaling at most `max_size`. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort 64-bit hashes as unsigned integers.

    A fast presort on the high bits, with indices packed into the low bits, does most of the work.
    """
    hashes, mask = hashes.view(np.uint64), np.uint64(
        (1 << len(hashes).bit_length()) - 1
    )
    order = (
        np.sort(hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)) & mask
    ).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in `sorted_keys`, and their positions in it."""
    positions = np.searchsorted(sorted_keys, values)
    found = np.flatnonzero(positions < len(sorted_keys))
    found = found[sorted_keys[positions[found]] == values[found]]
    return found, positions[found]


class TokenSet:
    """A sorted set of hashes with a bitmap prefilter that quickly rejects most non-members."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = np.unique(tokens)
        bits = min(len(self.tokens).bit_length() + 6, 24)
        self._shift = np.uint64(64 - bits)
        self._flags = np.zeros(1 << bits, bool)
        self._flags[self.tokens >> self._shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the values found in the set, and their positions in it."""
        candidates = np.flatnonzero(self._flags[(values >> self._shift).view(np.int64)])
        found, positions = lookup_sorted(self.tokens, values[candidates])
        return candidates[found], positions


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each span of a byte array, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content = blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(content + remaining.astype(np.uint64) * _GOLDEN_GAMMA)

    hashes = hash_block(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_spans] - 1) // 8
    span = np.repeat(long_spans, n_extra_blocks)
    byte_offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        span,
        hash_block(starts[span] + byte_offsets, sizes[span] - byte_offsets),
    )
    return hashes


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build rows of bytes from an Arrow string or binary array. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        content = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(content, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build rows from an Arrow array of numeric lists. Nulls become empty rows."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), sizes_to_offsets(sizes))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        sizes = self.sizes[rows]
        return Ragged(
            self.values[concat_ranges(self.offsets[rows], sizes)],
            sizes_to_offsets(sizes),
        )

    def only(self, indices: np.ndarray) -> "Ragged":
        """Keep only the values at the given ascending flat indices, preserving all rows."""
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's sorted distinct values and their counts within the row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_boundary = np.ones(len(self.values) + 1, bool)
        is_boundary[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return sorted_rows.only(boundaries[:-1]), np.diff(boundaries)

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        return self.counted()[0]

    def first_places(self) -> np.ndarray:
        """Return the flat index of each value's first occurrence within its row."""
        indices = np.arange(len(self.values))
        for row in np.flatnonzero(self.distinct().sizes < self.sizes):
            row_slice = slice(*self.offsets[row : row + 2])
            _, first_indices, inverse = np.unique(
                self.values[row_slice], return_index=True, return_inverse=True
            )
            indices[row_slice] = row_slice.start + first_indices[inverse]
        return indices

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` per row. Its last axis must be aligned with `values`."""
        nonempty_rows = np.flatnonzero(self.sizes)
        sums = np.zeros((*terms.shape[:-1], len(self)), terms.dtype)
        sums[..., nonempty_rows] = np.add.reduceat(
            terms, self.offsets[nonempty_rows], axis=-1
        )
        return sums

    def to_lists(self) -> pa.Array:
        """Convert to Arrow lists. Hashes become signed because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return lists_from_offsets(self.offsets, pa.array(values))

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def lists_from_offsets(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_from_row_indices(
    row_indices: np.ndarray, n_rows: int, values: pa.Array
) -> pa.Array:
    """Build an Arrow list array from values that are already sorted by row index."""
    return lists_from_offsets(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), values
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from columns of equal length."""
    return pa.record_batch(fields).to_struct_array()
