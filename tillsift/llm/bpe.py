"""Byte-level BPE encoding and decoding using a given rank table.

Pre-tokens are encoded in two tiers. A vectorized minimal perfect hash lookup resolves those that
are already vocabulary tokens. The rest are merged from their bytes using a linked list and a heap
of candidate merges, so a pre-token of n bytes costs O(n log n).
"""

import base64
from array import array
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.errors import InputError
from tillsift.limits import BROADCAST_BYTES
from tillsift.llm.arrays import Ragged, hash_spans, make_struct_array
from tillsift.llm.batches import apply_sliced, text_of, expand_struct
from tillsift.llm.perfect_hash import PerfectHash
from tillsift.llm.pretokens import pretoken_offsets
from tillsift.sources import storage

# Maximum total bytes of recently used pre-tokens in each worker's merge cache.
_REMEMBERED_BYTES = 2**21


def merge_bytes(ranks: Mapping[bytes, int], piece: bytes) -> list[int]:
    """Encode a pre-token as ids by repeatedly merging the lowest-ranked pair, leftmost on ties.

    Segments are identified by start offset and linked through `next_pos` and `prev_pos`. The heap
    uses lazy deletion: entries whose segments have changed are skipped when popped.
    """
    size, get_rank = len(piece), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = next_pos[start]
        if next_pos[middle] != stop:
            continue
        next_pos[start], next_pos[middle], prev_pos[stop] = stop, size, start
        if start and (rank := get_rank(piece[prev_pos[start] : stop])) is not None:
            heappush(heap, (rank, prev_pos[start], stop))
        if (
            stop < size
            and (rank := get_rank(piece[start : next_pos[stop]])) is not None
        ):
            heappush(heap, (rank, start, next_pos[stop]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class _MergeCache:
    """A batched LRU cache of `merge_bytes` results, keyed by pre-token.

    Entries are stored in Arrow arrays, which use a fraction of the memory of Python objects and
    support vectorized lookups.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        empty = pa.array([], pa.large_binary())
        self._latest_first = pa.record_batch({"piece": empty, "ids": empty})

    def packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return each pre-token's ids as packed int32 bytes. The pre-tokens must be distinct."""
        cache = self._latest_first
        positions = pc.index_in(cache["piece"], pieces)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pieces)), hits)
        merged = [
            array("i", merge_bytes(self._ranks, piece)).tobytes()
            for piece in pieces.take(misses).to_numpy(zero_copy_only=False)
        ]
        id_arrays = [
            cache["ids"].filter(positions.is_valid()),
            pa.array(merged, pa.large_binary()),
        ]
        ids = pa.concat_arrays(id_arrays).take(
            np.argsort(np.concatenate([hits, misses]))
        )

        new_entries = pa.record_batch({"piece": pieces, "ids": ids})
        entries = pa.concat_batches([new_entries, cache.filter(positions.is_null())])
        cumulative_bytes = Ragged.of_bytes(entries["piece"]).offsets[1:]
        self._latest_first = entries[
            : np.searchsorted(cumulative_bytes, _REMEMBERED_BYTES, "right")
        ]
        return ids


def _hash_pretokens(pieces: pa.Array) -> np.ndarray:
    content = Ragged.of_bytes(pieces)
    return hash_spans(content.values, content.offsets[:-1], content.sizes)


class Vocabulary:
    """A BPE vocabulary that uses ranks as token ids. All 256 single bytes must be tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InputError("vocabulary", "some single bytes have no rank")
        by_id = {rank: token for token, rank in ranks.items()}
        if len(by_id) < len(ranks) or min(by_id) < 0:
            raise InputError("vocabulary", "ranks must be distinct and not negative")
        self._merges = _MergeCache(dict(ranks))
        self._tokens = pa.array(
            map(by_id.get, range(max(by_id) + 1)), pa.large_binary()
        )
        keys = _hash_pretokens(pa.array(ranks.keys(), pa.large_binary()))
        self._table = PerfectHash.of(keys)
        self._id_in_slot = np.empty(len(keys), np.int32)
        self._id_in_slot[self._table.slots(keys)] = list(ranks.values())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a rank file where each line holds a base64 token, a space and the token's rank."""
        storage.require_path_exists(spark, path)
        if storage.size_in_bytes(spark, path) > BROADCAST_BYTES.default:
            raise InputError(
                "vocabulary", f"{path} is too large to send to every executor"
            )
        lines = [
            line.rpartition(" ") for line in storage.read_text(spark, path).splitlines()
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in lines if rank}
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids."""
        content = Ragged.of_bytes(texts)
        piece_offsets = pretoken_offsets(content)
        pieces = Ragged(content.values, piece_offsets).to_binary().dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(piece_offsets, content.offsets)]
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to bytes, or to null if it contains an unknown id."""
        is_out_of_range = (ids.values < 0) | (ids.values >= len(self._tokens))
        tokens = self._tokens.take(pa.array(ids.values, mask=is_out_of_range))
        content = Ragged.of_bytes(tokens)
        decoded = Ragged(content.values, content.offsets[ids.offsets]).to_binary()
        unknown_ids = ids.only(
            pc.indices_nonzero(tokens.is_null()).to_numpy().astype(np.int64)
        )
        return pc.if_else(unknown_ids.sizes > 0, None, decoded)

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        candidates = self._id_in_slot[self._table.slots(_hash_pretokens(pieces))]
        is_miss = pc.not_equal(self._tokens.take(candidates), pieces)
        merged = self._merges.packed_ids(pieces.filter(is_miss))
        width = candidates.itemsize
        packed = Ragged(
            candidates.view(np.uint8), width * np.arange(len(pieces) + 1)
        ).to_binary()
        ids = Ragged.of_bytes(pc.replace_with_mask(packed, is_miss, merged))
        return Ragged(ids.values.view(np.int32), ids.offsets // width)


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text into a `token_ids` column. Null or empty text yields an empty array.

    Special token strings are treated as ordinary text. Rows are encoded independently without a
    shuffle, so duplicate rows and nulls in other columns do not affect the result.
    """

    def encode_batch(vocab: Vocabulary, texts: pa.Array) -> pa.Array:
        return make_struct_array(token_ids=vocab.encode(texts).to_lists())

    return _apply_tokenizer(
        documents,
        vocabulary,
        encode_batch,
        "token_ids array<int>",
        text_of(text_column),
    )


def decode(
    rows: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column, whose values may end mid-character.

    A null array yields empty bytes. An array containing a null or unknown id yields null.
    """

    def decode_batch(vocab: Vocabulary, ids: pa.Array) -> pa.Array:
        return make_struct_array(decoded=vocab.decode(Ragged.of_lists(ids)))

    ids = F.transform(ids_column, lambda token_id: F.coalesce(token_id, F.lit(-1)))
    return _apply_tokenizer(rows, vocabulary, decode_batch, "decoded binary", ids)


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Encode and then decode in a single Python UDF, adding `token_ids` and `decoded`."""

    def round_trip_batch(vocab: Vocabulary, texts: pa.Array) -> pa.Array:
        ids = vocab.encode(texts)
        return make_struct_array(token_ids=ids.to_lists(), decoded=vocab.decode(ids))

    schema_ddl = "token_ids array<int>, decoded binary"
    return _apply_tokenizer(
        documents, vocabulary, round_trip_batch, schema_ddl, text_of(text_column)
    )


def _apply_tokenizer(
    rows: DataFrame,
    vocabulary: Vocabulary,
    func: Callable[[Vocabulary, pa.Array], pa.Array],
    schema_ddl: str,
    column: Column,
) -> DataFrame:
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(vocabulary)
    result = apply_sliced(
        lambda batch: func(broadcast_vocab.value, batch), schema_ddl, column
    )
    return expand_struct(rows, result)
