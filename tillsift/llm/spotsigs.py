"""Document fingerprints from spot signatures (Theobald et al., "SpotSigs", 2008).

Articles and auxiliary verbs are frequent in prose but rare in menus and advertisements. A signature
combines one of these *anchors* with the chain of content words after it, so a fingerprint captures
a page's main content rather than its boilerplate.
"""

import base64
import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsift.llm import classes
from tillsift.llm.arrays import (
    Ragged,
    TokenSet,
    hash_spans,
    mix64,
    sizes_to_offsets,
    make_struct_array,
)
from tillsift.llm.batches import apply_sliced, text_of, expand_struct
from tillsift.llm.linking import to_exact_fraction, link_within_buckets, meets_threshold
from tillsift.llm.words import natural_words
from tillsift.operators.joins import lookup_join
from tillsift.operators.staging import checkpoint_eagerly, stage

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHORS = """a an the is are was were be been has have had do does did can will
    der die das den dem des ein eine ist sind war wird hat
    le la les un une est sont été ont
    el los las una es son fue ha"""

# Common prepositions, conjunctions and pronouns of those languages. Chains skip these and anchors.
STOP_WORDS = """and as at by for from in it of on or that this to with
    auf für im mit nicht sich und von zu
    avec dans de du en et par pas pour que qui sur
    al con del no para por se y"""


@dataclass(frozen=True)
class SpotSigs:
    """Signature extraction settings and the minimum Jaccard similarity for a match.

    A chain takes every `spot_distance`-th content word after its anchor, up to `chain_length` words
    or the end of the text. A span without anchors is *long* if it has at least `long_stretch` words
    or more than half the words of its text. Shorter spans, such as menus, add no signatures.
    """

    chain_length: int = 3
    spot_distance: int = 1
    threshold: float = 0.8
    anchors: str = ANCHORS
    stop_words: str = STOP_WORDS
    long_stretch: int = 20

    def __post_init__(self):
        if min(self.chain_length, self.spot_distance, self.share) <= 0:
            raise ValueError("chains need a length and a distance of at least one word")
        if self.long_stretch < 1:
            raise ValueError("a long stretch needs at least one word")

    @cached_property
    def share(self) -> Fraction:
        """The similarity threshold as an exact fraction."""
        return to_exact_fraction(self.threshold)

    @cached_property
    def partition_width(self) -> float:
        """The step used to partition signature sets by the logarithm of their size.

        Sets more than one partition apart differ too much in size to meet the threshold.
        """
        return 1e-9 - math.log(self.share)

    def signatures(self, texts: pa.Array) -> Ragged:
        """Compute the signature set of each text.

        In a long span without anchors, such as text in another language, every word is an anchor. A
        non-empty text that still yields no chain uses its content hash as its only signature.
        """
        words = natural_words(texts)
        hashes = words.hashes
        is_anchor = _match_word_hashes(self.anchors, hashes.values)
        content_positions = np.flatnonzero(
            ~is_anchor & ~_match_word_hashes(self.stop_words, hashes.values)
        )
        is_anchor |= self._in_long_stretch(hashes, is_anchor)

        anchor_positions = np.flatnonzero(is_anchor)
        chains = hashes.only(anchor_positions)
        ends = np.searchsorted(content_positions, hashes.offsets[1:])[chains.owners]
        first_word_idx = (
            np.searchsorted(content_positions, anchor_positions, "right")
            + self.spot_distance
            - 1
        )
        for step in range(self.chain_length):
            word_idx = first_word_idx + step * self.spot_distance
            active = np.flatnonzero(word_idx < ends)
            chains.values[active] = (
                mix64(chains.values[active])
                + hashes.values[content_positions[word_idx[active]]]
            )
        sets = chains.only(np.flatnonzero(first_word_idx < ends)).distinct()

        content = words.content
        needs_fallback = (sets.sizes == 0) & (content.sizes > 0)
        content_hashes = hash_spans(
            content.values,
            content.offsets[:-1][needs_fallback],
            content.sizes[needs_fallback],
        )
        values = np.insert(
            sets.values, sets.offsets[:-1][needs_fallback], content_hashes
        )
        return Ragged(values, sizes_to_offsets(sets.sizes + needs_fallback))

    def _in_long_stretch(self, words: Ragged, is_anchor: np.ndarray) -> np.ndarray:
        is_boundary = np.append(is_anchor, False) | np.append(False, is_anchor)
        is_boundary[words.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        sizes = np.diff(boundaries)
        n_words = np.repeat(words.sizes, words.only(boundaries[:-1]).sizes)
        return np.repeat((sizes >= self.long_stretch) | (2 * sizes > n_words), sizes)

    def likeness(self, left: np.ndarray, right: np.ndarray) -> float:
        """Return the Jaccard similarity of two sets, or 0 if it is below the threshold.

        Exits early once the partitions, set sizes or remaining signatures rule out the required
        overlap. Two empty sets have a similarity of 1.
        """
        small, large = sorted((left, right), key=len)
        if not len(small):
            return float(not len(large))
        low, high = (
            math.log(len(members)) // self.partition_width for members in (small, large)
        )
        min_overlap = math.ceil(
            (len(small) + len(large)) * self.share / (1 + self.share)
        )
        if high - low > 1 or min_overlap > len(small):
            return 0.0
        overlap, remaining = 0, len(small)
        for chunk in (
            small[: remaining - min_overlap + 1],
            small[remaining - min_overlap + 1 :],
        ):
            overlap += np.count_nonzero(
                large.take(large.searchsorted(chunk), mode="clip") == chunk
            )
            remaining -= len(chunk)
            if overlap + remaining < min_overlap:
                return 0.0
        return overlap / (len(small) + len(large) - overlap)


def _match_word_hashes(words: str, hashes: np.ndarray) -> np.ndarray:
    is_match = np.zeros(len(hashes), bool)
    is_match[
        TokenSet(natural_words(pa.array([words])).hashes.values).find(hashes)[0]
    ] = True
    return is_match


def printed(signatures: np.ndarray) -> str:
    """Encode a set of 64-bit signatures, sorted in ascending order, as a base64 fingerprint."""
    return base64.b64encode(signatures.astype(">u8")).decode()


def parsed(fingerprint: str) -> np.ndarray:
    """Decode a base64 fingerprint into its signature set."""
    return np.frombuffer(base64.b64decode(fingerprint), ">u8").astype(np.uint64)


def with_fingerprints(
    documents: DataFrame,
    method: SpotSigs = SpotSigs(),
    text_column: str = "text",
    compared_with: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a deterministic `fingerprint` of each text. Null or empty text gets ''.

    `compared_with` maps names to other text columns in the same row. Each entry also adds
    `<name>_fingerprint` and `near_<name>` (see `SpotSigs.likeness`). Rows are processed independently.
    """
    comparisons = dict(compared_with or {})

    def compute_fingerprints(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        signatures = method.signatures(texts)
        columns = {"fingerprint": pa.array(map(printed, signatures))}
        for name, other_signatures in zip(
            comparisons, map(method.signatures, other_texts)
        ):
            columns[f"{name}_fingerprint"] = pa.array(map(printed, other_signatures))
            columns[f"near_{name}"] = pa.array(
                map(method.likeness, signatures, other_signatures)
            )
        return make_struct_array(**columns)

    extra_fields = [
        f", `{name}_fingerprint` string, `near_{name}` double" for name in comparisons
    ]
    texts = map(text_of, [text_column, *comparisons.values()])
    return expand_struct(
        documents,
        apply_sliced(
            compute_fingerprints, "fingerprint string" + "".join(extra_fields), *texts
        ),
    )


def cluster_by_fingerprint(
    documents: DataFrame,
    method: SpotSigs = SpotSigs(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, `n_signatures` and `class_id` (the smallest id in its cluster).

    Documents are linked if the Jaccard similarity of their signatures is at least the threshold,
    with no false negatives. Null and empty texts are never linked. Duplicate rows get identical
    results, rows with the same id but different text are evaluated separately, and null ids sort
    last.
    """

    def summarize(texts: pa.Array) -> pa.Array:
        signatures = method.signatures(texts)
        return classes.summarize_sets(signatures, signatures)

    texts = classes.select_keyed_texts(documents, id_column, text_column)
    summary = apply_sliced(summarize, classes.SET_SUMMARY_SCHEMA, "text")
    summaries = checkpoint_eagerly(
        texts.withColumn("of", summary).select(*classes.DOCUMENT_KEY, "of.*")
    )
    sets = classes.deduplicate_sets(summaries)
    elements = sets.frame.selectExpr("node", "sketch AS elements")
    linked = link_within_buckets(
        _build_pruned_index(sets.frame, method),
        lambda nodes: lookup_join(elements, nodes, ["node"], "left_semi"),
        method.threshold,
    )
    clustered = classes.assign_representatives(summaries, sets, linked)
    return clustered.select("doc_id", "size", "component_id").toDF(
        id_column, "n_signatures", "class_id"
    )


def _build_pruned_index(sets: DataFrame, method: SpotSigs) -> DataFrame:
    """Build an inverted index (node, size, bucket) for each pair of adjacent size partitions.

    Uses prefix filtering: a set is indexed by its signatures, rarest first, for as long as the
    remaining fraction of the set could still meet the threshold.
    """
    postings = sets.select("node", "size", F.explode("sketch").alias("signature"))
    frequencies = stage(postings.groupBy("signature").count().where("count > 1"))
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "signature")
    shared = lookup_join(postings, frequencies, ["signature"])
    shared = shared.withColumn(
        "remaining", F.row_number().over(frequency_window).cast("long")
    )
    partition = F.floor(F.log("size") / method.partition_width)
    pruned = shared.where(
        meets_threshold(F.col("remaining"), F.col("size"), method.share)
    )
    pruned = pruned.withColumn(
        "partition", F.explode(F.array(partition, partition + 1))
    )
    return pruned.select(
        "node", "size", F.xxhash64("partition", "signature").alias("bucket")
    )
