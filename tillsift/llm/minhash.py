"""Near-duplicate document detection using min-max hashing.

Under a random permutation, the probability that two sets have the same minimum equals their
Jaccard similarity, and likewise for the maximum. Keeping both gives a signature of 2k values for
k permutations. The two are sampled without replacement, so the estimate remains unbiased and has
slightly lower variance than with 2k minima (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.llm import classes
from tillsift.llm.arrays import Ragged, mix64, odd_constants, sizes_to_offsets
from tillsift.llm.batches import apply_sliced
from tillsift.llm.linking import link_within_buckets
from tillsift.llm.words import shingle_sets, spaced_words
from tillsift.operators.joins import lookup_join
from tillsift.operators.staging import Sized, checkpoint_eagerly, stage


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity criteria and LSH parameters for near-duplicate detection.

    The defaults give 32 bands of 4 values. The false negative probability for a pair at the
    threshold is (1 - 0.8^4)^32, or 5 in 100 million, and is lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 64
    band_values: int = 4
    seed: int = 1

    def __post_init__(self):
        if min(self.shingle_words, self.band_values, self.permutations) < 1:
            raise ValueError("shingles, bands and signatures can't be empty")
        if self.permutations % self.band_values:
            raise ValueError("the permutations must fill whole bands")

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the distinct shingles of each text."""
        return shingle_sets(spaced_words(texts).hashes, self.shingle_words)

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return one row per non-empty set: its minimum under each permutation, then its maxima."""
        starts = sets.offsets[:-1][sets.sizes > 0]
        elements = sets.values.astype(np.uint32)
        permuted = np.empty_like(elements)
        extremes = np.empty((2, self.permutations, len(starts)), np.uint32)
        factors = odd_constants(self.permutations, self.seed).astype(np.uint32)
        for factor, minima, maxima in zip(factors, *extremes):
            np.multiply(elements, factor, out=permuted)
            np.minimum.reduceat(permuted, starts, out=minima)
            np.maximum.reduceat(permuted, starts, out=maxima)
        return extremes.reshape(2 * self.permutations, len(starts)).T

    def bands(self, sets: Ragged) -> Ragged:
        """Return the LSH bucket of each band. A permutation's min and max are in separate bands."""
        n_bands = 2 * self.permutations // self.band_values
        weighted = self.signatures(sets) * odd_constants(
            2 * self.permutations, self.seed + 1
        )
        buckets = mix64(weighted.reshape(-1, self.band_values).sum(axis=1))
        return Ragged(buckets, sizes_to_offsets(np.where(sets.sizes > 0, n_bands, 0)))


def cluster_near_duplicates(
    documents: DataFrame,
    hasher: MinMaxHash = MinMaxHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `kept` flag for each input row.

    Two documents are linked if the Jaccard similarity of their full shingle sets is at least the
    threshold. `component_id` is the smallest id in the connected component, and the document with
    that id is kept. Null texts and texts without words have no shingles and no links. Duplicate
    rows get identical results, and rows that share only an id are each evaluated on their own text.
    Null ids sort last.
    """
    return _assign_clusters(documents, hasher, id_column, text_column).select(
        F.col("doc_id").alias(id_column),
        F.col("size").alias("n_shingles"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    hasher: MinMaxHash = MinMaxHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from `cluster_near_duplicates`.

    The row with the smallest id is kept, with ties broken by row hash. All rows without words are
    retained.
    """
    clustered = _assign_clusters(documents, hasher, id_column, text_column)
    return classes.keep_representatives(documents, clustered, id_column, text_column)


def _assign_clusters(
    documents: DataFrame, hasher: MinMaxHash, id_column: str, text_column: str
) -> DataFrame:
    """Cluster documents, storing only signatures for the corpus and rereading candidate texts."""
    texts = classes.select_keyed_texts(documents, id_column, text_column)

    def summarize(batch: pa.Array) -> pa.Array:
        shingled = hasher.sets(batch)
        return classes.summarize_sets(shingled, hasher.bands(shingled))

    summary = apply_sliced(summarize, classes.SET_SUMMARY_SCHEMA, "text")
    summaries = checkpoint_eagerly(
        texts.withColumn("of", summary).select(*classes.DOCUMENT_KEY, "of.*")
    )
    sets = classes.deduplicate_sets(summaries)

    def load_elements(nodes: Sized) -> DataFrame:
        candidate_keys = stage(
            lookup_join(sets.frame, nodes, ["node"]).select("node", "first.*")
        )
        candidates = lookup_join(
            texts, candidate_keys, classes.DOCUMENT_KEY, key_source=summaries
        )
        elements = apply_sliced(
            lambda batch: hasher.sets(batch).to_lists(), "array<long>", "text"
        )
        return candidates.dropDuplicates(["node"]).select(
            "node", elements.alias("elements")
        )

    memberships = sets.frame.select("node", "size", F.explode("sketch").alias("bucket"))
    components = link_within_buckets(memberships, load_elements, hasher.threshold)
    return classes.assign_representatives(summaries, sets, components)
