"""Clusters of documents with identical or linked sets, each represented by its smallest id.

Documents are keyed by `doc_id` and `variant`, a hash of the text, so rows with duplicate or null
ids are still evaluated on their own text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.llm.arrays import Ragged, mix64, make_struct_array
from tillsift.llm.batches import pack_columns, text_of, unpack_columns
from tillsift.operators.joins import lookup_join, with_group_aggregates
from tillsift.operators.staging import Sized, stage

DOCUMENT_KEY = ["doc_id", "variant"]
SET_KEY = ["set_sum", "set_check"]
SET_SUMMARY_SCHEMA = (
    "struct<size: long, set_sum: long, set_check: long, sketch: array<long>>"
)


def document_key_columns(id_column: str, text_column: str) -> dict[str, Column]:
    """Return the two column expressions that form the document key."""
    return {"doc_id": F.col(id_column), "variant": F.xxhash64(text_column)}


def select_keyed_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select the document key and `text` of each row."""
    keys = [
        column.alias(name)
        for name, column in document_key_columns(id_column, text_column).items()
    ]
    return documents.select(*keys, text_of(text_column).alias("text"))


def summarize_sets(sets: Ragged, sketches: Ragged) -> pa.Array:
    """Build a `SET_SUMMARY_SCHEMA` struct per set: its size, 128-bit key and bucketing sketch."""
    return make_struct_array(
        size=sets.sizes,
        set_sum=sets.sums(sets.values).view(np.int64),
        set_check=sets.sums(mix64(sets.values)).view(np.int64),
        sketch=sketches.to_lists(),
    )


def deduplicate_sets(summaries: DataFrame) -> Sized:
    """Return one row per distinct non-empty set, with a `node` id, `first` document and `n_rows`.

    Duplicates are aggregated before the shuffle, so they add no cost to later steps.
    """
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), *DOCUMENT_KEY)
    sets = summaries.where("size > 0").groupBy(*SET_KEY, "size")
    sets = sets.agg(
        F.min(sort_key).alias("first"),
        F.count("*").alias("n_rows"),
        F.first("sketch").alias("sketch"),
    )
    return stage(sets.withColumn("node", F.monotonically_increasing_id()))


def assign_representatives(
    summaries: DataFrame, sets: Sized, components: Sized
) -> DataFrame:
    """Add each row's `component_id` and cluster representative (`leader`, null for singletons)."""
    labelled = lookup_join(sets.frame.drop("sketch"), components, ["node"], "left")
    members = labelled.where("n_rows > 1 OR component IS NOT NULL")
    members = members.select(
        *SET_KEY, "first", F.coalesce("component", "node").alias("component")
    )
    with_leader = with_group_aggregates(
        stage(members), ["component"], leader=F.min("first")
    )
    leaders = stage(with_leader.frame.select(*SET_KEY, "leader"))
    clustered = lookup_join(summaries.drop("sketch"), leaders, SET_KEY, "left")
    return clustered.withColumn("component_id", F.coalesce("leader.doc_id", "doc_id"))


def keep_representatives(
    documents: DataFrame, clustered: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Deduplicate documents, keeping singletons and one copy of each cluster's representative."""
    is_leader = F.expr("doc_id <=> leader.doc_id AND variant = leader.variant").alias(
        "leads"
    )
    key_counts = (
        clustered.where("leader IS NOT NULL").groupBy(*DOCUMENT_KEY, is_leader).count()
    )
    duplicates = stage(
        key_counts.where("NOT leads OR count > 1"), n_repeated=F.count_if("leads")
    )
    rows = pack_columns(documents, **document_key_columns(id_column, text_column))
    unique_rows = unpack_columns(
        lookup_join(rows, duplicates, DOCUMENT_KEY, "left_anti", clustered)
    )
    if not duplicates.figures["n_repeated"]:
        return unique_rows
    leaders = duplicates.bounding(duplicates.frame.where("leads"))
    leader_copies = lookup_join(
        rows, leaders, DOCUMENT_KEY, "left_semi", clustered
    ).groupBy(*DOCUMENT_KEY)
    min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    return unique_rows.union(unpack_columns(leader_copies.agg(min_hash_row)))
