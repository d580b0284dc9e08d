"""Distributed connected components using repeated graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.llm.batches import map_batches
from tillsift.operators.joins import lookup_join
from tillsift.operators.staging import Sized, stage


def components(edges_df: DataFrame, depth: int = 0) -> Sized:
    """Compute (node, component) labels from an edge list of BIGINT columns (node, other).

    Each label is a node of its component. Every round merges each node into its lowest-ranked
    neighbour, shrinking the graph by a constant factor, until it is known to fit in one task.
    Adjacency lists are never materialized, so nodes may have any degree.
    """
    edges = stage(edges_df.where(F.col("node") != F.col("other")))
    if edges.fits_one_task:
        return stage(
            map_batches(edges.frame, _label_partition, "node long, component long")
        )

    def sort_key(column: str) -> Column:
        # Ordering by id contracts a star in one round; ordering by hash contracts long paths.
        rank = F.xxhash64(column, F.lit(depth)) if depth % 2 else F.col(column)
        return F.struct(rank.alias("rank"), F.col(column).alias("id"))

    symmetric_edges = edges.frame.union(edges.frame.select("other", "node"))
    parent = F.min(F.least(sort_key("node"), sort_key("other")))["id"]
    parents = stage(symmetric_edges.groupBy("node").agg(parent.alias("into")))

    half_mapped = lookup_join(edges.frame, parents, ["node"]).selectExpr(
        "other AS node", "`into` AS other"
    )
    endpoints = F.greatest("into", "other").alias("node"), F.least(
        "into", "other"
    ).alias("other")
    parent_labels = components(
        lookup_join(half_mapped, parents, ["node"]).select(*endpoints).distinct(),
        depth + 1,
    )

    labelled = lookup_join(
        parents.frame.toDF("member", "node"), parent_labels, ["node"], "left"
    )
    return stage(
        labelled.selectExpr("member AS node", "coalesce(component, node) AS component")
    )


def label_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 with the smallest node id in their connected component."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, grandparents := labels[labels]):
            labels = grandparents
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    edges = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if edges:
        nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        labels = label_connected_components(len(nodes), *endpoints.reshape(2, -1))
        yield {"node": nodes, "component": nodes[labels]}
