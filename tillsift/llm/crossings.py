"""Upper bounds on the number of elements each set shares with sets in other components.

Most of the counting happens map-side. Each batch then emits each distinct element once, packed
into arrays, regardless of how many sets contain it, so neither duplicate clusters nor common
boilerplate increase the shuffle size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.llm.arrays import Ragged, sizes_to_offsets
from tillsift.llm.batches import map_batches, iter_slices
from tillsift.operators.joins import lookup_join
from tillsift.operators.staging import checkpoint_eagerly, stage

SHARD_ELEMENTS = 2**21

# Sentinel component id for an element known to occur in multiple components.
_SEVERAL = -1

_FINDINGS = """nodes array<long>, components array<long>, counts array<long>,
    shards array<int>, elements array<array<long>>, holders array<array<long>>"""


def bound_cross_component_elements(sets: DataFrame, n_elements: int) -> DataFrame:
    """Compute (node, n_crossing) from (node, component, elements). Component ids must be >= 0.

    The count is exact for a set that is alone in its component, and an upper bound otherwise.
    `n_elements`, the total size of all sets, determines the number of shuffle partitions.
    """
    n_shards = n_elements // SHARD_ELEMENTS + 1
    batch_results = checkpoint_eagerly(
        map_batches(sets, partial(_count_within_batches, n_shards), _FINDINGS)
    )
    within_batch = batch_results.selectExpr(
        "inline(arrays_zip(nodes, components, counts)) AS (node, component, n)"
    )
    shard_rows = batch_results.selectExpr(
        "inline(arrays_zip(shards, elements, holders))"
    )
    partitioned = shard_rows.repartitionById(n_shards, "shards")
    cross_batch = map_batches(
        partitioned, _count_across_batches, "component long, n long"
    ).groupBy("component")
    joined = lookup_join(
        within_batch,
        stage(cross_batch.agg(F.sum("n").alias("n_distant"))),
        ["component"],
        "left",
    )
    return joined.selectExpr("node", "n + coalesce(n_distant, 0) AS n_crossing")


def _find_element_components(
    elements: np.ndarray, components: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct elements, each one's component or `_SEVERAL`, and the inverse indices."""
    distinct, first_indices, inverse = np.unique(
        elements, return_index=True, return_inverse=True
    )
    labels = components[first_indices]
    labels[inverse[components != labels[inverse]]] = _SEVERAL
    return distinct, labels, inverse


def _count_within_batches(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_slices(batch["elements"])
    ):
        sets = Ragged.of_lists(rows["elements"])
        components = rows["component"].to_numpy()
        elements, labels, inverse = _find_element_components(
            sets.values, components[sets.owners]
        )
        order = np.argsort(elements % n_shards)
        shards, sizes = np.unique(elements % n_shards, return_counts=True)
        yield {
            "nodes": [rows["node"].to_numpy()],
            "components": [components],
            "counts": [sets.only(np.flatnonzero(labels[inverse] == _SEVERAL)).sizes],
            "shards": [shards.tolist()],
            "elements": [list(Ragged(elements[order], sizes_to_offsets(sizes)))],
            "holders": [list(Ragged(labels[order], sizes_to_offsets(sizes)))],
        }


def _count_across_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Count each component's elements that are exclusive to it in a batch but shared globally."""
    if batch_list := list(batches):
        table = pa.Table.from_batches(batch_list)
        columns = [
            table[x].combine_chunks().flatten().to_numpy()
            for x in ("elements", "holders")
        ]
        _, labels, inverse = _find_element_components(*columns)
        is_newly_shared = (labels[inverse] == _SEVERAL) & (columns[1] != _SEVERAL)
        _, component_ids = np.unique(
            [column[is_newly_shared] for column in columns], axis=1
        )
        components, counts = np.unique(component_ids, return_counts=True)
        yield {"component": components, "n": counts}
