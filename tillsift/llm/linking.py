"""Find connected components of similar sets in candidate buckets without enumerating pairs.

Sets are compared in *tiles*: bounded-size groups for which one matrix product gives all exact
intersection sizes. Each task emits only a spanning forest per tile.

1. Each candidate is assigned to a tile with its most central neighbor (its hub) and other nodes
   with that hub, or to two tiles if they do not fit in one. This connects a near-duplicate cluster
   of any size at linear cost, even if its members are similar only to the original.
2. A bucket is *unresolved* if it still contains two components whose sets were not compared. Sets
   that share too few elements with other components to reach the threshold are pruned, which
   eliminates buckets caused by common boilerplate.
3. The remaining sets are compared exhaustively in blocks, so no edge within a bucket is missed.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.limits import ConfigLimit
from tillsift.llm.arrays import Ragged
from tillsift.llm.batches import map_batches
from tillsift.llm.components import components, label_connected_components
from tillsift.llm.crossings import bound_cross_component_elements
from tillsift.operators.joins import lookup_join, with_group_aggregates
from tillsift.operators.staging import Sized, stage

# Target number of set elements per tile.
TILE_ELEMENTS = ConfigLimit("spark.tillsift.tileElements", 2**18)

# Smaller sets count as this many elements, which bounds the number of sets in a tile.
MIN_WEIGHT = 2**10

_MATRIX_COLUMNS = 2**12
_LINKS_PER_BATCH = 2**16


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction so that floating-point error cannot exclude exact ties."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def meets_threshold(part, total, share: Fraction):
    """Check whether part / total >= share using integer arithmetic. Accepts columns or arrays."""
    return part * share.denominator >= total * share.numerator


def link_within_buckets(
    memberships: DataFrame,
    load_elements: Callable[[Sized], DataFrame],
    threshold: float,
) -> Sized:
    """Cluster sets that share a bucket and meet the Jaccard threshold; return (node, component).

    `memberships` has columns (node, size, bucket), all BIGINT. `load_elements` receives the nodes
    that share any bucket and returns their sets as (node, elements). Isolated nodes are omitted.
    """
    share = to_exact_fraction(threshold)
    shared_buckets = stage(
        memberships.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .where("crowd > 1")
    )
    members = stage(lookup_join(memberships, shared_buckets, ["bucket"])).frame

    assignments, primary_tiles = _assign_tiles_by_hub(members)
    sets = stage(
        load_elements(primary_tiles.bounding(primary_tiles.frame.select("node")))
    ).frame
    initial_components = components(_compare_within_tiles(sets, assignments, share))

    labeled = lookup_join(primary_tiles.frame, initial_components, ["node"], "left")
    labeled = stage(labeled.withColumn("component", F.coalesce("component", "node")))
    unresolved = _filter_unresolved_buckets(lookup_join(members, labeled, ["node"]))
    if unresolved.n_rows:
        linkable = _filter_linkable_nodes(unresolved.frame, sets, share)
        unresolved = _filter_unresolved_buckets(
            lookup_join(unresolved.frame, linkable, ["node"], "left_semi")
        )
    if not unresolved.n_rows:
        return initial_components
    extra_edges = _compare_within_tiles(
        sets, _exhaustive_seats(unresolved.frame), share
    )
    return components(extra_edges.union(initial_components.frame))


def _tile_count(df: DataFrame, size: Column) -> Column:
    """Build an aggregate for the number of tiles needed to hold sets of the given sizes."""
    weight = F.when(size.isNotNull(), F.greatest(size, F.lit(MIN_WEIGHT)))
    return F.ceil(F.sum(weight) / TILE_ELEMENTS.of(df.sparkSession))


def _assign_tiles_by_hub(members: DataFrame) -> tuple[Sized, Sized]:
    """Return all tile assignments (node, tile) and each node's primary tile (node, home).

    A node's *hub* is its neighbor with the largest total bucket size. Nodes with the same hub are
    hash-partitioned into as many tiles as needed. This is done twice so that the tiles overlap and
    stay connected. The hub is replicated to each of its tiles.
    """
    centrality = F.struct(F.sum("crowd").alias("company"), "node").alias("hub")
    ranked = lookup_join(
        members, stage(members.groupBy("node").agg(centrality)), ["node"]
    )
    bucket_hubs = stage(ranked.groupBy("bucket").agg(F.max("hub").alias("hub")))
    by_node = lookup_join(members, bucket_hubs, ["bucket"]).groupBy("node", "size")
    nodes = stage(by_node.agg(F.max("hub")["node"].alias("hub")))
    hubs = stage(
        nodes.frame.groupBy("hub").agg(
            _tile_count(members, F.col("size")).alias("tiles")
        )
    )

    hub_members = lookup_join(nodes.frame, hubs, ["hub"])
    tile_ids = [
        F.xxhash64("hub", F.pmod(F.xxhash64("node", F.lit(n)), "tiles"))
        for n in range(2)
    ]
    hub_replicas = hubs.frame.withColumn(
        "part", F.expr("explode(sequence(0, tiles - 1))")
    )
    assignments = hub_members.select(
        "node", F.explode(F.array(*tile_ids)).alias("tile")
    )
    assignments = assignments.union(
        hub_replicas.select("hub", F.xxhash64("hub", "part"))
    )
    return stage(assignments.distinct()), nodes.bounding(
        hub_members.select("node", tile_ids[0].alias("home"))
    )


def _is_non_constant(column: str) -> Column:
    return F.min(column) < F.max(column)


def _filter_unresolved_buckets(members: DataFrame) -> Sized:
    """Return the members of unresolved buckets, with the recomputed bucket size in `crowd`."""
    members = members.drop("crowd")
    is_unresolved = (_is_non_constant("component") & _is_non_constant("home")).alias(
        "is_open"
    )
    buckets = members.groupBy("bucket").agg(is_unresolved, F.count("*").alias("crowd"))
    return stage(
        lookup_join(
            members, stage(buckets.where("is_open").drop("is_open")), ["bucket"]
        )
    )


def _filter_linkable_nodes(
    members: DataFrame, sets: DataFrame, share: Fraction
) -> Sized:
    """Return nodes that may share enough elements with other components to meet the threshold."""
    nodes = stage(
        members.select("node", "size", "component").distinct(), total=F.sum("size")
    )
    counts = bound_cross_component_elements(
        lookup_join(sets, nodes, ["node"]), nodes.figures["total"]
    )
    with_sizes = counts.join(nodes.join_side, "node")
    return stage(
        with_sizes.where(
            meets_threshold(F.col("n_crossing"), F.col("size"), share)
        ).select("node")
    )


def _exhaustive_seats(members: DataFrame) -> Sized:
    """Return (node, tile) assignments that cover every unconnected pair within a bucket.

    Each node belongs to one group (`shelf`): its component if that spans several tiles, otherwise
    its largest bucket. As in a block nested-loop join, a node is on the build side (`host`) of its
    own group and on the probe side (`guest`) of later groups that share one of its buckets. It also
    probes its own group unless that group is already connected. A group's tiles pair every build
    block with every probe block.
    """
    largest_bucket = F.max(F.struct("crowd", "bucket"))["bucket"].alias("anchor")
    nodes = stage(members.groupBy("node", "size", "component").agg(largest_bucket))
    weight = F.sum(F.greatest("size", F.lit(MIN_WEIGHT)))
    weighted = with_group_aggregates(nodes, ["component"], weight=weight).frame
    is_large_component = F.col("weight") > TILE_ELEMENTS.of(members.sparkSession)
    group_id = F.when(is_large_component, F.col("component")).otherwise(F.col("anchor"))
    group_key = F.struct(is_large_component.alias("connected"), group_id.alias("name"))
    build_side = stage(weighted.select("node", "size", group_key.alias("shelf")))

    member_groups = lookup_join(members.select("node", "bucket"), build_side, ["node"])
    bucket_groups = stage(
        member_groups.selectExpr("bucket", "shelf AS visited").distinct()
    )
    probes = lookup_join(member_groups, bucket_groups, ["bucket"])
    probes = probes.where("shelf < visited OR shelf = visited AND NOT shelf.connected")
    probe_side = probes.selectExpr(
        "node", "size", "visited AS shelf", "false AS hosts"
    ).distinct()
    roles = stage(
        probe_side.unionByName(build_side.frame.withColumn("hosts", F.lit(True)))
    ).frame

    block_counts = roles.groupBy("shelf").agg(
        _tile_count(roles, F.when(F.col("hosts"), F.col("size"))).alias("host_blocks"),
        _tile_count(roles, F.when(~F.col("hosts"), F.col("size"))).alias(
            "guest_blocks"
        ),
    )
    assignments = lookup_join(roles, stage(block_counts.dropna()), ["shelf"])
    for side, is_own_side in (("host", F.col("hosts")), ("guest", ~F.col("hosts"))):
        count = F.col(f"{side}_blocks")
        own_block = F.array(F.pmod(F.xxhash64("node"), count))
        all_blocks = F.sequence(F.lit(0), count - 1)
        assignments = assignments.withColumn(
            side, F.explode(F.when(is_own_side, own_block).otherwise(all_blocks))
        )
    tile = F.xxhash64("shelf", "host", "guest").alias("tile")
    return stage(assignments.select("node", tile).distinct())


def _compare_within_tiles(
    sets: DataFrame, assignments: Sized, share: Fraction
) -> DataFrame:
    """Return the edges (node, other) of a spanning forest over the similar sets in each tile."""
    tiled_sets = sets.join(assignments.join_side, "node").select(
        "tile", "node", "elements"
    )
    tiles = tiled_sets.repartition("tile").sortWithinPartitions("tile", "node")
    return map_batches(tiles, partial(_link_tiles, share), "node long, other long")


def _link_tiles(share: Fraction, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["tile"].to_pylist(),
            batch["node"].to_pylist(),
            Ragged.of_lists(batch["elements"]),
        )
    )
    edges = {"node": [], "other": []}
    for _, tile in groupby(rows, itemgetter(0)):
        _, nodes, sets = zip(*tile)
        intersections = _pairwise_intersection_sizes(sets)
        sizes = np.array([len(elements) for elements in sets])
        is_similar = meets_threshold(
            intersections, sizes[:, None] + sizes - intersections, share
        )
        roots = label_connected_components(len(nodes), *np.nonzero(is_similar))
        edges["node"] += nodes
        edges["other"] += [nodes[root] for root in roots]
        if len(edges["node"]) >= _LINKS_PER_BATCH:
            yield edges
            edges = {"node": [], "other": []}
    yield edges


def _pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
    is_repeat = np.append(False, elements[order[1:]] == elements[order[:-1]])
    is_shared = is_repeat | np.append(is_repeat[1:], False)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
