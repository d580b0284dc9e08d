"""Compare runs with every earlier window that shares any of their min-hashes.

1. The windows of those runs are *query* windows (`asks` is true). All earlier windows with the same
   min-hashes are *source* windows (the holders).
2. Windows are pruned if too few of their context tokens occur elsewhere to meet the threshold.
   This causes no false negatives, and removes windows that share only a common line.
3. A min-hash is a *hot key* if its query and source windows both fill multiple blocks. Its sources
   are deduplicated and it is split by a second token, so that a frequent word doesn't cause all
   repetitive texts to be compared with each other.
4. The remaining windows are compared block by block in tiles of bounded size. Each tile keeps only
   the first of any duplicate sources, and the task emits only the earliest source of each run.
"""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.limits import ConfigLimit
from tillsift.llm import holder_arrays
from tillsift.llm.batches import map_batches
from tillsift.llm.classes import DOCUMENT_KEY
from tillsift.llm.compact_windows import PassageRule
from tillsift.llm.linking import TILE_ELEMENTS
from tillsift.operators.joins import lookup_join, with_group_aggregates
from tillsift.operators.staging import Sized, checkpoint_eagerly, stage

# Tiles are shuffled in sequential waves of about this many tokens, or one token per two bytes of
# text if that is larger. Each wave's shuffle files are released before the next wave starts.
WAVE_TOKENS = ConfigLimit("spark.tillsift.waveTokens", 2**26)

SHARD_TOKENS = 2**19

# Bin size in tokens for the range join of windows and intervals. Binning avoids joining across the
# whole of a long text.
_SECTION = 2**12

_IS_CROWDED = "n_asking > 1 AND n_holding > 1"


def find_repeats_in_candidates(
    texts: DataFrame, matched: DataFrame, unexplained: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the `start` and earliest `source` of each repeated run in the `unexplained` intervals.

    `matched` contains all windows except the `first` of each min-hash.
    """
    doc_windows = _group_windows_by_document(
        _select_windows_to_compare(matched, unexplained, rule)
    )
    candidates = _drop_unqueried_sources(
        _filter_candidate_windows(texts, doc_windows, rule)
    )
    blocks = _blocks(candidates, rule)
    if blocks.figures["n_crowded"]:
        candidates = _split_hot_keys(texts, doc_windows, candidates, blocks, rule)
        blocks = _blocks(candidates, rule)
    rows, doc_keys = _join_texts(
        texts, doc_windows, lookup_join(candidates, blocks, ["min_hash"], "left_semi")
    )

    multi_tile_blocks = stage(blocks.frame.where("n_asking > 1 OR n_holding > 1"))
    find_sources = partial(holder_arrays.earliest_sources, rule)
    wave_results = [
        checkpoint_eagerly(
            map_batches(
                _tiles(contexts, multi_tile_blocks),
                find_sources,
                holder_arrays.SOURCES_SCHEMA,
            )
        )
        for contexts in _iter_context_shards(rows, blocks, rule)
    ]
    repeats = reduce(lambda acc, df: acc.union(df), wave_results)
    repeats = checkpoint_eagerly(
        repeats.groupBy("node", "start").agg(F.min("source").alias("source"))
    )
    sources = doc_keys.frame.select(
        F.col("node").alias("source"), F.struct(*DOCUMENT_KEY).alias("name")
    )
    resolved = lookup_join(
        lookup_join(repeats, doc_keys, ["node"]), doc_keys.bounding(sources), ["source"]
    )
    return resolved.select(*DOCUMENT_KEY, "start", F.col("name").alias("source"))


def _select_windows_to_compare(
    matched: DataFrame, unexplained: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the query windows, clipped to the `unexplained` intervals, and the source windows."""
    sections = (
        f"sequence(start div {_SECTION}, (stop + {rule.run_tokens}) div {_SECTION})"
    )
    intervals = unexplained.selectExpr(
        *DOCUMENT_KEY, f"explode({sections}) AS section", "start AS low", "stop AS high"
    )
    with_earlier_match = matched.where("first.doc_id < doc_id")
    with_earlier_match = with_earlier_match.withColumn(
        "section", F.expr(f"center div {_SECTION}")
    )
    queries = with_earlier_match.join(
        stage(intervals).join_side, [*DOCUMENT_KEY, "section"]
    )
    clipped_bounds = {
        "start": F.greatest("start", "low"),
        "stop": F.least("stop", "high"),
    }
    queries = queries.withColumns(clipped_bounds).where("start < stop")
    queries = checkpoint_eagerly(queries.drop("section", "low", "high"))

    by_hash = queries.groupBy("min_hash", "first").agg(F.max("doc_id").alias("last"))
    by_hash = checkpoint_eagerly(by_hash)
    later_sources = matched.select("min_hash", *DOCUMENT_KEY, "center")
    later_sources = lookup_join(
        later_sources, stage(by_hash.drop("first")), ["min_hash"]
    ).where("doc_id < last")
    sources = by_hash.select("min_hash", "first.*").unionByName(
        later_sources.drop("last")
    )
    stop = F.col("center") + 1
    sources = sources.withColumns({"start": stop - rule.run_tokens, "stop": stop})
    queries = queries.drop("first").withColumn("asks", F.lit(True))
    return queries.unionByName(sources.withColumn("asks", F.lit(False)))


def _collect_windows() -> Column:
    return F.collect_list(
        F.struct("min_hash", "center", "start", "stop", "asks")
    ).alias("windows")


def _group_windows_by_document(windows: DataFrame) -> DataFrame:
    """Collect each document's `windows` and assign it a `node`.

    `node` is a numeric surrogate key that preserves the order of document ids of any type.
    """
    doc_windows = (
        windows.repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY)
        .agg(_collect_windows())
    )
    return checkpoint_eagerly(
        doc_windows.sort(*DOCUMENT_KEY).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )


def _filter_candidate_windows(
    texts: DataFrame, doc_windows: DataFrame, rule: PassageRule
) -> DataFrame:
    """Keep the windows that could meet the threshold.

    Tokens are aggregated map-side, so each is shuffled only once per slice of texts.
    """
    span = 2 * rule.reach + 1
    regions = doc_windows.withColumn(
        "centers", F.sort_array(F.array_distinct("windows.center"))
    )
    regions = regions.selectExpr(
        *DOCUMENT_KEY,
        "node",
        f"filter(centers, (x, n) -> coalesce(x - get(centers, n - 1) > {span}, true)) AS starts",
        f"filter(centers, (x, n) -> coalesce(get(centers, n + 1) - x > {span}, true)) AS ends",
    )
    size_expr = f"aggregate(zip_with(starts, ends, (x, y) -> y - x + {span}), 0L, (x, y) -> x + y)"
    regions = stage(regions, n_tokens=F.sum(F.expr(size_expr)))
    n_shards = (regions.figures["n_tokens"] or 0) // SHARD_TOKENS + 1

    compute_marks = partial(holder_arrays.marks_in_batches, rule, n_shards)
    marks = map_batches(
        lookup_join(texts, regions, DOCUMENT_KEY),
        compute_marks,
        holder_arrays.KEYED_MARKS_SCHEMA,
    )
    merge_marks = partial(holder_arrays.marks_in_corpus, n_shards)
    marks = map_batches(
        marks.repartitionById(n_shards, "shard"),
        merge_marks,
        holder_arrays.MARKS_SCHEMA,
    )
    windows = doc_windows.selectExpr(
        f"int(node % {n_shards}) AS shard", "node", "windows"
    )
    combined = marks.unionByName(windows, allowMissingColumns=True).repartitionById(
        n_shards, "shard"
    )
    return map_batches(
        combined,
        partial(holder_arrays.able_windows, rule),
        holder_arrays.WINDOWS_SCHEMA,
    )


def _drop_unqueried_sources(windows: DataFrame) -> DataFrame:
    """Drop source windows that have no later query window with the same min-hash."""
    windows = checkpoint_eagerly(windows)
    last_queries = stage(
        windows.where("asks").groupBy("min_hash").agg(F.max("node").alias("last"))
    )
    return (
        lookup_join(windows, last_queries, ["min_hash"])
        .where("asks OR node < last")
        .drop("last")
    )


def _split_hot_keys(
    texts: DataFrame,
    doc_windows: DataFrame,
    windows: DataFrame,
    blocks: Sized,
    rule: PassageRule,
) -> DataFrame:
    """Replace each hot min-hash in `windows` with finer-grained group keys."""
    hot_keys = stage(blocks.frame.where(_IS_CROWDED).select("min_hash"))
    rows, _ = _join_texts(
        texts, doc_windows, lookup_join(windows, hot_keys, ["min_hash"], "left_semi")
    )
    split_fn = partial(holder_arrays.split_windows, rule)
    split = map_batches(rows.drop("rank"), split_fn, holder_arrays.SPLIT_WINDOWS_SCHEMA)
    query_key = F.when(F.col("asks"), F.struct("node", "center", "groups"))
    deduplicated = split.groupBy("min_hash", "context", "asks", F.xxhash64(query_key))
    deduplicated = deduplicated.agg(
        F.min(F.struct("node", "center", "groups")).alias("first")
    )
    rekeyed = deduplicated.select(
        "first.node", "first.center", "asks", F.inline("first.groups")
    )
    return lookup_join(windows, hot_keys, ["min_hash"], "left_anti").unionByName(
        _drop_unqueried_sources(rekeyed)
    )


def _blocks(windows: DataFrame, rule: PassageRule) -> Sized:
    """Count the query and source blocks for each min-hash that has both kinds of window."""
    block_size = max(
        TILE_ELEMENTS.of(windows.sparkSession) // (2 * (2 * rule.reach + 1)), 1
    )
    counts = F.expr("count_if(asks) AS n_asks"), F.expr("count_if(NOT asks) AS n_holds")
    blocks = windows.groupBy("min_hash").agg(*counts)
    blocks = blocks.selectExpr(
        "*",
        f"ceil(n_asks / {block_size}) AS n_asking",
        f"ceil(n_holds / {block_size}) AS n_holding",
    )
    blocks = blocks.where("n_asking > 0 AND n_holding > 0")
    n_tile_rows = F.expr("sum(n_asks * n_holding + n_holds * n_asking)")
    return stage(blocks, n_seats=n_tile_rows, n_crowded=F.count_if(F.expr(_IS_CROWDED)))


def _join_texts(
    texts: DataFrame, doc_windows: DataFrame, windows: DataFrame
) -> tuple[DataFrame, Sized]:
    """Return the `text`, `rank` and `windows` of each node with windows, and a document key lookup."""
    node_windows = windows.groupBy("node").agg(_collect_windows())
    node_windows = checkpoint_eagerly(
        node_windows.join(doc_windows.drop("windows"), "node")
    )
    doc_keys = stage(node_windows.drop("windows"))
    ranked = with_group_aggregates(doc_keys, ["doc_id"], rank=F.min("node"))
    rows = lookup_join(texts, ranked, DOCUMENT_KEY).dropDuplicates(DOCUMENT_KEY)
    rows = rows.join(node_windows.drop("node"), DOCUMENT_KEY)
    return checkpoint_eagerly(rows.select("node", "rank", "text", "windows")), doc_keys


def _iter_context_shards(
    rows: DataFrame, blocks: Sized, rule: PassageRule
) -> Iterator[DataFrame]:
    """Yield the window contexts for one shard of min-hashes at a time."""
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tokens = (blocks.figures["n_seats"] or 0) * (2 * rule.reach + 1)
    n_waves = n_tokens // max(WAVE_TOKENS.of(rows.sparkSession), n_bytes // 2) + 1
    for wave in range(n_waves):
        wave_windows = F.expr(
            f"filter(windows, x -> pmod(xxhash64(x.min_hash), {n_waves}) = {wave})"
        )
        wave_rows = rows.withColumn("windows", wave_windows).where("size(windows) > 0")
        yield map_batches(
            wave_rows,
            partial(holder_arrays.contexts, rule),
            holder_arrays.CONTEXTS_SCHEMA,
        )


def _tiles(contexts: DataFrame, divided: Sized) -> DataFrame:
    """Partition contexts into one `tile` per (query block, source block) pair of each min-hash.

    `divided` holds the `_blocks` counts for the few min-hashes that need more than one tile.
    """
    rows = lookup_join(contexts, divided, ["min_hash"], "left").fillna(
        1, ["n_asking", "n_holding"]
    )
    rows = rows.selectExpr(
        *contexts.columns,
        "pmod(xxhash64(node, center), if(asks, n_asking, n_holding)) AS own",
        "explode(sequence(0, if(asks, n_holding, n_asking) - 1)) AS other",
    )
    tile = F.expr("xxhash64(min_hash, if(asks, own, other), if(asks, other, own))")
    rows = rows.withColumn("tile", tile).drop("min_hash", "own", "other")
    return rows.repartition("tile").sortWithinPartitions("tile", "rank", F.desc("asks"))
