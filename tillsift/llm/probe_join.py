"""Prefix-filtered join between a corpus and a benchmark that is too large to broadcast.

The probes, shingle frequencies and prefix index are all DataFrames. A salted join of the index with
the corpus shingles generates candidate probes, which are then verified against each text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsift.llm.arrays import Ragged, TokenSet
from tillsift.llm.batches import apply_sliced, map_batches, iter_slices
from tillsift.llm.linking import to_exact_fraction, meets_threshold
from tillsift.llm.probes import (
    OverlapRule,
    PrefixIndex,
    find_probe_matches,
    build_probes_from_hashes,
    build_probes,
)
from tillsift.llm.words import alphanumeric_words, shingles
from tillsift.operators.joins import lookup_join, lookup_join_many
from tillsift.operators.staging import Sized, checkpoint_eagerly, stage

# If a text's candidates exceed this many words, replicate the text and split them across the copies.
CANDIDATE_WORDS = 2**17

_PROBES_SCHEMA = "words array<long>, tokens array<long>, width int, item_id string"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of a text, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def find_occurrences_by_join(
    corpus: DataFrame, items: DataFrame, rule: OverlapRule
) -> Sized:
    """Return `key`, `hit_words` and `item_ids` for each distinct text that matches a probe."""
    probes = map_batches(items, partial(_generate_probe_rows, rule), _PROBES_SCHEMA)
    probes = probes.groupBy("words", "tokens", "width").agg(
        F.collect_set("item_id").alias("ids")
    )
    probes = stage(probes.withColumn("probe", F.monotonically_increasing_id()))
    texts = checkpoint_eagerly(
        corpus.withColumn("key", text_digest(F.col("text"))).distinct()
    )

    candidates = checkpoint_eagerly(_find_candidates(texts, probes.frame, rule))
    copy_counts = candidates.groupBy("key").agg(
        F.ceil(F.sum("size") / CANDIDATE_WORDS).alias("copies")
    )
    copy_counts = stage(copy_counts)
    words = probes.bounding(probes.frame.select("probe", "words"))
    buckets = lookup_join(
        lookup_join(candidates, copy_counts, ["key"]),
        words,
        ["probe"],
        key_source=candidates,
    )
    buckets = buckets.groupBy(
        "key", F.pmod(F.xxhash64("probe"), "copies").alias("copy")
    )
    buckets = buckets.agg(F.collect_list(F.struct("probe", "words")).alias("all"))
    replicated = texts.join(copy_counts.join_side, "key")
    replicated = replicated.withColumn(
        "copy", F.expr("explode(sequence(0, copies - 1))")
    )

    result_schema = "n_words long, hit_words array<int>, item_ids array<long>"
    match_col = apply_sliced(
        partial(_verify_candidates, rule),
        result_schema,
        "text",
        "all.words",
        "all.probe",
    )
    matches = replicated.join(buckets, ["key", "copy"]).select(
        "key", match_col.alias("found")
    )
    matches = checkpoint_eagerly(
        matches.selectExpr("key", "found.hit_words", "found.item_ids AS probes")
    )
    ids = probes.bounding(probes.frame.select("probe", "ids"))
    matched_items = lookup_join(
        matches.selectExpr("key", "explode(probes) AS probe"), ids, ["probe"]
    )
    combined = matched_items.selectExpr("key", "explode(ids) AS item_id").unionByName(
        matches.selectExpr("key", "explode(hit_words) AS word"),
        allowMissingColumns=True,
    )
    agg_exprs = F.collect_set("word").alias("hit_words"), F.collect_set(
        "item_id"
    ).alias("item_ids")
    return stage(combined.groupBy("key").agg(*agg_exprs))


def _find_candidates(
    texts: DataFrame, probes: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return (key, probe, size) for each text-probe pair that passes the prefix filter."""
    widths = [row.width for row in probes.select("width").distinct().collect()]
    probe_shingles = probes.selectExpr(
        "probe",
        "size(words) AS size",
        "bigint(size(tokens)) AS total",
        "explode(tokens) AS token",
    )
    shingle_rows = partial(_generate_shingle_rows, widths)
    text_shingles = checkpoint_eagerly(
        map_batches(texts, shingle_rows, "key binary, token long")
    )
    vocabulary = stage(probe_shingles.select("token").distinct())
    frequencies = (
        text_shingles.groupBy("token")
        .count()
        .join(vocabulary.join_side, "token", "left_semi")
    )

    frequency_window = Window.partitionBy("probe").orderBy(
        F.desc_nulls_last("count"), "token"
    )
    ranked = lookup_join(probe_shingles, stage(frequencies), ["token"], "left")
    ranked = ranked.withColumn(
        "remaining", F.row_number().over(frequency_window).cast("long")
    )
    in_prefix = meets_threshold(
        F.col("remaining"), F.col("total"), to_exact_fraction(rule.containment)
    )
    index = stage(
        ranked.where(in_prefix & F.isnotnull("count")).select("token", "probe", "size")
    )
    return (
        lookup_join_many(text_shingles, index, ["token"])
        .select("key", "probe", "size")
        .distinct()
    )


def _generate_probe_rows(
    rule: OverlapRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_slices(batch["text"])
    ):
        for group in build_probes(rows["text"], rule):
            words = group.words.take(group.items.owners)
            yield {
                "words": words.to_lists(),
                "tokens": shingles(words, group.width).distinct().to_lists(),
                "width": np.full(len(words), group.width),
                "item_id": rows["item_id"].take(group.items.values),
            }


def _generate_shingle_rows(
    widths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_slices(batch["text"])
    ):
        words = alphanumeric_words(rows["text"]).hashes
        for width in widths:
            tokens = shingles(words, width).distinct()
            yield {
                "key": rows["key"].take(tokens.owners),
                "token": tokens.values.view(np.int64),
            }


def _verify_candidates(
    rule: OverlapRule, texts: pa.Array, words: pa.Array, numbers: pa.Array
) -> pa.Array:
    """Match a slice of texts against its candidate probes, using probe numbers as item ids."""
    signed_hashes = Ragged.of_lists(words.flatten())
    groups = build_probes_from_hashes(
        Ragged(signed_hashes.values.view(np.uint64), signed_hashes.offsets), rule
    )
    text_words = alphanumeric_words(texts).hashes
    indexes = []
    for group in groups:
        vocabulary = TokenSet(shingles(group.words, group.width).values)
        token_indices = vocabulary.find(shingles(text_words, group.width).values)[1]
        frequencies = np.bincount(token_indices, minlength=len(vocabulary.tokens))
        deduplicated = replace(group, items=group.items.only(group.items.offsets[:-1]))
        indexes.append(PrefixIndex(deduplicated, rule, vocabulary, frequencies))
    return find_probe_matches(texts, indexes, numbers.flatten())
