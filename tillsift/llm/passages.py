"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Match each compact window to the first window in the corpus with the same min-hash. A passage
   in a million documents therefore produces a million matches rather than all pairs.
2. Use an interval join to find intervals where enough hash functions agree on the source position.
3. Verify each run in those intervals against an excerpt of the source.
4. Step 2 misses runs whose min-hashes all occurred earlier but at different positions. Group these
   runs by their own hash so that no exact duplicate is missed.
5. Compare each remaining unmatched run that has enough previously seen min-hashes with all their
   earlier occurrences (see `holders`). This prevents a fragment or less similar version of a
   passage from masking its source.

A run that occurs several times in a text is looked up once, and all its occurrences are removed.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsift.limits import ConfigLimit
from tillsift.llm.batches import apply_sliced, pack_columns, text_of, unpack_columns
from tillsift.llm.classes import DOCUMENT_KEY, select_keyed_texts, document_key_columns
from tillsift.llm.compact_windows import DRIFT, PassageRule
from tillsift.llm.holders import find_repeats_in_candidates
from tillsift.llm.passage_texts import (
    TRIMMED_TEXT_SCHEMA,
    VERIFICATION_SCHEMA,
    cut_runs,
    excerpts_of,
    verify,
)
from tillsift.operators.joins import SAMPLE_FRACTION, lookup_join
from tillsift.operators.staging import checkpoint_eagerly, stage

# Replicate a source across tasks when its requested excerpts total more than this many tokens.
EXCERPT_TOKENS = ConfigLimit("spark.tillsift.excerptTokens", 2**17)

# Maximum number of min-hashes treated as hot keys. The list is broadcast to every executor.
MAX_HOT_HASHES = 100_000

_WINDOWS_SCHEMA = "array<struct<min_hash: long, center: int, start: int, stop: int>>"


def remove_repeated_passages(
    documents: DataFrame,
    rule: PassageRule = PassageRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove runs that duplicate content from a document with a smaller id.

    Adds `passages`, the removed word ranges [start, stop) in the original text with their
    `source_id`; `n_removed_words`; and `n_later_copies`, the number of documents that have this one
    as a source. Words are split on whitespace, with A-Z lowercased.

    No rows are dropped, though a text may become empty. Null texts, texts shorter than a run and
    rows with a null id are unchanged. Repeats within a text or between rows with the same id are
    ignored, so duplicate rows get identical results.
    """
    texts = select_keyed_texts(documents, id_column, text_column).where(
        "doc_id IS NOT NULL"
    )
    repeats = checkpoint_eagerly(_find_repeated_passages(texts, rule))
    interval = F.expr("struct(start, stop, source.doc_id AS source_id)").alias(
        "interval"
    )
    copies = repeats.select("source.*", F.col("doc_id").alias("copy_id"))
    combined = repeats.select(*DOCUMENT_KEY, interval).unionByName(
        copies, allowMissingColumns=True
    )
    by_document = (
        combined.distinct()
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_list("interval").alias("runs"),
            F.count("copy_id").alias("n_later_copies"),
        )
    )
    df = pack_columns(documents, **document_key_columns(id_column, text_column))
    df = lookup_join(df, stage(by_document), DOCUMENT_KEY, "left")
    df = df.withColumn("sources", F.sort_array(F.array_distinct("runs.source_id")))

    def with_source_id(passage: Column) -> Column:
        source_id = F.get("sources", passage["source"])
        return passage.dropFields("source").withField("source_id", source_id)

    old_text = F.col("row")[text_column]
    has_repeats = F.size("runs") > 0
    source_indices = F.transform(
        "runs.source_id", lambda x: F.array_position("sources", x) - 1
    )
    inputs = (
        text_of(F.when(has_repeats, old_text)),
        "runs.start",
        "runs.stop",
        source_indices,
    )
    df = df.withColumn(
        "cut", apply_sliced(partial(cut_runs, rule), TRIMMED_TEXT_SCHEMA, *inputs)
    )
    result = F.struct(
        F.when(has_repeats, F.col("cut.text")).otherwise(old_text).alias(text_column),
        F.transform("cut.passages", with_source_id).alias("passages"),
        F.col("cut.n_words").alias("n_removed_words"),
        F.coalesce("n_later_copies", F.lit(0)).alias("n_later_copies"),
    )
    return unpack_columns(df, result)


def find_covered_intervals(
    intervals: DataFrame, keys: Sequence[str], min_depth: Column
) -> DataFrame:
    """Return the ranges [start, stop) covered by at least `min_depth` intervals for each key.

    Uses a sweep line over the interval endpoints to avoid a pairwise join.
    """
    endpoints = F.array(
        F.struct(F.col("start").alias("place"), F.lit(1).alias("step")),
        F.struct(F.col("stop").alias("place"), F.lit(-1).alias("step")),
    )
    deltas = intervals.select(*keys, F.inline(endpoints)).groupBy(*keys, "place")
    deltas = deltas.agg(F.sum("step").alias("step")).where("step != 0")
    window = Window.partitionBy(*keys).orderBy("place")
    depth = F.sum("step").over(window.rowsBetween(Window.unboundedPreceding, 0))
    coverage = deltas.withColumns(
        {"inside": depth >= min_depth, "before": depth - F.col("step") >= min_depth}
    )
    boundaries = coverage.where("inside != before").withColumn(
        "stop", F.lead("place").over(window)
    )
    return boundaries.where("inside").select(
        *keys, F.col("place").alias("start"), "stop"
    )


def _find_repeated_passages(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the intervals [start, stop) where repeated runs begin, by document and `source`."""
    matched = _find_matching_windows(texts, rule)
    repeats = checkpoint_eagerly(
        _find_repeats_of_first_occurrences(texts, matched, rule)
    )

    seen_windows = matched.where("first.doc_id < doc_id").select(
        *DOCUMENT_KEY, "start", "stop"
    )
    candidates = find_covered_intervals(
        seen_windows.repartition(*DOCUMENT_KEY), DOCUMENT_KEY, F.lit(rule.least_hashes)
    )
    # Swapping an interval's endpoints subtracts it from the intervals it overlaps.
    negated = repeats.select(*DOCUMENT_KEY, "stop", "start")
    unmatched = find_covered_intervals(
        candidates.union(negated), DOCUMENT_KEY, F.lit(1)
    )
    extra_repeats = find_repeats_in_candidates(texts, matched, unmatched, rule)
    extra_repeats = extra_repeats.withColumn("stop", F.col("start") + 1).repartition(
        *DOCUMENT_KEY
    )
    return repeats.unionByName(
        find_covered_intervals(extra_repeats, [*DOCUMENT_KEY, "source"], F.lit(1))
    )


def _find_repeats_of_first_occurrences(
    texts: DataFrame, matched: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return intervals of runs matching their min-hashes' first occurrence or an identical run."""
    candidates = checkpoint_eagerly(_find_candidate_intervals(matched, rule))
    results = checkpoint_eagerly(_verify_candidate_intervals(texts, candidates, rule))
    verified = results.select(*DOCUMENT_KEY, "sources", F.inline("repeats"))
    verified = verified.withColumn("source", F.get("sources", "excerpt")).drop(
        "sources", "excerpt"
    )

    runs = results.select(*DOCUMENT_KEY, F.inline("unexplained"))
    first_seen = runs.groupBy("run").agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("source"), F.max("doc_id").alias("last")
    )
    first_seen = stage(first_seen.where("source.doc_id < last").drop("last"))
    exact_matches = (
        lookup_join(runs, first_seen, ["run"])
        .where("source.doc_id < doc_id")
        .drop("run")
    )
    starts = verified.unionByName(exact_matches.withColumn("stop", F.col("start") + 1))
    return find_covered_intervals(
        starts.repartition(*DOCUMENT_KEY), [*DOCUMENT_KEY, "source"], F.lit(1)
    )


def _find_matching_windows(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return windows whose min-hash occurs earlier in the corpus, each with its `first` occurrence.

    Most min-hashes are unique and are resolved in one shuffle. Hot keys, detected by sampling, are
    salted to avoid skew and get their first window from a separate aggregation. The sample affects
    only which strategy is used, not the result.
    """

    def extract_windows(df: DataFrame) -> DataFrame:
        return df.select(
            *DOCUMENT_KEY, F.inline(apply_sliced(rule.windows, _WINDOWS_SCHEMA, "text"))
        )

    counts = (
        extract_windows(texts.sample(SAMPLE_FRACTION, seed=0))
        .groupBy("min_hash")
        .count()
    )
    frequent = counts.where("count > 1").orderBy(F.desc("count")).limit(MAX_HOT_HASHES)
    hot_keys = checkpoint_eagerly(
        frequent.select("min_hash", F.lit(True).alias("is_hot"))
    )

    position = F.struct(*DOCUMENT_KEY, "center")
    salt = F.when(F.col("is_hot"), F.spark_partition_id())
    windows = extract_windows(texts).join(F.broadcast(hot_keys), "min_hash", "left")
    windows = windows.withColumn("salt", salt).drop("is_hot")
    # XOR in the salt, since one key sorts much faster than two. A second XOR restores the hash.
    xor_salt = F.expr("min_hash ^ coalesce(salt, 0)")
    windows = windows.withColumn("min_hash", xor_salt)
    windows = windows.withColumn(
        "first", F.min(position).over(Window.partitionBy("min_hash"))
    )
    windows = windows.withColumn("min_hash", xor_salt)
    shared = checkpoint_eagerly(
        windows.where(F.isnotnull("salt") | (position > F.col("first")))
    )

    salted = shared.where("salt IS NOT NULL")
    first_seen = salted.groupBy("min_hash").agg(F.min("first").alias("very_first"))
    deduplicated = salted.withColumn("first", F.lit(None)).drop("salt").distinct()
    matched = shared.where("salt IS NULL").drop("salt").union(deduplicated)
    matched = matched.join(F.broadcast(first_seen), "min_hash", "left")
    matched = matched.withColumn("first", F.coalesce("first", "very_first")).drop(
        "very_first"
    )
    return matched.where(position > F.col("first"))


def _find_candidate_intervals(matched: DataFrame, rule: PassageRule) -> DataFrame:
    """Return intervals of run start positions to verify against a `source` at offset `shift`.

    An interval with a null source has enough previously seen min-hashes to still be a candidate.
    """
    intervals = matched.selectExpr(
        *DOCUMENT_KEY,
        "start",
        "stop",
        "first.doc_id AS source_id",
        "first.variant AS source_variant",
        "first.center - center AS shift",
    ).repartition(*DOCUMENT_KEY)
    alignment_keys = ["source_id", "source_variant", "shift"]
    exploded = intervals.withColumn(
        "is_aimed", F.explode(F.array(F.lit(True), F.lit(False)))
    )
    exploded = exploded.where("NOT is_aimed OR source_id < doc_id")
    exploded = exploded.withColumns(
        {name: F.when(F.col("is_aimed"), F.col(name)) for name in alignment_keys}
    )
    min_unaligned_hashes = rule.n_hashes - rule.least_hashes + 1
    min_depth = F.when(F.isnull("shift"), min_unaligned_hashes).otherwise(
        rule.least_hashes
    )
    source = F.struct(
        F.col("source_id").alias("doc_id"), F.col("source_variant").alias("variant")
    )
    return find_covered_intervals(
        exploded, [*DOCUMENT_KEY, *alignment_keys], min_depth
    ).select(
        *DOCUMENT_KEY,
        "start",
        "stop",
        "shift",
        F.when(F.isnotnull("shift"), source).alias("source"),
    )


def _verify_candidate_intervals(
    texts: DataFrame, candidates: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return `sources`, `repeats` and `unexplained` runs for each document with candidates."""
    size = F.col("stop") - F.col("start") + rule.run_tokens - 1 + 2 * DRIFT
    requests = candidates.where("source IS NOT NULL").select(
        "source.*",
        F.struct(*DOCUMENT_KEY, "source", "start", "stop").alias("stretch"),
        (F.col("start") + F.col("shift") - DRIFT).alias("begin"),
        size.alias("size"),
    )
    request_sizes = requests.select(*DOCUMENT_KEY, "size").union(
        candidates.select(*DOCUMENT_KEY, F.lit(0))
    )
    n_replicas = F.ceil(F.sum("size") / EXCERPT_TOKENS.of(texts.sparkSession)).alias(
        "copies"
    )
    replica_counts = stage(request_sizes.groupBy(*DOCUMENT_KEY).agg(n_replicas))
    texts = checkpoint_eagerly(
        lookup_join(texts, replica_counts, DOCUMENT_KEY).dropDuplicates(DOCUMENT_KEY)
    )

    # Extract the excerpts from each source, then regroup them by requesting document.
    salted = lookup_join(requests, replica_counts, DOCUMENT_KEY)
    salted = salted.groupBy(
        *DOCUMENT_KEY, F.pmod(F.xxhash64("stretch"), "copies").alias("copy")
    )
    salted = salted.agg(
        F.collect_list(F.struct("stretch", "begin", "size")).alias("asked")
    )
    sources = texts.where("copies > 0").withColumn(
        "copy", F.expr("explode(sequence(0, copies - 1))")
    )
    tokens = apply_sliced(
        partial(excerpts_of, rule),
        "array<array<long>>",
        "text",
        "asked.begin",
        "asked.size",
    )
    extracted = sources.join(salted, [*DOCUMENT_KEY, "copy"]).select(
        "asked.stretch", tokens.alias("tokens")
    )
    excerpts = extracted.select(F.inline(F.arrays_zip("stretch", "tokens")))

    unaligned = candidates.where("source IS NULL").drop("shift")
    by_document = (
        excerpts.select("stretch.*", "tokens")
        .unionByName(unaligned, True)
        .groupBy(*DOCUMENT_KEY)
    )
    candidate_list = F.collect_list(
        F.struct("source", "start", "stop", "tokens")
    ).alias("all")
    result = apply_sliced(
        partial(verify, rule),
        VERIFICATION_SCHEMA,
        "text",
        "all.start",
        "all.stop",
        "all.tokens",
    )
    verified = texts.join(by_document.agg(candidate_list), DOCUMENT_KEY).withColumn(
        "verdict", result
    )
    return verified.select(
        *DOCUMENT_KEY, F.col("all.source").alias("sources"), "verdict.*"
    )
