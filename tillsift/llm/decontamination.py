"""Benchmark contamination detection using a prefix-filtered set similarity join.

The first pass counts the corpus frequency of each benchmark shingle. The second joins the texts
with the rarest shingles of each probe and verifies the windows around the matches. If the measured
benchmark size is small enough, its index is broadcast and the texts are never shuffled. Larger
benchmarks use a distributed join: see `probe_join`.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.limits import ConfigLimit
from tillsift.llm.batches import (
    SLICE_SIZE,
    apply_sliced,
    map_batches,
    pack_columns,
    iter_slices,
    text_of,
    unpack_columns,
)
from tillsift.llm.probe_join import find_occurrences_by_join, text_digest
from tillsift.llm.probes import (
    OverlapRule,
    PrefixIndex,
    Probes,
    TokenSet,
    find_probe_matches,
    build_probes,
)
from tillsift.llm.words import alphanumeric_words, shingles
from tillsift.operators.joins import lookup_join
from tillsift.operators.staging import stage

# Maximum benchmark size for broadcasting its index, which is about 30x the size of the benchmark.
BENCHMARK_BYTES = ConfigLimit("spark.tillsift.benchmarkBytes", 4 * 1024**2)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    text_column: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of (`item_id`, `text`) rows.

    Adds the columns `n_words`, `hit_words` (zero-based positions of the words in any match),
    `item_ids` (distinct, as sorted strings) and `contaminated`. Words are sequences of letters and
    digits, with A-Z lowercased.

    Null or empty text has no words, and items without words never match. Items with a null id
    contribute to `hit_words` but not `item_ids`. Duplicate items count once, and each document row
    is evaluated independently. If the benchmark is empty, no document is contaminated.
    """
    result = F.struct(
        "found.n_words",
        F.array_sort("found.hit_words").alias("hit_words"),
        F.array_sort(F.array_distinct(F.array_compact("found.item_ids"))).alias(
            "item_ids"
        ),
        (F.size("found.hit_words") > 0).alias("contaminated"),
    )
    return unpack_columns(
        _match_benchmark(documents, benchmark, rule, text_column), result
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    annotated = _match_benchmark(documents, benchmark, rule, text_column)
    return unpack_columns(annotated.where(F.size("found.hit_words") == 0))


def _match_benchmark(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule, text_column: str
) -> DataFrame:
    """Return the packed document rows with their benchmark matches in a `found` struct."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_of("text").alias("text")
    )
    items = stage(items.distinct())
    texts = documents.select(text_of(text_column).alias("text"))
    rows = pack_columns(documents)
    text = text_of(F.col("row")[text_column])
    if items.n_bytes <= BENCHMARK_BYTES.of(documents.sparkSession):
        return rows.withColumn(
            "found", _search_benchmark_block(text, texts, items.frame.toArrow(), rule)
        )

    n_partitions = max(items.n_bytes // SLICE_SIZE, 1)
    occurrences = find_occurrences_by_join(
        texts, items.frame.repartition(n_partitions), rule
    )
    rows = lookup_join(
        rows.withColumn("key", text_digest(text)), occurrences, ["key"], "left"
    )
    n_words = apply_sliced(
        lambda batch: alphanumeric_words(batch).hashes.sizes, "long", text
    )
    match_columns = [
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "item_ids")
    ]
    return rows.select(
        "row", F.struct(n_words.alias("n_words"), *match_columns).alias("found")
    )


def _search_benchmark_block(
    text: Column, corpus: DataFrame, items: pa.Table, rule: OverlapRule
) -> Column:
    """Match `text` against a broadcast index of the items' shingles, ranked by corpus frequency."""
    groups = build_probes(items["text"].combine_chunks(), rule)
    indexes = []
    if groups:
        tokens = np.concatenate(
            [shingles(group.words, group.width).values for group in groups]
        )
        token_set = TokenSet(tokens)
        frequencies = _count_shingle_frequencies(corpus, token_set, groups)
        indexes = [PrefixIndex(group, rule, token_set, frequencies) for group in groups]
    broadcast_indexes = corpus.sparkSession.sparkContext.broadcast(
        (indexes, items["item_id"].combine_chunks())
    )
    schema_ddl = "n_words long, hit_words array<int>, item_ids array<string>"
    return apply_sliced(
        lambda texts: find_probe_matches(texts, *broadcast_indexes.value),
        schema_ddl,
        text,
    )


def _count_shingle_frequencies(
    corpus: DataFrame, token_set: TokenSet, groups: Sequence[Probes]
) -> np.ndarray:
    """Count the occurrences of each shingle in `token_set` across the whole corpus."""
    broadcast_tokens = corpus.sparkSession.sparkContext.broadcast(token_set)
    widths = [group.width for group in groups]

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(len(broadcast_tokens.value.tokens), np.int64)
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                words = alphanumeric_words(batch["text"][chunk]).hashes
                for width in widths:
                    np.add.at(
                        counts,
                        broadcast_tokens.value.find(shingles(words, width).values)[1],
                        1,
                    )
        yield {"token": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_batches(corpus, count_shingles, "token long, n long")
    totals = partial_counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(len(token_set.tokens), np.int64)
    frequencies[totals["token"].to_numpy()] = totals["n"].to_numpy()
    return frequencies
