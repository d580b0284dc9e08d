"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) in descending order of frequency.
A text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.errors import UnusableDataError
from tillsift.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    lookup_sorted,
    concat_ranges,
    make_struct_array,
)
from tillsift.llm.batches import (
    apply_sliced,
    map_batches,
    iter_slices,
    text_of,
    expand_struct,
)
from tillsift.llm.words import LETTER, MARK, character_classes
from tillsift.operators.ranking import top_n_per_group
from tillsift.operators.staging import stage

UNDETERMINED = "und"
PROFILE_SIZE = 600

# All profiles are broadcast to every executor. This limit allows for a few thousand languages.
MAX_PROFILE_ENTRIES = 2_000_000

# Each n-gram is packed into one integer, 21 bits per code point. Spaces mark word boundaries.
_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text's lowercased words and their counts.

    Both arrays are empty if the text contains no letters.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    classes = character_classes()[code_points]
    in_word = (classes <= MARK) & (LETTER in classes)
    code_points = np.where(in_word, code_points, _SPACE_CODE_POINT)
    bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
    ngrams = [
        code_points[in_word],
        bigrams[in_word[:-1] | in_word[1:]],
        trigrams[in_word[1:-1]],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def learn_profiles(
    examples: DataFrame,
    size: int = PROFILE_SIZE,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Build each language's profile from all its texts, as (lang, ngram, 1-based rank) rows.

    Rows with no language or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by shorter n-gram first, then by lower code points.
    """
    labelled = examples.select(
        F.col(language_column).cast("string").alias("lang"),
        text_of(text_column).alias("text"),
    ).dropna()
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, ngram long, n long"
    )
    counts = partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    return top_n_per_group(counts, ["lang"], [F.desc("n"), "ngram"], size).drop("n")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            rows = batch[chunk]
            for language in rows["lang"].unique():
                texts = rows["text"].filter(pc.equal(rows["lang"], language))
                ngrams, counts = ngram_counts(" ".join(texts.to_pylist()))
                yield {
                    "lang": pa.repeat(language, len(ngrams)),
                    "ngram": ngrams,
                    "n": counts,
                }


def identify_language(
    documents: DataFrame,
    profiles: DataFrame,
    size: int = PROFILE_SIZE,
    text_column: str = "text",
) -> DataFrame:
    """Add `lang_pred`, the language with the nearest profile, and a `score` from 0 to 1.

    Each of the text's top `size` n-grams adds its absolute rank difference to the distance, or
    `size` if it is missing from the profile. The score is 1 - distance / maximum possible distance.
    Ties go to the first language in code point order. Nulls and texts without letters get `und` and
    0, as do all texts if there are no profiles. Each row is classified independently.
    """
    entries = stage(
        profiles.where(F.col("rank") <= size).select("lang", "ngram", "rank")
    )
    if entries.n_rows > MAX_PROFILE_ENTRIES:
        raise UnusableDataError(
            f"{entries.n_rows:,} profile entries: are the labels really languages?"
        )
    index = _ProfileIndex.of(entries.frame.toArrow(), size)
    broadcast_index = documents.sparkSession.sparkContext.broadcast(index)
    prediction = apply_sliced(
        lambda texts: broadcast_index.value.judge(texts),
        "lang_pred string, score double",
        text_of(text_column),
    )
    return expand_struct(documents, prediction)


@dataclass(frozen=True)
class _ProfileIndex:
    """An inverted index from each profile n-gram to its languages and its 0-based rank in each."""

    names: list[str]
    ngrams: np.ndarray
    languages: Ragged
    ranks: np.ndarray
    size: int

    @classmethod
    def of(cls, entries: pa.Table, size: int) -> "_ProfileIndex":
        entries = entries.sort_by("ngram")
        names, languages = np.unique(entries["lang"].to_numpy(), return_inverse=True)
        ngrams, counts = np.unique(entries["ngram"].to_numpy(), return_counts=True)
        ranks = entries["rank"].to_numpy() - 1
        return cls(
            names.tolist(),
            ngrams,
            Ragged(languages, sizes_to_offsets(counts)),
            ranks,
            size,
        )

    def judge(self, texts: pa.Array) -> pa.Array:
        names, scores = zip(*map(self._nearest, texts.to_pylist()))
        return make_struct_array(lang_pred=pa.array(names), score=pa.array(scores))

    def _nearest(self, text: str) -> tuple[str, float]:
        ngrams, counts = ngram_counts(text)
        if not len(ngrams) or not self.names:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        text_ranks, ngram_idx = lookup_sorted(self.ngrams, top_ngrams)
        n_languages = self.languages.sizes[ngram_idx]
        entry_idx = concat_ranges(self.languages.offsets[ngram_idx], n_languages)
        similarities = self.size - np.abs(
            self.ranks[entry_idx] - np.repeat(text_ranks, n_languages)
        )
        scores = np.bincount(
            self.languages.values[entry_idx], similarities, len(self.names)
        )
        return self.names[scores.argmax()], float(scores.max()) / (
            self.size * len(top_ngrams)
        )
