"""Toxicity scoring with a factorization machine over hashed terms.

An insult and a mention of a group may each be harmless alone but toxic in combination. A linear
model cannot capture this; a factorization machine's pairwise interactions can.

Terms are words and their stems, so unseen inflections still match. Each task trains on its own
partition of the examples, and the parameters are averaged after each round.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.limits import ConfigLimit
from tillsift.llm.arrays import Ragged, TokenSet, hash_spans, mix64, make_struct_array
from tillsift.llm.batches import (
    apply_sliced,
    map_batches,
    pack_columns,
    iter_slices,
    text_of,
    unpack_columns,
    expand_struct,
)
from tillsift.llm.classes import DOCUMENT_KEY, select_keyed_texts
from tillsift.llm.factorization import FactorizationMachine, TrainingConfig
from tillsift.llm.words import natural_words
from tillsift.operators.joins import lookup_join
from tillsift.operators.staging import Sized, checkpoint_eagerly, stage

MAX_EXAMPLES = 50_000
MAX_TERMS = 4_096
THRESHOLD = 0.5

# Target bytes of example text per training task.
TRAINING_BYTES = ConfigLimit("spark.tillsift.trainingBytes", 32 * 1024**2)

_STEM_BYTES = 6

# A term has weight 1 if it occurs once in a text of this many words, and less in a longer text.
_TYPICAL_WORDS = 200

# Pseudo-counts that smooth small-sample estimates of term scores and of the overall toxic rate.
_SMOOTHING_TEXTS = 3
_PRIOR_SHARE = 0.1


def extract_weighted_terms(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct hashed terms and their weights."""
    words = natural_words(texts)
    sizes = words.stops - words.starts
    stems = mix64(
        hash_spans(words.content.values, words.starts, np.minimum(sizes, _STEM_BYTES))
    )
    hashes = Ragged(
        np.column_stack([words.hashes.values, stems]).ravel(), 2 * words.hashes.offsets
    )
    is_term = np.column_stack([sizes > 0, sizes > _STEM_BYTES])
    terms, counts = hashes.only(np.flatnonzero(is_term)).counted()
    length_norm = (words.hashes.sizes / _TYPICAL_WORDS) ** 0.25
    return terms, np.sqrt(counts) / np.repeat(length_norm, terms.sizes)


def _extract_features(vocab: TokenSet, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    terms, weights = extract_weighted_terms(texts)
    matches, indices = vocab.find(terms.values)
    return Ragged(indices, terms.only(matches).offsets), weights[matches]


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary and its factorization machine. Model size is bounded by the vocabulary size."""

    terms: TokenSet
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            self.machine.probabilities(*_extract_features(self.terms, texts))
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    most_examples: int = MAX_EXAMPLES,
    most_terms: int = MAX_TERMS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on the documents whose id has a `toxic` value of 0 or 1 in `labels`.

    Uses at most `most_examples` distinct texts, sampled by hash, and the `most_terms` terms most
    predictive of the label. Null ids and labels are ignored. Duplicate texts count once and are
    toxic if any copy is labelled toxic. Unless both classes are present, every text gets the same
    score, which is 0.1 if there are no examples at all.
    """
    texts = select_keyed_texts(documents, id_column, text_column)
    label_df = labels.select(
        F.col(id_column).alias("doc_id"), F.col("toxic").cast("int")
    )
    examples = _sample_examples(
        texts, label_df.dropna().where("toxic IN (0, 1)"), most_examples
    )
    n_toxic = examples.figures["n_toxic"]
    toxic_rate = (n_toxic + _PRIOR_SHARE) / (examples.n_rows + 1)
    bias = math.log(toxic_rate / (1 - toxic_rate))
    if not 0 < n_toxic < examples.n_rows:
        empty_vocab = TokenSet(np.empty(0, np.uint64))
        return ToxicityModel(
            empty_vocab, FactorizationMachine.untrained(0, bias, training)
        )

    vocab = _select_informative_terms(examples.frame, toxic_rate, most_terms)
    train_df = _build_training_partitions(examples, vocab)
    machine = FactorizationMachine.untrained(len(vocab.tokens), bias, training)
    for round_number in range(training.rounds):
        train_fn = partial(
            _train_partition, machine, examples.n_rows, training, round_number
        )
        partition_params = map_batches(train_df, train_fn, "place long, value double")
        means = (
            partition_params.groupBy("place")
            .agg(F.avg("value").alias("value"))
            .toArrow()
        )
        values = means.sort_by("place")["value"].to_numpy()
        machine = FactorizationMachine(values.reshape(machine.parameters.shape))
    return ToxicityModel(vocab, machine)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a `score` from 0 to 1 and a `predicted` label, which is 1 if the score is at least 0.5.

    Scores depend only on the text. Null or empty texts score like texts with no vocabulary terms.
    """
    score = apply_sliced(model.scores, "double", text_of(text_column))
    predicted = (score >= THRESHOLD).cast("int")
    return expand_struct(
        documents, F.struct(score.alias("score"), predicted.alias("predicted"))
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    score = apply_sliced(model.scores, "double", text_of(text_column))
    return unpack_columns(
        pack_columns(documents, score=score).where(F.col("score") < threshold)
    )


def _sample_examples(texts: DataFrame, labels: DataFrame, max_examples: int) -> Sized:
    """Draw a bounded sample using ids and hashes, so that only the sampled texts are shuffled."""
    labels_by_id = stage(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    labelled = lookup_join(
        texts.select(*DOCUMENT_KEY), labels_by_id, ["doc_id"]
    ).groupBy("variant")
    deduped = stage(
        labelled.agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    candidates = deduped.frame.where(
        F.pmod("variant", max(deduped.n_rows, 1)) < 2 * max_examples
    )
    sampled = stage(candidates.orderBy("variant").limit(max_examples))
    examples = lookup_join(texts, sampled, DOCUMENT_KEY).dropDuplicates(["variant"])
    return stage(
        examples.select("variant", "text", "toxic"),
        n_toxic=F.count_if(F.col("toxic") == 1),
    )


def _select_informative_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> TokenSet:
    """Select the terms whose toxic rate deviates most from the overall rate, ranked by z-score."""
    partial_counts = map_batches(
        examples, _count_terms, "term long, n int, n_toxic int"
    )
    n, n_toxic = F.sum("n"), F.sum("n_toxic")
    term_score = F.abs(n_toxic - n * toxic_rate) / F.sqrt(n + _SMOOTHING_TEXTS)
    terms = partial_counts.groupBy("term").agg(term_score.alias("evidence"))
    top_terms = (
        terms.orderBy(F.desc("evidence"), "term").limit(max_terms).select("term")
    )
    return TokenSet(stage(top_terms).frame.toArrow()["term"].to_numpy().view(np.uint64))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            terms, _ = extract_weighted_terms(batch["text"][row_slice])
            is_toxic = np.repeat(batch["toxic"][row_slice].to_numpy() == 1, terms.sizes)
            for label, values in enumerate(
                (terms.values[~is_toxic], terms.values[is_toxic])
            ):
                distinct, counts = np.unique(values, return_counts=True)
                yield {
                    "term": distinct.view(np.int64),
                    "n": counts,
                    "n_toxic": label * counts,
                }


def _build_training_partitions(examples: Sized, vocab: TokenSet) -> DataFrame:
    """Featurize examples into size-bounded partitions, ordered independently of input layout."""

    def featurize(texts: pa.Array) -> pa.Array:
        indices, weights = _extract_features(vocab, texts)
        return make_struct_array(
            places=indices.to_lists(),
            weights=Ragged(weights, indices.offsets).to_lists(),
        )

    n_partitions = math.ceil(
        examples.n_bytes / TRAINING_BYTES.of(examples.frame.sparkSession)
    )
    features = apply_sliced(
        featurize, "places array<int>, weights array<float>", "text"
    )
    df = examples.frame.withColumn("of", features).select("variant", "toxic", "of.*")
    partitioned = df.repartitionById(
        n_partitions, F.pmod("variant", n_partitions).cast("int")
    )
    return checkpoint_eagerly(partitioned.sortWithinPartitions("variant"))


def _train_partition(
    machine: FactorizationMachine,
    n_examples: int,
    training: TrainingConfig,
    round_number: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    if batch_list := list(batches):
        table = pa.Table.from_batches(batch_list)
        indices = Ragged.of_lists(table["places"].combine_chunks())
        weights = Ragged.of_lists(table["weights"].combine_chunks())
        labels = table["toxic"].to_numpy()
        fitted = machine.improved(
            indices, weights, labels, n_examples, training, round_number
        )
        yield {
            "place": np.arange(fitted.parameters.size),
            "value": fitted.parameters.ravel(),
        }
