"""Test the factorization machine against its formula and evaluate it on held-out texts."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    make_string_array,
    words,
)
from tests.support import settings, read_table_rows
from tillsift.llm import queries, toxicity
from tillsift.llm.arrays import Ragged
from tillsift.llm.factorization import FactorizationMachine, TrainingConfig, sigmoid
from tillsift.operators.staging import create_small_dataframe

# Synthetic XOR labels: each word is toxic for one fictional group and non-toxic for the other.
PAIR_LABELS = {"zorgs glum": 1, "zorgs keen": 0, "yips glum": 0, "yips keen": 1}


def make_comment(word_pair, seed):
    return " ".join([word_pair, *random.Random(seed).sample(words(200, "filler"), 12)])


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def examples(spark):
    word_pairs = list(enumerate([*PAIR_LABELS] * 150))
    texts = [(n, make_comment(pair, n)) for n, pair in word_pairs]
    edge_case_labels = [(None, 1), (900, None), (901, 7), (902, 0), (0, 1)]
    return (
        documents(
            spark,
            [*texts, texts[0], (None, "zorgs"), (900, "a"), (901, "b"), (902, None)],
        ),
        labels(
            spark, [(n, PAIR_LABELS[pair]) for n, pair in word_pairs] + edge_case_labels
        ),
    )


def accuracy(model):
    word_pairs = [*PAIR_LABELS] * 25
    scores = model.scores(
        make_string_array(
            [make_comment(x, 5_000 + n) for n, x in enumerate(word_pairs)]
        )
    )
    return np.mean(
        (scores.to_numpy() >= 0.5) == [PAIR_LABELS[pair] for pair in word_pairs]
    )


def test_margin_includes_all_pairwise_interactions():
    parameters = np.random.default_rng(0).normal(size=(4, 6))
    row = {0: 0.5, 2: 1.5, 4: -1.0}
    pairwise = sum(
        parameters[1:, i] @ parameters[1:, j] * row[i] * row[j]
        for i, j in combinations(row, 2)
    )
    linear = sum(parameters[0, i] * value for i, value in row.items())
    bias = parameters[0, -1]
    features = Ragged(np.array(list(row)), np.array([0, 0, 3, 3]))
    actual = FactorizationMachine(parameters).probabilities(
        features, np.array(list(row.values()))
    )
    assert actual == pytest.approx(
        sigmoid(np.array([bias, bias + linear + pairwise, bias]))
    )


def test_distributed_training_learns_interactions_that_linear_model_misses(
    spark, examples
):
    with settings(spark, {toxicity.TRAINING_BYTES.setting: "40000"}):
        assert accuracy(toxicity.fit_toxicity(*examples)) > 0.97
    assert (
        accuracy(toxicity.fit_toxicity(*examples, TrainingConfig(factors=0, rounds=1)))
        < 0.7
    )


def test_capped_sample_and_model_are_invariant_to_partitioning_and_duplicates(
    spark, examples
):
    docs_df, labels_df = examples
    baseline, repartitioned = (
        toxicity.fit_toxicity(
            df, labels_df, TrainingConfig(rounds=1), most_examples=200, most_terms=50
        )
        for df in (docs_df, docs_df.union(docs_df).repartition(5))
    )
    assert len(baseline.terms.tokens) == 50
    assert baseline.machine.parameters == pytest.approx(
        repartitioned.machine.parameters
    )


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, examples):
    model = toxicity.fit_toxicity(*examples)
    texts = [
        make_comment("zorgs glum", -1),
        make_comment("zorgs keen", -1),
        *EDGE_CASE_TEXTS,
        "yips keen " * 40_000,
    ]
    docs_df = documents(spark, [(None, text) for text in texts * 2])
    scored = collect_and_check_passthrough(toxicity.score_toxicity(docs_df, model))
    assert [row["predicted"] for row in scored[:2]] == [1, 0]
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored
    )
    assert (
        scored[: len(texts)] == scored[len(texts) :]
        and scored[2]["score"] == scored[3]["score"]
    )
    non_toxic = [
        row["text"]
        for row in collect_and_check_passthrough(toxicity.drop_toxic(docs_df, model))
    ]
    assert non_toxic == [row["text"] for row in scored if not row["predicted"]]
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("verdicts", "score"), [([], 0.1), ([(1, 0)], 0.05), ([(1, 1)], 0.55)]
)
def test_fewer_than_two_classes_yield_constant_score(spark, verdicts, score):
    model = toxicity.fit_toxicity(
        documents(spark, [(1, "text")]), labels(spark, verdicts)
    )
    assert model.scores(make_string_array(["text", ""])).to_pylist() == pytest.approx(
        [score, score]
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark, data_dir):
    large_data_dir = data_dir.replace("sf0.01", "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_data_dir, "labels")
    }
    scored = queries.toxicity_scores(spark, large_data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    held_out_rows = [
        row for row in scored if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted for row in held_out_rows if true_labels[row.doc_id]])
        > 0.9
    )
    assert (
        np.mean([row.predicted for row in held_out_rows if not true_labels[row.doc_id]])
        < 0.01
    )
