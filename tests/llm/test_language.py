"""Test rank-order language profiles against a Python reference and on held-out documents."""

from collections import Counter

import pytest
import regex

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_and_check_passthrough, documents
from tests.support import read_table_rows
from tillsift.llm import queries
from tillsift.llm.language import identify_language, learn_profiles
from tillsift.operators.staging import create_small_dataframe

SIZE = 60
EXAMPLES = [
    (
        "en",
        "The weather was fine, and they walked through the town with their children.",
    ),
    ("de", "Das Wetter war schön, und sie gingen mit ihren Kindern durch die Stadt."),
    ("de", "Die Kinder spielen."),
    ("de", "Die Kinder spielen."),
    ("ko", "날씨가 좋아서 아이들과 함께 마을을 걸었습니다."),
    ("en", None),
    ("xx", "123"),
    (None, "nobody knows this language"),
]


def profile(text):
    counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", text.lower()):
        padded = f" {word} "
        counts.update(
            padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)
        )
        counts.update(word)
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:SIZE]


def by_hand(text):
    def score(language):
        lang_profile = profile(
            " ".join(x for label, x in EXAMPLES if label == language and x)
        )
        distances = [
            abs(lang_profile.index(x) - rank) if x in lang_profile else SIZE
            for rank, x in enumerate(doc_profile)
        ]
        return 1 - sum(distances) / (SIZE * len(doc_profile))

    if not (doc_profile := profile(text or "")):
        return "und", 0.0
    best_language = max(("de", "en", "ko"), key=score)
    return best_language, pytest.approx(score(best_language))


def build_profiles(spark, examples):
    return learn_profiles(
        create_small_dataframe(spark, examples, "lang string, text string"), SIZE
    )


def test_predictions_and_scores_match_python_reference(spark):
    texts = [
        "THEY went there",
        "Sie spielen schön",
        "아이들 2",
        "Жук",
        "the " * 50_000,
        *EDGE_CASE_TEXTS * 2,
    ]
    docs = documents(spark, [(None, text) for text in texts])
    actual = collect_and_check_passthrough(
        identify_language(docs, build_profiles(spark, EXAMPLES), SIZE)
    )
    assert [(row["lang_pred"], row["score"]) for row in actual] == [
        by_hand(text) for text in texts
    ]
    assert [row["lang_pred"] for row in actual[:4]] == ["en", "de", "ko", "de"]


def test_handles_empty_documents_or_profiles(spark):
    assert (
        identify_language(
            documents(spark, []), build_profiles(spark, EXAMPLES)
        ).collect()
        == []
    )
    (row,) = identify_language(
        documents(spark, [(1, "words")]), build_profiles(spark, [])
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_held_out_accuracy_exceeds_threshold(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    predictions = queries.document_languages(spark, data_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and len(is_correct) > len(labels) / 4
    assert sum(is_correct) > 0.97 * len(is_correct)
