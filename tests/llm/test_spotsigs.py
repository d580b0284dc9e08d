"""Test SpotSigs signatures and similarity against a pure-Python reference implementation."""

import random
from itertools import groupby

import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    replace_random_words,
    brute_force_components,
    make_string_array,
    words,
)
from tests.support import assert_rows, read_table_rows
from tillsift.llm import queries, spotsigs
from tillsift.llm.spotsigs import SpotSigs, cluster_by_fingerprint, with_fingerprints


def by_hand(text, method=SpotSigs()):
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    anchors = set(method.anchors.split())
    skip_words = anchors | set(method.stop_words.split())
    starts_chain, chains, content = [], set(), []
    for is_anchor, run in groupby(tokens, anchors.__contains__):
        size = len(list(run))
        starts_chain += [
            is_anchor or size >= method.long_stretch or 2 * size > len(tokens)
        ] * size
    for word, is_start in zip(reversed(tokens), reversed(starts_chain)):
        chain = content[method.spot_distance - 1 :: method.spot_distance][
            : method.chain_length
        ]
        if is_start and chain:
            chains.add((word, *chain))
        if word not in skip_words:
            content = [word, *content[: method.spot_distance * method.chain_length]]
    return chains or ({text} if text else set())


def generate_text_with_stopwords(n_words, seed):
    rng = random.Random(seed)
    stopwords = ["the", "a", "is", "of", "und", "Die"]
    return " ".join(
        rng.choice([word, rng.choice(stopwords)]) for word in words(n_words, seed)
    )


def test_chain_skips_stopwords_and_ignores_page_boilerplate():
    method = SpotSigs(chain_length=2)
    article = "The ferry to the island is late again"
    expected = {
        ("the", "ferry", "island"),
        ("the", "island", "late"),
        ("is", "late", "again"),
    }
    assert by_hand(article, method) == expected
    article_sigs, page_sigs = method.signatures(
        make_string_array([article, f"Home | News | Login {article} Imprint"])
    )
    assert len(article_sigs) == 3 and article_sigs.tolist() == page_sigs.tolist()


@pytest.mark.parametrize("n_words", [15, 200])
def test_single_anchor_does_not_suppress_other_signatures(n_words):
    text = " ".join(words(n_words, "anchorless"))
    without_anchor, with_anchor = SpotSigs().signatures(
        make_string_array([text, f"{text} the end"])
    )
    assert len(set(without_anchor) & set(with_anchor)) == n_words - 3


def test_only_long_anchorless_runs_add_signatures_to_prose():
    article = f"The {generate_text_with_stopwords(200, 2)}"
    texts = [" ".join([*words(size, "stretch"), article]) for size in (0, 19, 20)]
    baseline, with_short_run, with_long_run = (
        SpotSigs().signatures(make_string_array(texts)).sizes
    )
    assert (with_short_run, with_long_run) == (baseline, baseline + 20)


def test_shared_boilerplate_does_not_cluster_anchorless_texts(spark):
    # The licence line is fictional.
    line = "This page is shared under the Harbour Open Licence"
    texts = [" ".join([*words(80, seed), line]) for seed in (0, 1, 0)]
    clusters_df = cluster_by_fingerprint(documents(spark, enumerate(texts)))
    assert_rows(clusters_df.select("doc_id", "class_id"), [(0, 0), (1, 1), (2, 0)])


@pytest.mark.parametrize(
    "method",
    [SpotSigs(threshold=0.02), SpotSigs(2, 2, threshold=0.5), SpotSigs(threshold=1)],
)
def test_pruning_preserves_similarities_at_or_above_threshold(method):
    base = generate_text_with_stopwords(200, 0)
    texts = [replace_random_words(base, n, n) for n in range(0, 120, 6)] + [
        base[: 60 * n] for n in range(22)
    ]
    texts += ["the the of", *(text or "" for text in EDGE_CASE_TEXTS)]
    pairs = list(
        zip(
            method.signatures(make_string_array(texts)),
            (by_hand(x, method) for x in texts),
        )
    )
    for left, left_expected in pairs:
        assert len(left) == len(left_expected)
        for right, right_expected in pairs:
            union = left_expected | right_expected
            jaccard = len(left_expected & right_expected) / len(union) if union else 1
            assert method.likeness(left, right) == (
                jaccard if jaccard >= method.threshold else 0
            )


def test_fingerprints_encode_signature_sets_for_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text_with_stopwords(30_000, 1)] * 2
    docs_df = documents(spark, [(None, text) for text in texts])
    actual = collect_and_check_passthrough(
        with_fingerprints(docs_df, compared_with={"same": "text", "other": "row"})
    )
    assert [len(spotsigs.parsed(row["fingerprint"])) for row in actual] == [
        len(by_hand(x)) for x in texts
    ]
    assert all(row["fingerprint"] == row["same_fingerprint"] for row in actual)
    assert {(row["near_same"], row["near_other"]) for row in actual} == {(1, 0)}
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_clusters_match_brute_force(spark):
    texts = [
        replace_random_words(generate_text_with_stopwords(150, n % 4), n % 9, n)[
            : 1_000 - 7 * n
        ]
        for n in range(80)
    ]
    texts += EDGE_CASE_TEXTS * 2
    signatures = [by_hand(text) for text in texts]
    expected = [
        (n, len(signatures[n]), class_id)
        for n, class_id in enumerate(brute_force_components(signatures))
    ]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    assert_rows(
        cluster_by_fingerprint(docs_df),
        [*expected, expected[0], (None, *expected[0][1:])],
    )
    assert cluster_by_fingerprint(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    small_data_dir = data_dir.replace("sf0.01", "sf0.001")
    rows = sorted(
        read_table_rows(small_data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    signatures = [by_hand(row["text"]) for row in rows]
    expected = [
        (n, len(signatures[n]), class_id)
        for n, class_id in enumerate(brute_force_components(signatures))
    ]
    assert_rows(queries.same_story_classes(spark, small_data_dir), expected)
