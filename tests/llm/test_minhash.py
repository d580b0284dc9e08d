"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    replace_random_words,
    generate_text,
    brute_force_components,
)
from tests.support import assert_rows, settings, read_table_rows, to_tuples
from tillsift.limits import BROADCAST_BYTES, TASK_ROWS
from tillsift.llm import crossings, queries
from tillsift.llm.arrays import Ragged, odd_constants
from tillsift.llm.components import components
from tillsift.llm.linking import MIN_WEIGHT, TILE_ELEMENTS, link_within_buckets
from tillsift.llm.minhash import (
    MinMaxHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillsift.operators.staging import create_small_dataframe


def shingle_set(text, shingle_size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def expected_clusters(texts, shingle_size):
    sets = [shingle_set(text, shingle_size) for text in texts]
    return [
        (n, len(sets[n]), cluster_id, n == cluster_id)
        for n, cluster_id in enumerate(brute_force_components(sets))
    ]


def test_min_max_hash_estimate_is_unbiased_with_reduced_variance():
    hasher, n_pairs = MinMaxHash(), 4_000
    unions = (odd_constants(4 * n_pairs) >> np.uint64(1)).reshape(n_pairs, 4)
    left, right = (
        Ragged(x.ravel(), 3 * np.arange(n_pairs + 1))
        for x in (unions[:, :3], unions[:, 1:])
    )
    estimates = (hasher.signatures(left) == hasher.signatures(right)).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * 0.25 / (2 * hasher.permutations)


def test_clusters_match_brute_force_when_larger_than_tile_size(spark):
    base_text = generate_text(150, "family")
    boilerplate = generate_text(90, "frame")
    edit_chain = [generate_text(120, "chain")]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], 2, step))
    texts = [
        *(replace_random_words(base_text, 2 + n % 3, n) for n in range(70)),
        *(f"{boilerplate} {generate_text(5 + n % 20, n)}" for n in range(50)),
        *edit_chain,
        *[base_text] * 60,
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        generate_text(30_000, "long"),
        replace_random_words(generate_text(30_000, "long"), 300, "long"),
    ]
    random.Random(0).shuffle(texts)
    with settings(spark, {TILE_ELEMENTS.setting: str(8 * MIN_WEIGHT)}):
        clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert_rows(clusters_df, expected_clusters(texts, 5))


def test_duplicates_similar_only_to_original_skip_exhaustive_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr("tillsift.llm.linking._exhaustive_seats")
    original = generate_text(150, "original")
    boilerplate = generate_text(90, "frame")
    texts = [*(replace_random_words(original, 3, n) for n in range(2_000)), original]
    texts += [f"{boilerplate} {generate_text(30, n)}" for n in range(2_000)]
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert_rows(
        clusters_df.where("kept").select("doc_id"),
        [(n,) for n in (0, *range(2_001, 4_001))],
    )


def test_bucket_linking_matches_brute_force_without_broadcast(spark):
    rng = random.Random(1)
    sets = [set(rng.sample(range(16), 9)) for _ in range(120)]
    memberships_df = create_small_dataframe(
        spark, [(n, 9, 7) for n in range(120)], "node long, size long, bucket long"
    )
    elements_df = create_small_dataframe(
        spark, list(enumerate(map(list, sets))), "node long, elements array<long>"
    )
    conf_overrides = {
        TILE_ELEMENTS.setting: str(10 * MIN_WEIGHT),
        BROADCAST_BYTES.setting: "3000",
    }
    with settings(spark, conf_overrides):
        labels = dict(
            to_tuples(
                link_within_buckets(memberships_df, lambda _: elements_df, 0.8).frame
            )
        )
    actual = [labels.get(n, n) for n in range(120)]
    assert (
        [actual.index(label) for label in actual]
        == brute_force_components(sets)
        != list(range(120))
    )


def test_cross_component_elements_are_never_undercounted_across_batches_and_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(crossings, "SHARD_ELEMENTS", 300)
    rng = random.Random(4)
    rows = [(n, min(n, 30), rng.sample(range(-400, 400), 20)) for n in range(40)]
    sets_df = create_small_dataframe(
        spark, rows, "node long, component long, elements array<long>"
    )
    upper_bounds = dict(
        to_tuples(crossings.bound_cross_component_elements(sets_df.repartition(4), 800))
    )
    for node, component, elements in rows:
        exact_count = len(
            set(elements)
            & {
                x
                for _, other_component, other_elements in rows
                if other_component != component
                for x in other_elements
            }
        )
        assert (
            upper_bounds[node] == exact_count
            if component < 30
            else upper_bounds[node] >= exact_count
        )


def test_connected_components_contract_long_paths_and_large_stars(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(2_000, n) for n in range(1_000, 1_500)]
        + [(7, 7)]
    )
    with settings(spark, {TASK_ROWS.setting: "100"}):
        labels = dict(
            to_tuples(
                components(
                    create_small_dataframe(spark, edges * 2, "node long, other long")
                ).frame
            )
        )
    assert len(labels) == 802
    assert {(node <= 300, label) for node, label in labels.items()} == {
        (True, labels[0]),
        (False, labels[2_000]),
    }
    assert labels[0] <= 300 < labels[2_000]


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_clustered(spark):
    base_text = generate_text(8, "tie")
    rows = [
        (3, base_text),
        (3, base_text),
        (2, f"{base_text} nine"),
        (None, base_text),
        (1, f"zero {base_text} ten"),
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, [*rows, (3, "other"), (None, "alone")])
    )
    expected_cluster_rows = [
        (3, 4, 2, False),
        (3, 4, 2, False),
        (2, 5, 2, True),
        (None, 4, 2, False),
    ]
    assert_rows(
        clusters_df,
        [
            *expected_cluster_rows,
            (1, 6, 1, True),
            (3, 1, 3, True),
            (None, 1, None, True),
        ],
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(100, "kept")
    expected = [
        (1, text),
        (2, "its own text"),
        (None, "nameless"),
        (7, None),
        (7, None),
        (8, ""),
    ]
    duplicates = [
        (1, text),
        (2, replace_random_words(text, 1, 0)),
        (None, text),
        (None, "nameless"),
    ]
    actual = collect_and_check_passthrough(
        drop_near_duplicates(documents(spark, duplicates + expected))
    )
    assert sorted(repr((row["doc_id"], row["text"])) for row in actual) == sorted(
        map(repr, expected)
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    small_data_dir = data_dir.replace("sf0.01", "sf0.001")
    rows = sorted(
        read_table_rows(small_data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = expected_clusters([row["text"] for row in rows], 4)
    assert_rows(queries.near_duplicates(spark, small_data_dir), expected)
