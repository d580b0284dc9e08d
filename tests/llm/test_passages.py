"""Test compact windows and repeated passage removal against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    replace_random_words,
    generate_text,
    make_string_array,
    words,
)
from tests.support import settings, read_table_rows
from tillsift.llm import holders, queries
from tillsift.llm.arrays import Ragged, odd_constants, sizes_to_offsets, stable_argsort
from tillsift.llm.compact_windows import DRIFT, PassageRule, compact_windows
from tillsift.llm.holders import WAVE_TOKENS
from tillsift.llm.linking import TILE_ELEMENTS
from tillsift.llm.passages import EXCERPT_TOKENS, remove_repeated_passages


def runs(text):
    tokens = tuple((text or "").encode().lower().split())
    return [tokens[start : start + 50] for start in range(len(tokens) - 49)]


def find_exact_duplicate_positions(texts):
    """Yield, for each text, the word positions covered by a 50-gram seen in an earlier text."""
    seen = set()
    for ngrams in map(runs, texts):
        yield {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(50)
        }
        seen.update(ngrams)


def find_near_duplicate_positions(texts, rule=PassageRule(), min_matches=0):
    """Yield, for each text, the word positions in runs that near-duplicate an earlier text's run.

    Compares all pairs of runs. If `min_matches` is set, a pair only counts when it shares at
    least that many min-hashes at the same positions.
    """
    width, multipliers, seen_runs = (
        rule.run_tokens,
        odd_constants(rule.n_hashes, rule.seed),
        [],
    )
    for tokens in rule.tokens(make_string_array(texts)):
        doc_runs = []
        positions = set()
        padded = [None] * DRIFT + tokens.tolist() + [None] * DRIFT
        for start in range(len(tokens) - width + 1):
            run, context = (
                tokens[start : start + width],
                padded[start : start + width + 2 * DRIFT],
            )
            centers = {
                (n, i, run[i])
                for n, i in enumerate(np.outer(multipliers, run).argmin(1))
            }
            token_set, first, last = set(run.tolist()), int(run[0]), int(run[-1])
            doc_runs.append(
                (
                    token_set,
                    centers,
                    context[: 2 * DRIFT + 1],
                    context[-2 * DRIFT - 1 :],
                )
            )
            if any(
                5 * len(token_set & other_set) >= 4 * len(token_set | other_set)
                for other_set, other_centers, head, tail in seen_runs
                if first in head
                and last in tail
                and len(centers & other_centers) >= min_matches
            ):
                positions.update(range(start, start + rule.run_words))
        yield positions
        seen_runs += doc_runs


def make_texts_with_decoy_sources(seed):
    """Return decoys (fragments and noisy variants), then the passage, then its near duplicate."""
    passage = words(60, ("hidden", seed))
    variants = [" ".join(passage[start : start + 20]) for start in range(0, 41, 10)]
    variants += [
        replace_random_words(" ".join(passage), 5, (seed, n)) for n in range(3)
    ]
    variants += [
        " ".join(passage),
        " ".join([*passage[:30], "changed", *passage[30 + seed % 2 :]]),
    ]
    return [
        f"{generate_text(30, (seed, n, 'head'))} {variant} {generate_text(30, (seed, n, 'tail'))}"
        for n, variant in enumerate(variants)
    ]


def get_removed_positions(row):
    return {
        pos
        for passage in row["passages"]
        for pos in range(passage["start"], passage["stop"])
    }


def run_deduplication(spark, texts):
    rows = collect_and_check_passthrough(
        remove_repeated_passages(documents(spark, enumerate(texts)))
    )
    return sorted(rows, key=lambda row: row["doc_id"])


@examples(deadline=None, database=None, max_examples=300)
@given(
    rows=st.lists(st.lists(st.integers(0, 6), max_size=14), max_size=4),
    least=st.integers(1, 5),
)
def test_every_long_subsequence_has_one_window_with_its_min_hash(rows, least):
    values = np.array([value for row in rows for value in row], np.uint64)
    hashes = Ragged(values, sizes_to_offsets([len(row) for row in rows]))
    actual = [
        (start, stop, center)
        for left, center, right in zip(*compact_windows(hashes, least))
        for start in range(left, center + 1)
        for stop in range(max(center + 1, start + least), right + 1)
    ]
    assert sorted(actual) == [
        (start, stop, start + values[start:stop].argmin())
        for start, row in enumerate(hashes.owners)
        for stop in range(start + least, hashes.offsets[row + 1] + 1)
    ]


@examples(deadline=None, database=None, max_examples=300)
@given(
    pairs=st.lists(
        st.tuples(st.integers(1, 7), st.integers(1, 7)), min_size=6, max_size=20
    )
)
def test_runs_are_verified_by_exact_jaccard_similarity(pairs):
    tokens, source = map(list, zip(*pairs))
    padded = [0] * DRIFT + source + [0] * DRIFT
    is_shared = [
        token in padded[pos : pos + 2 * DRIFT + 1] for pos, token in enumerate(tokens)
    ]
    set_pairs = [
        (set(tokens[i : i + 6]), set(source[i : i + 6])) for i in range(len(tokens) - 5)
    ]
    expected = [
        is_shared[i]
        and is_shared[i + 5]
        and 5 * len(left & right) >= 3 * len(left | right)
        for i, (left, right) in enumerate(set_pairs)
    ]
    rule = PassageRule(run_words=6, shingle_words=1, threshold=0.6)
    assert rule.repeating_runs(np.array(tokens), np.array(padded)).tolist() == expected


@pytest.mark.usefixtures("either_plan")
def test_removes_exact_and_near_duplicate_passages_except_first_occurrence(spark):
    passage = words(120, "passage")
    variants = [
        passage,
        [word.upper() for word in passage],
        [*passage[:40], "changed", *passage[41:80]],
        [*passage[20:60], "inserted", *passage[60:100]],
        passage[30:80],
        passage[30:79],
        replace_random_words(" ".join(passage), 30, "loose").split(),
    ]
    contexts = [
        (generate_text(20 + n, n), generate_text(30, -n - 1))
        for n in range(len(variants))
    ]
    texts = [
        f"{head}\n{' '.join(x)} {tail}" for x, (head, tail) in zip(variants, contexts)
    ]
    actual = run_deduplication(spark, texts)
    assert [row["n_removed_words"] for row in actual] == [0, 120, 80, 81, 50, 0, 0]
    assert [row["text"] for row in actual] == [
        texts[0],
        *map("\n".join, contexts[1:5]),
        *texts[5:],
    ]
    assert actual[2]["passages"] == [{"start": 22, "stop": 102, "source_id": 0}]
    assert [row["n_later_copies"] for row in actual] == [4, 0, 0, 0, 0, 0, 0]


def test_finds_exact_duplicates_despite_common_lines_and_self_repetition(spark):
    passage = words(60, "patchwork")
    texts = [
        f"{' '.join(passage[n : n + 5])} {generate_text(50, n)}" for n in range(56)
    ]
    texts += [
        f"{generate_text(50, -n)} {' '.join(passage[n : n + 30])} {generate_text(50, (n,))}"
        for n in range(31)
    ]
    repeated = generate_text(20, "refrain")
    filler = generate_text(15, "verse")
    texts += [" ".join(passage)] * 2 + ["la " * 300, "la " * 60]
    texts += [
        f"{repeated} {generate_text(70, 'x')} {repeated} {filler} {repeated}",
        f"{repeated} {filler} {repeated}",
    ]
    assert [
        get_removed_positions(row) for row in run_deduplication(spark, texts)
    ] == list(find_exact_duplicate_positions(texts))


def test_finds_near_duplicates_despite_fragments_and_noisy_variants(spark):
    groups = [make_texts_with_decoy_sources(seed) for seed in range(12)]
    actual = run_deduplication(spark, [text for group in groups for text in group])
    expected = [
        positions
        for group in groups
        for positions in find_near_duplicate_positions(group)
    ]
    assert all(len(positions) >= 60 for positions in expected[9::10])
    assert [get_removed_positions(row) for row in actual] == expected
    assert all(row["n_later_copies"] == 1 for row in actual[8::10])


def test_source_among_decoys_requires_smaller_id_of_any_type(spark):
    rows = [
        *zip("aaaaaaaabc", make_texts_with_decoy_sources(0)),
        *zip("dddddddd", make_texts_with_decoy_sources(1)),
    ]
    rows += [("e", text) for text in make_texts_with_decoy_sources(1)[8:]]
    df = spark.createDataFrame(rows * 2, "doc_id string, text string")
    modified_rows = remove_repeated_passages(df).where("n_removed_words > 0").collect()
    assert [(row.doc_id, row.passages) for row in modified_rows] == [
        ("c", [(30, 91, "b")])
    ] * 2


def test_skewed_min_hash_buckets_are_compared_blockwise(spark):
    rule = PassageRule(run_words=20, shingle_words=2)
    rng = random.Random(5)
    bases = [words(40, "crowded"), rng.choices(words(6, "few"), k=40)]
    texts = [
        " ".join(
            rng.choice("xy") if rng.random() < 0.15 else word for word in bases[n % 2]
        )
        for n in range(160)
    ]
    with settings(spark, {TILE_ELEMENTS.setting: "900", WAVE_TOKENS.setting: "400000"}):
        actual = collect_and_check_passthrough(
            remove_repeated_passages(documents(spark, enumerate(texts)), rule)
        )
    actual.sort(key=lambda row: row["doc_id"])
    bounds = zip(
        find_near_duplicate_positions(texts, rule, rule.least_hashes),
        find_near_duplicate_positions(texts, rule),
    )
    for row, (lower_bound, upper_bound) in zip(actual, bounds, strict=True):
        assert lower_bound <= get_removed_positions(row) <= upper_bound


@pytest.fixture
def tiled(monkeypatch):
    """Record the number of tiled windows in each batch by spying on `holders._tiles`."""
    row_counts, original_tiles = [], holders._tiles

    def spy_tiles(*args):
        tiles_df = original_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(holders, "_tiles", spy_tiles)
    return row_counts


def test_common_word_in_repetitive_texts_does_not_cause_all_pairs_comparison(
    spark, tiled
):
    # Synthetic low-quality text in which each word repeats many times in a row.
    rule = PassageRule(run_words=20, shingle_words=3)
    rng = random.Random(7)
    rare_words, texts = words(150, "rare"), []
    for _ in range(300):
        sampled = [
            word for rare in rng.choices(rare_words, k=3) for word in (rare, "the")
        ]
        texts.append(
            " ".join(word for word in sampled for _ in range(rng.randint(1, 14)))
        )

    def deduplicate(tile_elements):
        tiled.clear()
        with settings(spark, {TILE_ELEMENTS.setting: str(tile_elements)}):
            rows = collect_and_check_passthrough(
                remove_repeated_passages(documents(spark, enumerate(texts)), rule)
            )
        return sorted(rows, key=lambda row: row["doc_id"]), sum(tiled)

    (unsplit_rows, n_windows), (split_rows, n_tile_rows) = deduplicate(
        10**7
    ), deduplicate(2_000)
    assert split_rows == unsplit_rows and any(row["passages"] for row in split_rows)
    assert n_tile_rows < 4 * n_windows


@examples(deadline=None, database=None)
@given(values=st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1), max_size=40))
def test_stable_argsort_preserves_order_of_equal_hashes(values):
    expected = sorted(range(len(values)), key=values.__getitem__)
    assert stable_argsort(np.array(values, np.uint64)).tolist() == expected


def test_frequent_passage_is_distributed_across_tasks(spark):
    boilerplate = generate_text(60, "notice")
    with settings(spark, {EXCERPT_TOKENS.setting: "5000"}):
        first, *duplicates = run_deduplication(
            spark, [f"own{n} {boilerplate}" for n in range(900)]
        )
    assert (first["n_removed_words"], first["n_later_copies"]) == (0, 899)
    assert [row["text"] for row in duplicates] == [f"own{n} " for n in range(1, 900)]


def test_handles_edge_case_rows(spark):
    long = generate_text(30_000, "long")
    short = generate_text(70, "short")
    rows = [
        (1, long),
        (1, long),
        (1, short),
        (1, f"{short} more"),
        (None, long),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    duplicates = [(2, long), (2, long), (2, short)]
    actual = collect_and_check_passthrough(
        remove_repeated_passages(documents(spark, rows + duplicates))
    )
    expected = rows + [(2, "")] * 3
    assert sorted(repr((row["doc_id"], row["text"])) for row in actual) == sorted(
        map(repr, expected)
    )
    assert run_deduplication(spark, []) == []


def test_query_removes_all_exact_duplicates_and_only_passages_with_shingle_overlap(
    spark, data_dir
):
    rows = sorted(read_table_rows(data_dir, "documents"), key=lambda row: row["doc_id"])
    texts = [row["text"] for row in rows]
    actual = (
        queries.deduplicated_passages(spark, data_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    seen = set()
    for row, text, exact_positions in zip(
        actual, texts, find_exact_duplicate_positions(texts), strict=True
    ):
        tokens = text.encode().lower().split()
        shingles = list(zip(*(tokens[offset:] for offset in range(5))))
        assert exact_positions <= get_removed_positions(row) and row[
            "n_removed_words"
        ] == len(get_removed_positions(row))
        for passage in row["passages"]:
            passage_shingles = set(shingles[passage["start"] : passage["stop"] - 4])
            assert len(passage_shingles & seen) >= 0.8 * len(passage_shingles)
        seen.update(shingles)
