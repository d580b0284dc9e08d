"""Test the prefix-filtered join against a brute-force sliding-window search."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_text,
    make_string_array,
)
from tests.support import assert_rows, get_physical_plan, settings, read_table_rows
from tillsift.llm import queries
from tillsift.llm.arrays import TokenSet
from tillsift.llm.decontamination import (
    BENCHMARK_BYTES,
    drop_contaminated,
    find_contamination,
)
from tillsift.llm.probes import OverlapRule, PrefixIndex, build_probes
from tillsift.llm.words import alphanumeric_words, shingles
from tillsift.operators.staging import create_small_dataframe


def tokenize_words(text):
    return tuple(re.findall(rb"[^\0-/:-`{-\x7f]+", (text or "").encode().lower()))


def runs(words, size):
    return [words[start : start + size] for start in range(len(words) - size + 1)]


def by_hand(text, items, rule):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in items):
        for probe in (
            runs(item, min(len(item), rule.window_words or len(item))) if item else ()
        ):
            shingle_size = min(rule.shingle_words, len(probe))
            probe_shingles = set(runs(probe, shingle_size))
            for start, window in enumerate(runs(words, min(len(probe), len(words)))):
                containment = len(
                    probe_shingles & set(runs(window, shingle_size))
                ) / len(probe_shingles)
                if window == probe or (
                    containment >= rule.containment and not rule.verbatim
                ):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    ("rule", "block_bytes"),
    [
        (OverlapRule(), 10**6),
        (OverlapRule(window_words=6), 500),
        (OverlapRule(window_words=None, containment=0.75, verbatim=False), 10**6),
        (OverlapRule(window_words=8, shingle_words=2, verbatim=False), 10**6),
    ],
)
def test_contamination_matches_brute_force_search(spark, rule, block_bytes):
    rng = random.Random(2)
    random_texts = [
        " ".join(rng.choices("aBcé", k=rng.randint(5, 45))) for _ in range(50)
    ]
    long_item = generate_text(25, "item")
    items = [
        *enumerate(x[:25] for x in random_texts[:8]),
        (10, long_item),
        (9, long_item),
        (9, long_item),
        (11, "Één, twee"),
    ]
    items += [(12, "twee"), (13, None), (14, "..."), (None, "one")]
    texts = [
        *random_texts,
        *EDGE_CASE_TEXTS,
        "One",
        f"{generate_text(3_000, 'far')} {long_item.upper().replace(' ', ', ')}",
        " ".join(long_item.split()[3:13]),
        " ".join(long_item.split()[3:12]),
        " ".join(long_item.split()[12:] + long_item.split()[:12]),
    ]
    docs = documents(spark, [(None, text) for text in texts])
    with settings(spark, {BENCHMARK_BYTES.setting: str(block_bytes)}):
        actual = collect_and_check_passthrough(
            find_contamination(docs, benchmark(spark, items), rule)
        )
    assert [tuple(row.values())[-4:] for row in actual] == [
        by_hand(x, items, rule) for x in texts
    ]


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize(
    "rule",
    [OverlapRule(), OverlapRule(window_words=None, containment=0.75, verbatim=False)],
)
def test_large_benchmark_is_joined_without_collecting_to_driver(
    spark, monkeypatch, rule
):
    rng = random.Random(3)
    random_texts = [
        " ".join(rng.choices("aBcé", k=rng.randint(5, 45))) for _ in range(150)
    ]
    items = [
        *enumerate(x[:29] for x in random_texts[:20]),
        (20, "Één, twee"),
        (21, None),
        (None, "one"),
    ]
    items += [(22, random_texts[0][:29]), (23, generate_text(12, "absent"))]
    texts = [
        *random_texts,
        *EDGE_CASE_TEXTS,
        random_texts[0],
        " ".join(random_texts[1].split()[:12]),
    ]
    docs = documents(spark, enumerate(texts))
    with settings(
        spark, {BENCHMARK_BYTES.setting: "500"}
    ), monkeypatch.context() as patch:
        patch.setattr(
            type(docs), "toArrow", lambda _: pytest.fail("a table was collected")
        )
        result_df = find_contamination(docs, benchmark(spark, items), rule)
    actual = sorted(
        collect_and_check_passthrough(result_df), key=lambda row: row["doc_id"]
    )
    assert [tuple(row.values())[-4:] for row in actual] == [
        by_hand(x, items, rule) for x in texts
    ]


def test_verbatim_probe_joins_only_on_rarest_shingle():
    rule = OverlapRule(shingle_words=1)
    (probes,) = build_probes(make_string_array(["the rare the common"]), rule)
    tokens = shingles(
        alphanumeric_words(make_string_array(["the common rare"])).hashes, 1
    ).values
    token_set = TokenSet(tokens)
    frequencies = np.array([900, 50, 1])[np.argsort(tokens)]
    index = PrefixIndex(probes, rule, token_set, frequencies)
    assert index.prefix_tokens.tokens.tolist() == [tokens[2]]


def test_keeps_uncontaminated_rows_without_shuffle(spark):
    rows = [
        (1, "a leaked answer"),
        (1, "a leaked answer"),
        (1, "clean"),
        (2, None),
        (2, None),
    ]
    clean_df = drop_contaminated(
        documents(spark, rows), benchmark(spark, [(0, "Leaked answer!")])
    )
    assert "Exchange" not in get_physical_plan(clean_df)
    assert [
        (row["doc_id"], row["text"]) for row in collect_and_check_passthrough(clean_df)
    ] == rows[2:]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(0, "a")])).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect()
    assert row[-4:] == (2, [], [], False)


def test_overlap_query_finds_all_10_gram_matches(spark, data_dir):
    item_ids_by_ngram = {}
    for item in read_table_rows(data_dir, "benchmark"):
        for item_ngram in runs(tokenize_words(item["text"]), 10):
            item_ids_by_ngram.setdefault(item_ngram, set()).add(str(item["item_id"]))

    def build_expected_row(row):
        words = tokenize_words(row["text"])
        hits = [
            (start, item_ids_by_ngram[ngram])
            for start, ngram in enumerate(runs(words, 10))
            if ngram in item_ids_by_ngram
        ]
        n_hit_words = len({start + offset for start, _ in hits for offset in range(10)})
        matched_ids = sorted({item_id for _, item_ids in hits for item_id in item_ids})
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        return (
            row["doc_id"],
            len(words),
            n_hit_words,
            len(matched_ids),
            digest,
            n_hit_words > 0,
        )

    result_df = queries.benchmark_overlap(spark, data_dir)
    assert_rows(
        result_df, map(build_expected_row, read_table_rows(data_dir, "documents"))
    )
