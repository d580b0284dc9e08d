"""Test byte-level BPE against tiktoken and with lossless round trips."""

import base64
import hashlib
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_text,
    make_string_array,
)
from tests.support import assert_rows, get_physical_plan, read_table_rows
from tillsift.errors import InputError
from tillsift.llm import bpe, queries
from tillsift.llm.arrays import Ragged, odd_constants
from tillsift.llm.perfect_hash import PerfectHash
from tillsift.llm.pretokens import SPLIT_PATTERN, pretoken_offsets
from tillsift.llm.tables import RANK_FILE, TOKENIZER_ENV_VAR, read_vocabulary
from tillsift.operators.staging import create_small_dataframe

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.text("'strevmldS1 \n\t!é한²́ 　\x1c\x85", max_size=12), max_size=5
)


@pytest.fixture(scope="module")
def ranks():
    lines = Path(os.environ[TOKENIZER_ENV_VAR], RANK_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark)


@pytest.mark.parametrize("n_keys", [1, 2, 3, 17, 5_000])
def test_perfect_hash_is_minimal_and_collision_free(n_keys):
    keys = odd_constants(n_keys) >> np.uint64(1)
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert set(perfect_hash.slots(odd_constants(100, seed=9))) <= set(range(n_keys))


@settings(deadline=None, database=None, max_examples=1_000)
@given(texts=EDGE_CASE_TEXT_STRATEGY)
def test_pretokens_match_split_pattern(texts):
    text_bytes = Ragged.of_bytes(make_string_array(texts))
    actual = [
        text_bytes.values[a:b].tobytes().decode()
        for a, b in pairwise(pretoken_offsets(text_bytes))
    ]
    assert actual == [
        pretoken for text in texts for pretoken in regex.findall(SPLIT_PATTERN, text)
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    texts=EDGE_CASE_TEXT_STRATEGY
    | st.lists(st.text(st.characters(exclude_categories=("Cs", "Cn"))))
)
def test_token_ids_match_tiktoken_and_round_trip(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(make_string_array(texts))
    assert [row.tolist() for row in ids] == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("remembered_bytes", [0, 300, 2**20])
def test_token_ids_are_independent_of_merge_cache_size(
    ranks, expected_ids, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", remembered_bytes)
    vocabulary = bpe.Vocabulary(ranks)
    for seeds in ([1], [2, 1], [], [3], [1, 3, 2], [2]):
        texts = [generate_text(20, seed) + " " + "qx" * 100 * seed for seed in seeds]
        actual = [row.tolist() for row in vocabulary.encode(make_string_array(texts))]
        assert actual == [expected_ids(text) for text in texts]


def test_exact_vocabulary_match_skips_merges_and_ties_merge_leftmost():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    vocabulary = bpe.Vocabulary({**byte_ranks, b"aa": 256, b"xyz": 300})
    actual = [
        row.tolist()
        for row in vocabulary.encode(make_string_array(["xyz", "xyzz", "aaa"]))
    ]
    assert actual == [[300], list(b"xyzz"), [256, ord("a")]]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(InputError, match="single bytes"):
        bpe.Vocabulary({b"a": 0})


def test_edge_case_rows_round_trip_without_shuffle(spark, vocabulary, expected_ids):
    rows = [
        (None, "<|endoftext|> isn't special"),
        *enumerate(EDGE_CASE_TEXTS),
        (4, "One"),
    ]
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    assert "Exchange" not in get_physical_plan(decoded_df)
    actual = [
        (row["token_ids"], row["decoded"])
        for row in collect_and_check_passthrough(decoded_df)
    ]
    assert actual == [
        (expected_ids(text or ""), (text or "").encode()) for _, text in rows
    ]
    assert bpe.round_trip(documents(spark, []), vocabulary).collect() == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [([64, 65],), (None,), ([64, 50_256],), ([-1],), ([None],), ([127],)]
    decoded_df = bpe.decode(
        create_small_dataframe(spark, rows, "token_ids array<int>"), vocabulary
    )
    assert decoded_df.toArrow()["decoded"].to_pylist() == [
        b"ab",
        b"",
        None,
        None,
        None,
        b"\xc3",
    ]


def test_round_trip_query_hashes_every_document(spark, data_dir, expected_ids):
    def build_expected_row(row):
        ids = expected_ids(row["text"])
        hash_inputs = " ".join(map(str, ids)), row["text"]
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(x.encode()).hexdigest() for x in hash_inputs),
        )

    expected = map(build_expected_row, read_table_rows(data_dir, "documents"))
    assert_rows(queries.token_round_trip(spark, data_dir), expected)
