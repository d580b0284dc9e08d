"""Test PII surrogate format, consistency and uniqueness. All people, numbers and keys are fake."""

import re
import string

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_text,
    make_string_array,
)
from tests.support import read_table_rows
from tillsift.llm import queries
from tillsift.llm.entities import find_mentions
from tillsift.llm.names import FAMILY, FEMALE, GIVEN_NAMES, MALE, SCRIPTS, script_name
from tillsift.llm.pii import assign_surrogates, replace_personal_data
from tillsift.llm.surrogates import surrogate, match_original_format
from tillsift.operators.staging import create_small_dataframe

KEY = b"made-up key"

FORMATS = [
    ("email", "Write to kim.lee42@mail.example.org."),
    ("email", "ПОЧТА@пример.рф".lower()),
    ("phone", "+1 (778) 555-0617"),
    ("phone", "call 778.555.0617, please"),
    ("phone", "+49 30 5550 1234"),
    ("phone", "010-5550-1234"),
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005$$$"),
    ("ssn", "123-45-6789"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("ipv4", "from 203.0.113.42."),
    ("secret", "AKIA" + "MADEUP0123456789"),
    ("secret", 'token = "0123456789abcdef"'),
]


def detect_mentions(text):
    return find_mentions(make_string_array([text]))[0]


def shape(text):
    return [
        (script_name(char), char.isupper()) if char.isalnum() else char for char in text
    ]


def is_luhn_valid(digits):
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def run_pii_replacement(spark, texts, key=KEY):
    result_df = replace_personal_data(documents(spark, enumerate(texts)), key)
    return sorted(
        collect_and_check_passthrough(result_df), key=lambda row: row["doc_id"]
    )


def get_surrogates(row):
    return [row["text"][span["start"] : span["stop"]] for span in row["surrogates"]]


@pytest.mark.parametrize(("kind", "text"), FORMATS)
def test_surrogate_preserves_format_and_passes_validation(kind, text):
    ((start, stop, detected_kind, value),) = detect_mentions(text)
    replacement = surrogate(KEY, kind, value)
    rewritten = (
        text[:start]
        + match_original_format(text[start:stop], kind, replacement)
        + text[stop:]
    )
    assert detected_kind == kind and value != replacement != surrogate(
        b"another key", kind, value
    )
    assert shape(rewritten) == shape(text)
    assert detect_mentions(rewritten) == [(start, stop, kind, replacement)]


@pytest.mark.parametrize(
    "text",
    [
        "4111 1111 1111 1112 fails its checksum",
        "version 1.2.3.4.5 or 300.1.1.1 at 12:30:45 on 2024-01-15",
        "Licensed under the Apache License, Version 2.0.",
        "std::vector, a secret: nothing, 3.14159265358979323, @mention",
        "@" * 50_000 + "a." * 50_000 + "1-" * 50_000,
    ],
    ids=range(5),
)
def test_no_false_positives_on_pii_like_text(text):
    assert detect_mentions(text) == []


@pytest.mark.parametrize(
    ("text", "kind"),
    [
        ("Maria Quenby", FEMALE),
        ("Mr. Tobrin O'Quenby", MALE),
        ("Ольга Зарубова", FEMALE),
        ("Νικόλαος Ζαρούπης", MALE),
        ("박서준", MALE),
    ],
)
def test_name_surrogates_preserve_gender_and_script(text, kind):
    by_kind = {mention.kind: mention.value for mention in detect_mentions(text)}
    assert set(by_kind) == {kind, FAMILY}
    script = script_name(by_kind[kind][0])
    assert GIVEN_NAMES[surrogate(KEY, kind, by_kind[kind])] == kind
    assert surrogate(KEY, kind, by_kind[kind], 9).endswith(
        tuple(SCRIPTS[script].endings[kind])
    )
    names = [
        surrogate(KEY, *entity, attempt)
        for entity in by_kind.items()
        for attempt in (0, 20)
    ]
    assert {script_name(letter) for name in names for letter in name} == {script}
    assert surrogate(KEY, FAMILY, "зарубова").endswith("ова")


def test_same_entity_gets_same_surrogate_across_documents(spark):
    first, second = run_pii_replacement(
        spark,
        [
            "Maria Quenby, +1 (778) 555-0617, mq@example.org. Maria's card says QUENBY.",
            "Ms. Quenby has 778-555-0617, MQ@EXAMPLE.ORG and 2001:0db8:0:0:0:0:0:1 or 2001:db8::1.",
        ],
    )
    given_name, surname, phone, email, repeated_given_name, upper_surname = (
        get_surrogates(first)
    )
    assert (repeated_given_name, upper_surname) == (given_name, surname.upper())
    *shared, full_ip, short_ip = get_surrogates(second)
    assert (
        shared == [surname, phone.replace(") ", "-"), email.upper()]
        and full_ip == short_ip
    )
    assert not re.search(
        "maria|quenby|0617|mq@|::1\\b", (first["text"] + second["text"]).lower()
    )


@pytest.mark.usefixtures("either_plan")
def test_colliding_names_get_distinct_surrogates(spark):
    names = [f"Q{letter}nby" for letter in string.ascii_lowercase]
    actual = [
        row["text"]
        for row in run_pii_replacement(spark, [f"Dr. {name}" for name in names * 2])
    ]
    assert len(names) > len(SCRIPTS["LATIN"].names[FAMILY])
    assert actual[:26] == actual[26:] and len(set(actual)) == 26


def test_saturated_value_space_yields_unique_surrogates_disjoint_from_originals(spark):
    originals = [str(number) for number in range(10, 100)]
    entities_df = create_small_dataframe(
        spark, [("phone", value) for value in originals], "kind string, value string"
    )
    mapping = {
        row.value: row.surrogate
        for row in assign_surrogates(entities_df, KEY).collect()
    }
    assert sorted(mapping) == originals and len(
        set(mapping.values()) - set(originals)
    ) == len(originals)


def test_edge_case_rows_are_unchanged_and_long_texts_are_fully_scanned(spark):
    filler = generate_text(40_000, "long")
    *edge_case_rows, long_row = run_pii_replacement(
        spark, [*EDGE_CASE_TEXTS, f"{filler} 203.0.113.42"]
    )
    assert [(row["text"], row["surrogates"]) for row in edge_case_rows] == [
        (text, []) for text in EDGE_CASE_TEXTS
    ]
    assert long_row["text"] == f"{filler} {surrogate(KEY, 'ipv4', '203.0.113.42')}"
    assert run_pii_replacement(spark, []) == []


def test_query_replaces_pii_and_leaves_other_documents_unchanged(spark, data_dir):
    pii_regex = r"[\w.]+@[\w.]+com|\d{3}\) 555-\d{4}|\d{16}|(?:\d+\.){3}\d+|AKIA\w+|[0-9a-f]{18,}"
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    actual = queries.pseudonymized_documents(spark, data_dir).collect()
    assert len(actual) == len(texts) and any(row.n_replaced for row in actual)
    for row in actual:
        values = re.findall(pii_regex, texts[row.doc_id], re.IGNORECASE)
        values = [
            value for value in values if not value.isdigit() or is_luhn_valid(value)
        ]
        assert not any(value in row.text for value in values)
        assert (row.text == texts[row.doc_id]) == (not values)
