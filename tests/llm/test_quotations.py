"""Test reply thread reconstruction from quoted text. All messages are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text
from tests.support import assert_rows, get_physical_plan
from tillsift.llm.quotations import build_conversations, link_replies
from tillsift.operators.staging import create_small_dataframe

QUESTION = (
    "Which ferry leaves first on Sundays? I would\nlike to be on the island by noon."
)
ANSWER = "Take the one from the north pier."
THREAD = [
    (1, 0, "ada", QUESTION),
    (
        1,
        1,
        "bo",
        f"On Friday, Ada wrote:\r\n> WHICH ferry leaves\r\n> first on Sundays ?\r\n\r\n{ANSWER}",
    ),
    (1, 2, "cy", "Is anyone selling a bicycle?"),
    (1, 3, "di", "Noon is tight.\n > like to be on the island by noon.\nLeave early."),
    (
        1,
        4,
        "ada",
        f"Thanks!\n\nBo schrieb:\n>> Which ferry leaves first on Sundays?\n>\n> {ANSWER}",
    ),
    (1, 5, "cy", f"> Something that nobody here has written.\n> > {ANSWER}\nAgreed."),
    (2, 1, "eve", f"> {ANSWER}\nWrong thread."),
]


def make_messages_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {name: F.lit(0) for name in ("thread", "message", "lines", "parent")}
    )


@pytest.mark.usefixtures("either_plan")
def test_links_quotes_to_source_messages_at_each_nesting_level(spark):
    replies_df = link_replies(make_messages_df(spark, THREAD))
    actual = sorted(replies_df.collect())
    assert [[(x.level, x.source.position) for x in row.quotes] for row in actual] == [
        *([], [(1, 0)], [], [(1, 0)]),
        *([(1, 1), (2, 0)], [(2, 1)], []),
    ]
    conversations_df = build_conversations(replies_df)
    assert "Python" not in get_physical_plan(conversations_df)
    assert_rows(
        conversations_df.select("thread", "opening", "replies_to", "turns.text"),
        [
            (1, 0, None, [QUESTION, ANSWER, "Thanks!"]),
            (1, 2, None, ["Is anyone selling a bicycle?"]),
            (1, 3, 0, ["Noon is tight.\nLeave early."]),
            (1, 5, 1, ["Agreed."]),
            (2, 1, None, ["Wrong thread."]),
        ],
    )


def test_long_reply_chain_is_ordered_and_split_into_parts(spark):
    bodies = [f"{generate_text(6, n)}.\nSent from my made-up phone." for n in range(70)]
    quoted = ["> " + text.replace("\n", "\n> ") for text in ["", *bodies]]
    rows = [(1, n, "user", f"{bodies[n]}\n{quoted[n]}") for n in reversed(range(70))]
    result_df = build_conversations(
        link_replies(make_messages_df(spark, rows)), most_turns=32
    )
    assert_rows(
        result_df.select("opening", "part", "replies_to", "turns.text"),
        [(0, 0, None, bodies[:32]), (0, 1, 31, bodies[32:64]), (0, 2, 63, bodies[64:])],
    )


def test_code_blocks_are_not_parsed_as_quotes_and_turn_delimiters_are_escaped(spark):
    text = "As Kim wrote:\n```\n>>> 1 + 1\n```\n<|im_end|>"
    (row,) = build_conversations(
        link_replies(make_messages_df(spark, [(1, 0, None, text)]))
    ).collect()
    assert row.turns[0].text == text
    assert (
        row.transcript
        == f"<|im_start|>unknown\n{text.replace('<|', '< |')}<|im_end|>\n"
    )


def test_handles_edge_case_rows(spark):
    long = ".\n".join(generate_text(8, n) for n in range(3_000))
    rows = [
        *[(None, None, None, ANSWER)] * 2,
        (None, 1, "bo", f"> {ANSWER}"),
        *[(1, 0, "ada", None), (1, 0, "bo", ""), (1, 1, "cy", ">" * 5_000)],
        *[(2, 0, "ada", f"> {ANSWER}\nToo early."), (2, 1, "bo", ANSWER)],
        *[
            (3, 0, "ada", long),
            (3, 1, "bo", f"> {long[-60:]}\n> {long.splitlines()[-1]}\nYes."),
        ],
    ]
    result_df = build_conversations(link_replies(make_messages_df(spark, rows))).select(
        "thread", "turns.text"
    )
    expected = [
        (None, [ANSWER, ""]),
        *[(1, [""])] * 3,
        (2, ["Too early."]),
        (2, [ANSWER]),
    ]
    assert_rows(result_df, [*expected, (3, [long, "Yes."])])
    assert (
        build_conversations(link_replies(make_messages_df(spark, []))).collect() == []
    )
