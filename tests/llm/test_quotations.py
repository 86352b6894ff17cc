"""Example-based and round-trip tests for quote-based threading. All messages are synthetic."""

from __future__ import annotations

import random
import textwrap

import pytest

from cupel.llm import queries
from cupel.llm.quotations import (
    format_conversations,
    thread_and_format_conversations,
    thread_messages,
)
from cupel.operators import joins
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.made_up import random_text

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def test_thread_with_partial_rewrapped_and_nested_quotes(cluttered):
    texts = [
        "Which kiln should we buy? Our budget is small.",
        "Lunch is at noon today, by the way.",
        "The electric one is the cheapest.",
        "On Monday, someone wrote:\n> lunch is at noon\n>today, by the way!\n\nI will be late.",
        "> The electric one is the cheapest.\n> > Our budget is small.\nAgreed.",
        "> Nobody here ever said this sentence.\nOdd.",
        "```\n>>> Which kiln should we buy?\n```\n2 > 1",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    actual = thread_messages(
        cluttered(MESSAGES_SCHEMA, *rows, (2, 9, "user", f"> {texts[0]}\nHello."))
    )
    assert_same_rows(
        actual.drop("role"),
        [
            (1, 0, 0, None, None, texts[0]),
            (1, 1, 1, 0, "previous", texts[1]),
            (1, 2, 3, 1, "quote", "I will be late."),
            (1, 3, 2, 0, "nested", texts[2]),
            (1, 4, 4, 2, "quote", "Agreed."),
            (1, 5, 5, 4, "previous", "Odd."),
            (1, 6, 6, 5, "previous", texts[6]),
            (2, 0, 9, None, None, "Hello."),
        ],
    )


def test_random_reply_trees_are_reconstructed_in_depth_first_order(
    cluttered, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng, rows, expected = random.Random(0), [], []
    for conv_id, size in enumerate([1, 2, 5, 9, 400]):
        bodies = [f"{random_text(9, (conv_id, turn))}." for turn in range(size)]
        parents = [
            None,
            *(rng.randrange(max(0, turn - 4), turn) for turn in range(1, size)),
        ]
        for turn, parent in enumerate(parents):
            quote = (
                ""
                if parent is None
                else textwrap.indent(textwrap.fill(bodies[parent], 30), "> ")
            )
            rows.append((conv_id, turn, "user", f"{quote}\n{bodies[turn]}".strip()))
        stack = [0]
        for position in range(size):
            turn = stack.pop()
            expected.append((conv_id, position, turn, parents[turn], bodies[turn]))
            stack += [
                child for child in reversed(range(size)) if parents[child] == turn
            ]
    assert_same_rows(
        thread_messages(cluttered(MESSAGES_SCHEMA, *rows)).drop("role", "link"),
        expected,
    )


def test_edge_case_rows(cluttered):
    long_text = "\n".join(f"{random_text(6, line)}." for line in range(20_000))
    rows = [
        (None, None, None, long_text),
        (None, 1, "user", None),
        (None, 1, "user", None),
        (None, 2, "user", textwrap.indent(long_text, "> ")),
        (1, 0, "user", "tie"),
        (1, 0, "assistant", "tie"),
        (2, 0, "user", "> This is only said later on."),
        (2, 1, "user", "This is only said later on."),
    ]
    actual = thread_messages(cluttered(MESSAGES_SCHEMA, *rows))
    assert_same_rows(
        actual.drop("role"),
        [
            (None, 0, None, None, None, long_text),
            (None, 1, 1, None, "previous", ""),
            (None, 2, 2, None, "quote", ""),
            (1, 0, 0, None, None, "tie"),
            (1, 1, 0, 0, "previous", "tie"),
            (2, 0, 0, None, None, ""),
            (2, 1, 1, 0, "previous", "This is only said later on."),
        ],
    )
    parts = format_conversations(actual.filter("conv_id IS NULL"), part_messages=2)
    empty_turn = "<|im_start|>user\n<|im_end|>\n"
    assert_same_rows(
        parts.select("part", "messages.turn", "text"),
        [
            (0, [None, 1], f"<|im_start|>unknown\n{long_text}<|im_end|>\n{empty_turn}"),
            (1, [2], empty_turn),
        ],
    )


@pytest.mark.parametrize("filter_words", [1, joins.FILTER_WORDS])
def test_combined_threading_and_formatting_matches_separate_steps(
    cluttered, monkeypatch, filter_words
):
    # A one-word filter has many false positives, so short conversations get treated as long ones.
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    rows = [
        (None, None, None, None),
        (None, None, "user", ""),
        (1, 0, "assistant", "tie"),
    ]
    for conv_id in [None, *range(60)]:
        bodies = [
            f"{random_text(9, (conv_id, turn))}."
            for turn in range(1 + (conv_id or 6) % 8)
        ]
        quotes = ["", *(f"> {bodies[turn // 2]}\n" for turn in range(len(bodies)))]
        rows += [
            (conv_id, turn, "user", quotes[turn] + text)
            for turn, text in enumerate(bodies)
        ]
    messages = cluttered(
        MESSAGES_SCHEMA, *rows, *rows[::3], (70, 0, "user", random_text(100_000, 0))
    )
    expected = format_conversations(
        thread_messages(messages), part_messages=3
    ).collect()
    actual = thread_and_format_conversations(messages, part_messages=3).collect()
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert sum(len(part.messages) for part in actual) == len(rows) + 1


def test_conversations_without_quotes_keep_their_order(spark, medium_shop, sample_rows):
    expected = {}
    columns = "conv_id", "turn", "role", "text"
    for conv_id, _, role, text in sorted(sample_rows("conversations", *columns)):
        expected[conv_id] = (
            f"{expected.get(conv_id, '')}<|im_start|>{role}\n{text}<|im_end|>\n"
        )
    actual = queries.reply_ordered_chats(spark, medium_shop)
    assert_same_rows(actual.select("conv_id", "text"), expected.items())
    assert "Python" not in get_physical_plan(actual)


def test_empty_input_returns_no_rows(cluttered):
    assert (
        format_conversations(thread_messages(cluttered(MESSAGES_SCHEMA))).collect()
        == []
    )
    assert thread_and_format_conversations(cluttered(MESSAGES_SCHEMA)).collect() == []
