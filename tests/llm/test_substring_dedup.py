"""Tests for substring deduplication against a brute-force count of every sliding window."""

from __future__ import annotations

import random

import pytest

from cupel.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.comparing import assert_same_rows
from tests.llm.brute_force import remove_repeated_spans, split_words
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, random_text


def assert_equals_brute_force(
    documents, docs: list[tuple], window: int = 35, period: int = 21
):
    rows = remove_repeated_passages(documents(docs), window, period).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text)) for row in rows
    ]
    assert_same_rows(actual, remove_repeated_spans(docs, window))


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (2, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_generates_every_residue(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("length", [34, 35])
def test_window_length_passage_is_detected_at_every_alignment(documents, length):
    texts = [
        f"{random_text(offset, (a, b, side))} {random_text(length, (a, b))} {random_text(b % 2, (side, a, b, 'end'))}"
        for a in range(21)
        for b in range(21)
        for side, offset in enumerate((a, b))
    ]
    assert_equals_brute_force(documents, list(enumerate(texts)))


def test_edge_case_rows_frequent_passages_and_long_texts(documents):
    passage = random_text(60, "hot")
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *(
            (doc_id, f"{random_text(doc_id % 30, doc_id)}\n{passage} ")
            for doc_id in range(300)
        ),
        (400, random_text(50, "twice")),
        (400, random_text(50, "twice")),
        (400, random_text(50, "same id")),
        (
            None,
            f"{random_text(9, 'lead')} {random_text(40, 'self')} and {random_text(40, 'self')}",
        ),
        (401, "echo " * 36),
        (402, "once " * 35),
        (403, f"{random_text(400_000, 'long')} {passage} {random_text(5, 'tail')}"),
    ]
    assert_equals_brute_force(documents, docs)


def test_random_texts_from_two_word_vocabulary_match_brute_force(documents):
    rng = random.Random(0)
    docs = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(60)]
    assert_equals_brute_force(documents, docs, window=14, period=7)


def test_preserves_whitespace_in_remaining_text(documents):
    docs = [(1, " one\ttwo\na b  c\nthree \n"), (2, "x a b c")]
    actual = remove_repeated_passages(documents(docs), window=3, period=2)
    assert_same_rows(
        actual.select("doc_id", "text", "removed.start", "removed.end"),
        [(1, " one\ttwo\nthree \n", [2], [5]), (2, "x ", [1], [4])],
    )


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents([])).collect() == []
