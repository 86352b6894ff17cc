"""Test benchmark contamination detection against a brute-force n-gram lookup."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from cupel.llm import queries
from cupel.llm.decontamination import mark_contamination
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.brute_force import contamination
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, random_text

ITEMS_SCHEMA = "item_id long, text string"


def test_sample_corpus_matches_brute_force(spark, medium_shop, sample_rows):
    tables = sample_rows("documents", "doc_id", "text"), sample_rows(
        "benchmark", "item_id", "text"
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hits,
            len(items),
            sha256(",".join(items).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hits, items, contaminated in contamination(*tables)
    ]
    actual = queries.benchmark_contamination(spark, medium_shop)
    assert any(contaminated for *_, contaminated in expected)
    assert_same_rows(actual, expected)
    assert "Exchange" not in get_physical_plan(actual)


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 120])
def test_edge_cases_with_single_or_multiple_automata(
    documents, cluttered, automaton_bytes
):
    question = random_text(20, "question")
    ngram = random_text(13, "exact")
    items = [
        (9, question),
        (10, question),
        (2, ngram),
        (3, "Two texts!"),
        (3, "Two texts!"),
    ]
    items += [(4, None), (5, "?!"), (None, "no id"), (6, "É"), (7, "ha ha")]
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"{ngram} {random_text(247, 1)}"),
        (2, f"{ngram} {random_text(248, 2)}"),
        (3, question.replace(" ", "_, ").replace("a", "A") + " two TEXTS"),
        (4, f"x{ngram}"),
        (5, ngram[: ngram.rindex(" ")]),
        (6, ngram[ngram.rindex(" ") :]),
        (7, "ha " * 1000),
        (8, f"{random_text(300_000, 'long')} {question}"),
    ]
    tables = documents(docs), cluttered(ITEMS_SCHEMA, *items)
    actual = mark_contamination(*tables, automaton_text_bytes=automaton_bytes)
    assert_same_rows(actual.drop("spans"), contamination(docs, items))


def test_excerpts_of_varying_length_and_offset_match_brute_force(documents, table):
    # With a three-word vocabulary, blocks often match without an enclosing n-gram matching.
    rng = random.Random(0)
    items = [(size, " ".join(rng.choices("abc", k=size))) for size in range(6, 36)]
    excerpts = [
        " ".join(
            [*text.split()[start : start + size], *rng.choices("abc", k=start % 4)]
        )
        for _, text in items
        for start in range(0, 24)
        for size in (7, 12, 13, 14, 30)
    ]
    docs = list(enumerate(excerpts))
    actual = mark_contamination(documents(docs), table(ITEMS_SCHEMA, *items))
    assert_same_rows(actual.drop("spans"), contamination(docs, items))


def test_span_offsets_refer_to_original_text(documents, table):
    # A synthetic question-answer pair.
    benchmark = table(
        "item_id int, question string, answer string", (1, "où est-il", "at Home")
    )
    text = "𠮷 said: «non», Où  EST\nil? É… at home."
    actual = mark_contamination(
        documents([(1, text)]), benchmark, fields=["question", "answer"]
    )
    passages = [text[span.start : span.end] for span in actual.first().spans]
    assert passages == ["Où  EST\nil", "at home"]


def test_empty_tables(documents, table):
    assert (
        mark_contamination(documents([]), table(ITEMS_SCHEMA, (1, "a"))).collect() == []
    )
    actual = mark_contamination(documents([(1, "a b")]), table(ITEMS_SCHEMA))
    assert_same_rows(actual, [(1, 2, 0, [], [], False)])
