"""Tests for the n-gram Jaccard join against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cupel.llm import jaccard_join, queries
from cupel.llm.jaccard_join import (
    difference_bound,
    drop_near_duplicates,
    find_near_duplicate_documents,
)
from cupel.operators import joins
from tests.comparing import assert_same_rows
from tests.llm.brute_force import jaccard_components
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    random_text,
    words,
)


def borderline_corpus() -> list[tuple]:
    """Build near-threshold clusters, a long chain of overlapping texts, and texts with shared lines."""
    rng = random.Random(1)
    texts = [
        replace_random_words(
            random_text(70, cluster), rng.randint(1, 2), (cluster, variant)
        )
        for cluster in range(6)
        for variant in range(25)
    ]
    chain_words = words(400, "chain")
    texts += [" ".join(chain_words[start : start + 64]) for start in range(0, 330, 8)]
    lines = [random_text(20, ("line", i)) for i in range(5)]
    texts += ["\n".join(rng.sample(lines, rng.randint(2, 5))) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_sample_corpus_matches_brute_force(spark, medium_shop, sample_rows):
    expected = jaccard_components(sample_rows("documents", "doc_id", "text"))
    assert_same_rows(queries.ngram_near_duplicates(spark, medium_shop), expected)


@pytest.mark.parametrize("pairs_per_entry", [0, 1_000_000])
def test_each_candidate_generation_strategy_matches_brute_force(
    documents, monkeypatch, pairs_per_entry
):
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_ENTRY", pairs_per_entry)
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    docs = borderline_corpus()
    assert_same_rows(
        find_near_duplicate_documents(documents(docs)), jaccard_components(docs)
    )


def test_custom_shingle_length_and_threshold(documents):
    docs = borderline_corpus()
    actual = find_near_duplicate_documents(
        documents(docs), shingle_words=2, threshold=0.9
    )
    assert_same_rows(actual, jaccard_components(docs, size=2, percent=90))


def test_edge_case_rows_ties_and_long_texts(documents):
    long_text = random_text(60_000, "long")
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a b c d e f g"),
        (2, "A  B\tC D E F G h"),
        (3, "a b c d e f g x y"),
        (4, "É"),
        (5, "é"),
        (6, "la " * 50),
        (7, "la " * 5),
        (8, "la " * 4),
        (11, long_text),
        (10, replace_random_words(long_text, 500, "near")),
        (
            12,
            long_text[: len(long_text) * 2 // 3] + random_text(20_000, "other ending"),
        ),
    ]
    actual = find_near_duplicate_documents(documents(docs)).collect()
    assert_same_rows(actual, jaccard_components(docs))
    component_by_doc = {row.doc_id: row.component_id for row in actual}
    assert [component_by_doc[doc_id] for doc_id in (2, 3, 5, 7, 8, 11, 12)] == [
        1,
        3,
        5,
        6,
        8,
        10,
        12,
    ]


def test_large_cluster_needs_linear_number_of_verifications(documents, monkeypatch):
    verified_pairs = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs, *args):
        verified_pairs.extend(map(tuple, pairs.collect()))
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    docs = [
        (doc_id, replace_random_words(random_text(200, "hot"), 1, doc_id))
        for doc_id in range(1500)
    ]
    assert {
        row.component_id
        for row in find_near_duplicate_documents(documents(docs)).collect()
    } == {0}
    assert len(verified_pairs) == len(set(verified_pairs)) < 5 * len(docs)


def test_deduplication_keeps_one_row_per_cluster(documents):
    text = random_text(100, 1)
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (3, text),
        (3, text),
        (4, replace_random_words(text, 1, 1)),
        (None, text),
    ]
    deduplicated = drop_near_duplicates(documents(docs))
    assert deduplicated.columns == documents([]).columns
    expected = [
        *(row for row in EDGE_CASE_DOCUMENTS if row != (None, "no id at all")),
        (3, text),
    ]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicate_documents(documents([])).collect() == []


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(0, 40))
def test_suffix_filter_never_overestimates_symmetric_difference(a, b, max_difference):
    tokens = np.array(sorted(a)), np.array(sorted(b))
    assert (
        abs(len(a) - len(b))
        <= difference_bound(*tokens, max_difference, depth=2)
        <= len(a ^ b)
    )
    assert difference_bound(*tokens, allowed=99, depth=99) == len(a ^ b)
