"""Tests for token counts against a reference Viterbi segmentation of each word."""

from __future__ import annotations

import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cupel.llm import queries
from cupel.llm.recipe import COUNTING_VOCABULARY
from cupel.llm.token_counts import PrefixTrie, UnigramModel, count_tokens
from cupel.llm.tokenization import resolve_tokenizer_path
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.made_up import EDGE_CASE_DOCUMENTS

SMALL_MODEL = UnigramModel(
    {" ": -1, "x": -2, "xx": -4, "xxx": -7, " no": -3, "id": -2}, True
)


@cache
def best_cut(model: UnigramModel, word: str) -> tuple[float, int]:
    """Return the best segmentation's score and token count, using pieces of at most 16 characters."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        candidates = [
            (best[start][0] + model.scores[word[start:end]], best[start][1] + 1)
            for start in range(max(0, end - 16), end)
            if word[start:end] in model.scores
        ]
        if word[end - 1] not in model.scores:
            num_tokens = len(word[end - 1].encode()) if model.byte_fallback else 1
            candidates.append(
                (best[-1][0] + model.unknown_score, best[-1][1] + num_tokens)
            )
        best.append(
            max(candidates, key=lambda candidate: (candidate[0], -candidate[1]))
        )
    return best[-1]


def counted(model: UnigramModel, docs: list[tuple]) -> list[tuple]:
    results = []
    for doc_id, text in docs:
        words = re.findall(
            r"[\t-\r]| [^ \t-\r]*|[^ \t-\r]+", f" {text}" if text else ""
        )
        scores, token_counts = zip((0.0, 0), *(best_cut(model, word) for word in words))
        results.append((doc_id, len(words), sum(token_counts), sum(scores)))
    return results


def test_sample_corpus_matches_brute_force_and_approximates_bpe(
    spark, medium_shop, sample_rows
):
    path = resolve_tokenizer_path(COUNTING_VOCABULARY)
    docs = sample_rows("documents", "doc_id", "text")
    actual = queries.token_counts(spark, medium_shop)
    assert_same_rows(actual, counted(UnigramModel.from_sentencepiece(path), docs))
    bpe_ids = SentencePieceProcessor(model_file=path).encode([text for _, text in docs])
    total_tokens = sum(row.n_tokens for row in actual.collect())
    assert total_tokens == pytest.approx(sum(map(len, bpe_ids)), rel=0.05)
    assert "Exchange" not in get_physical_plan(actual)


def test_edge_case_rows(documents):
    docs = [*EDGE_CASE_DOCUMENTS, (1, "xx  xxx\n\nx ")]
    assert_same_rows(
        count_tokens(documents(docs), SMALL_MODEL), counted(SMALL_MODEL, docs)
    )


def test_empty_input_returns_no_rows(documents):
    assert count_tokens(documents([]), SMALL_MODEL).collect() == []


@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=4), st.integers(-5, -1)),
    st.lists(st.text("abé", max_size=10)),
    st.booleans(),
)
def test_trie_has_one_node_per_prefix_and_breaks_ties_by_token_count(
    scores, words, byte_fallback
):
    trie = PrefixTrie(model := UnigramModel(scores, byte_fallback))
    for word in words:
        node = trie.insert(word)
        assert (trie.scores[node], trie.counts[node]) == best_cut(model, word)
    prefixes = {word[:end] for word in words for end in range(1, len(word) + 1)}
    assert len(trie.scores) == len(prefixes) + 1
