"""Tests for PII detection against reference patterns, held-out examples and exact inference.

All names, addresses, numbers and secrets in this module are synthetic.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import queries
from cupel.llm.pii import default_tagger, detect_pii, redact
from cupel.llm.pii_examples import generate_synthetic_examples
from cupel.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from cupel.llm.skip_chain import SkipChainCrf, TokenGraph
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, random_text

TEXT_FRAGMENTS = [*"@.+-( )_a0é٣", "b.c", "a@b.c", "1.2", "255.", "256"]
TEXT_FRAGMENTS += ["4111", "1111 1111 1111", "+49 30"]


def redacted(text: str) -> str:
    return redact(text, default_tagger().spans([text])[0])


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_optimized_patterns_match_reference_patterns(text):
    assert pattern_spans(text) == brute_force.pattern_spans(text)


def test_sample_corpus_has_expected_spans_and_no_false_positives(
    spark, medium_shop, sample_rows
):
    texts = dict(sample_rows("documents", "doc_id", "text"))
    actual = queries.personal_data(spark, medium_shop)
    rows = actual.collect()
    assert len(rows) == len(texts) and "Exchange" not in get_physical_plan(actual)
    for row in rows:
        spans = brute_force.pattern_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            serialized_spans.count(f"{kind}:") for kind in PATTERN_KINDS
        )
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        extra_kinds = [
            span.split(":")[0]
            for span in row.spans[len(serialized_spans) :].split(",")
            if span
        ]
        assert extra_kinds == ["secret"] * texts[row.doc_id].count('token = "')


def test_precision_and_recall_on_held_out_examples():
    texts, true_spans = zip(*generate_synthetic_examples(300, seed=1))
    actual, expected = (
        {
            (text_index, span)
            for text_index, spans in enumerate(spans_per_text)
            for span in spans
        }
        for spans_per_text in (default_tagger().spans(list(texts)), true_spans)
    )
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Please ask Dr. Quill about it.", "Please ask Dr. [NAME] about it."),
        ("Yesterday Maria Okonedo called us.", "Yesterday [NAME] called us."),
        ("Hi, my name is Ingrid Østby.", "Hi, my name is [NAME]."),
        ("We moved to 12 Larch Road in May.", "We moved to [ADDRESS] in May."),
        ("The passport number is X1234567.", "The passport number is [IDENTIFIER]."),
        ("Set password=hunter22 first.", "Set password=[SECRET] first."),
        ("See the GNU General Public License, version 3.", None),
        ("The Battle of Hastings was fought on 14 October 1066.", None),
    ],
)
def test_tagger_generalizes_beyond_training_examples(text, expected):
    assert redacted(text) == (expected or text)


def test_unambiguous_name_propagates_to_distant_mentions():
    mentions = (
        f"{random_text(500, 1)}. Quill left. " * 12
        + "We thank QUILL and like Quill's hat."
    )
    assert redacted(mentions) == mentions
    assert "quill" not in redacted(f"{mentions} Ask Mrs. Quill.").lower()
    separate_texts = ["Ask Mrs. Quill.", mentions, "Ask Mrs.", "Quill"]
    assert default_tagger().spans(separate_texts)[1:] == [[]] * 3


def test_skip_edge_weights_favour_matching_labels():
    weights = default_tagger().field.couplings[1]
    assert all(
        weights[0, 0] + weights[n, n] > weights[0, n] + weights[n, 0]
        for n in range(1, len(weights))
    )


def test_message_passing_is_exact_on_tree_and_approximate_with_cycle():
    rng = np.random.default_rng(0)
    crf = SkipChainCrf(
        *(rng.normal(size=shape).astype("f4") / 2 for shape in [(3, 4), (2, 3, 3)])
    )
    for chain_edges, tolerance in ([[0, 2], [1, 3]], 1e-5), (
        [[0, 1, 2], [1, 2, 3]],
        0.01,
    ):
        graph = TokenGraph(
            np.arange(4)[None], (np.array(chain_edges), np.array([[0], [3]]))
        )
        exact = np.zeros((3, 4))
        for labels in map(np.array, product(range(3), repeat=4)):
            score = crf.weights[labels, range(4)].sum()
            for edge_weights, (src, dst) in zip(crf.couplings, graph.edges):
                score += edge_weights[labels[src], labels[dst]].sum()
            exact[labels, range(4)] += np.exp(score)
        assert crf.marginals(graph) == pytest.approx(
            exact / exact.sum(axis=0), abs=tolerance
        )


def test_edge_case_rows_overlapping_spans_and_long_texts(documents):
    long_text = f"{'9' * 100_000}.1.1.1 {'a' * 300_000} {random_text(200_000, 'long')}"
    pii_cases = [
        (1, "𠮷 a@b.example, +4111 1111 1111 1111", "𠮷 [EMAIL], +[CARD]"),
        (2, "+10.20.30.40 or me@10.0.0.1", "[PHONE] or [EMAIL]"),
        (3, f"{long_text} 10.0.0.1", f"{long_text} [IP]"),
    ]
    actual = detect_pii(
        documents([*EDGE_CASE_DOCUMENTS, *(row[:2] for row in pii_cases)])
    )
    expected = [*EDGE_CASE_DOCUMENTS, *(row[::2] for row in pii_cases)]
    assert_same_rows(actual.select("doc_id", "redacted"), expected)
    assert actual.filter("doc_id = 1").first().spans == [
        ("email", 2, 13),
        ("card", 16, 35),
    ]


@pytest.mark.parametrize("text", ["", ".", "a", "A", "Dr"])
def test_batch_without_candidates_returns_no_spans(text):
    assert default_tagger().spans([text]) == [[]]


def test_empty_input_returns_no_rows(documents):
    assert detect_pii(documents([])).collect() == []
