"""Tests that sequence packing round-trips token ids exactly and the planner meets its bound."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cupel.llm import queries
from cupel.llm.cutting_stock import plan_patterns
from cupel.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from cupel.llm.recipe import PACKING_TOKENIZER
from cupel.llm.tokenization import Encoder, resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, random_text

EDGE_CASE_FRAGMENTS = [*" \n\t\r\v.,'!1é\u00a0\u2003\u3000\x85\x1c\x00"]
EDGE_CASE_FRAGMENTS += ["a", "It", "'s", "ll", "<|endoftext|>"]


@cache
def tokenizers(name: str = PACKING_TOKENIZER) -> tuple[Tokenizer, Encoder]:
    return Tokenizer.from_file(resolve_tokenizer_path(name)), Encoder(
        resolve_tokenizer_path(name)
    )


def expected_pieces(docs: list[tuple], capacity: int) -> Iterator[tuple]:
    """Yield the document id, start offset, token ids and document length for each piece."""
    for doc_id, text in docs:
        encoded = tokenizers()[0].encode(text or "", add_special_tokens=False)
        ids = np.array([*encoded.ids, 1], "<u4")
        for start in range(0, len(ids), capacity):
            yield doc_id, start, ids[start : start + capacity], len(ids)


def sequence_sizes(pieces: list, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting that its pieces are contiguous and fit."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert sorted(sizes) == list(range(len(sizes))) and max(sizes.values()) <= capacity
    return list(sizes.values())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
    )
)
def test_cached_encoding_matches_tokenizer(name, texts):
    tokenizer, encoder = tokenizers(name)
    actual = encoder.encode(pa.array(texts, pa.string())).tolist()
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected


def test_sample_corpus_is_packed_losslessly_with_little_padding(
    spark, medium_shop, sample_rows
):
    docs = sample_rows("documents", "doc_id", "text")
    pieces = queries.sequence_packing(spark, medium_shop).collect()
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids), doc_length)
        for doc_id, start, ids, doc_length in expected_pieces(docs, 2048)
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert np.mean(sequence_sizes(pieces, 2048)) > 0.99 * 2048


def test_edge_case_rows_round_trip_through_sequences(documents):
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (1, " a" * 63),
        (2, " a" * 64),
        *[(3, random_text(5, "copy"))] * 200,
    ]
    pieces = tokenize_into_pieces(
        documents(docs), resolve_tokenizer_path(PACKING_TOKENIZER), 1, capacity=64
    )
    packed = pack_pieces(pieces, capacity=64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 7, 64).collect()
    }
    sequence_sizes(packed.collect(), 64)
    tokens = {
        sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for sequence_id, row in sequences.items()
    }
    actual = [
        (
            row.doc_id,
            row.start,
            tokens[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed.collect()
    ]
    expected = [
        (doc_id, start, ids.tolist())
        for doc_id, start, ids, _ in expected_pieces(docs, 64)
    ]
    assert_same_rows(actual, expected)
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        assert tokens[row.sequence_id][row.n_tokens :] == [7] * padding


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(cluttered):
    rows = [(doc_id, 0, 1 + doc_id * 37 % 900) for doc_id in range(400)]
    pieces = cluttered("doc_id long, start long, length long", *rows)
    packed = pack_pieces(pieces)
    assert packed.first().width == "clash"
    assert_same_rows(packed, pack_pieces(pieces.repartition(7)))


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_invalid_piece_length_raises(table, length):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(table("doc_id long, start long, length long", (1, 0, length)))


def test_empty_input_returns_no_rows(documents):
    pieces = tokenize_into_pieces(
        documents([]), resolve_tokenizer_path(PACKING_TOKENIZER), 1
    )
    assert pack_pieces(pieces).collect() == []


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=40)
)
def test_patterns_fit_capacity_and_meet_demand_exactly(counts):
    demand = np.array([0, *counts])
    plan = plan_patterns(demand)
    assert all(pattern @ np.arange(len(demand)) <= len(counts) for pattern, _ in plan)
    assert (sum(pattern * num_bins for pattern, num_bins in plan) == demand).all()


def test_column_generation_solves_first_fit_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 6000, 6000, 6000, 12000
    assert sum(num_bins for _, num_bins in plan_patterns(demand)) == 9000
