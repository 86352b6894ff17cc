"""Tests for word hashing and duplicate detection across slices, tasks and buckets."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cupel.llm import recurrence
from cupel.llm.recurrence import HashedPieces, find_duplicate_pieces
from cupel.llm.words import Words, mix64, enumerate_groups, hash_sequences
from cupel.llm.workers import SLICE_BYTES
from tests.comparing import assert_same_rows
from tests.llm.brute_force import windows, split_words


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "\0", "é", "12345678", " ", "\n"])).map("".join)
    )
)
def test_word_and_ngram_hashes_match_iff_inputs_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected_words = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    for size in 1, 3:
        ngrams = windows(expected_words, size)
        starts = np.arange(len(ngrams))
        hashes = hash_sequences(words.hashes(), starts, starts + size)
        assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_finds_duplicate_words_and_spreads_hot_key_across_partitions(
    table, monkeypatch
):
    monkeypatch.setattr(recurrence, "BUCKET_PIECES", 1_000)
    rng = random.Random(0)
    padding = " " * (SLICE_BYTES // 10)
    texts = [
        " hot ".join(str(rng.randrange(10**5)) for _ in range(500)) for _ in range(60)
    ]
    docs = table(
        "doc_id long, text string",
        *((n, text + padding) for n, text in enumerate(texts)),
    )

    def hash_words(batch: pa.RecordBatch) -> HashedPieces:
        words = Words.of(batch["text"])
        doc_ids = batch.select(["doc_id"]).take(enumerate_groups(words.counts)[0])
        return HashedPieces(words.hashes(), doc_ids, checks=mix64(words.hashes()))

    actual = find_duplicate_pieces(
        docs.repartition(2),
        hash_words,
        docs.select("doc_id").schema,
        60_000,
        precise=True,
    )
    rows = actual.selectExpr("doc_id", "spark_partition_id() AS task").collect()
    counts = Counter(word for text in texts for word in text.split())
    expected = [
        (n,)
        for n, text in enumerate(texts)
        for word in text.split()
        if counts[word] > 1
    ]
    assert_same_rows([row[:1] for row in rows], expected)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4
