"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cupel.llm import embedding_dedup, queries
from cupel.llm.embedding_dedup import HyperplaneLsh, find_near_duplicate_vectors
from tests.comparing import assert_same_rows
from tests.llm.brute_force import cosine_components

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def test_sample_vectors_match_brute_force(spark, medium_shop, sample_rows):
    expected = cosine_components(
        sample_rows("embeddings", "vec_id", "embedding", "label")
    )
    assert_same_rows(queries.embedding_near_duplicates(spark, medium_shop), expected)


def test_edge_case_rows(cluttered):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *(
            (vec_id, vector, 1)
            for vec_id, vector in enumerate(invalid_vectors * 2, 100)
        ),
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [5.0, 0.1], 1),
        (None, [1.0, 0.05], 1),
        (3, [1.0, 0.0], 2),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0, 0.0], 1),
        (7, [-1.0, -0.0], 1),
        (8, [-1.0, 0.0], 1),
        (None, None, None),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(cluttered(VECTORS_SCHEMA, *rows)),
        cosine_components(rows),
    )


@pytest.mark.parametrize("balls", [0, 512])
def test_skewed_buckets_count_each_edge_once(cluttered, monkeypatch, balls):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 40)
    monkeypatch.setattr(embedding_dedup, "MAX_BALLS", balls)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))[[0] * 200 + [1] * 100 + list(range(30)) * 5]
    vectors = centres + rng.normal(size=centres.shape) * rng.uniform(0, 0.45, (450, 1))
    vectors[:40] = vectors[0]
    rows = [
        (int(n), vector.tolist(), 1) for n, vector in zip(rng.permutation(450), vectors)
    ]
    actual = find_near_duplicate_vectors(
        cluttered(VECTORS_SCHEMA, *rows), miss_rate=1e-7
    )
    assert_same_rows(actual, cosine_components(rows))


def test_high_recall_just_above_threshold_and_no_matches_just_below(cluttered):
    rng, rows = np.random.default_rng(1), []
    for pair_id in range(2000):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        cosine = 0.93 + (1e-9 if pair_id % 2 else -1e-9)
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair_id, base.tolist(), 0),
            (2 * pair_id + 1, rotated.tolist(), 0),
        ]
    duplicates = (
        find_near_duplicate_vectors(cluttered(VECTORS_SCHEMA, *rows))
        .filter("NOT kept")
        .collect()
    )
    assert all(row.vec_id // 2 % 2 for row in duplicates)
    assert len(duplicates) >= 0.99 * 1000


def test_larger_inputs_use_more_hash_bits_at_same_miss_rate():
    small, large = (
        HyperplaneLsh.sized(num_rows, 0.93, 0.001, 0) for num_rows in (10**3, 10**9)
    )
    assert 10**9 / 2**large.bits <= embedding_dedup.BUCKET_ROWS
    for lsh in small, large:
        assert (1 - (1 - math.acos(0.93) / math.pi) ** lsh.bits) ** lsh.count <= 0.001


def test_hamming_prefilter_keeps_pairs_at_threshold_and_rejects_unrelated_pairs():
    max_distance = HyperplaneLsh.sized(10**6, 0.93, 0.001, 0).max_flips
    rng = np.random.default_rng(2)
    similar_distances, unrelated_distances = (
        rng.binomial(embedding_dedup.SCREEN_BITS, math.acos(cosine) / math.pi, 100_000)
        for cosine in (0.93, 0.3)
    )
    assert (similar_distances > max_distance).sum() <= 1
    assert (unrelated_distances <= max_distance).sum() <= 1


def test_sketches_longer_than_prefilter_match_brute_force(cluttered, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MIN_BITS", 13)
    monkeypatch.setattr(embedding_dedup, "TABLES_PER_PASS", 40)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 24)).repeat(4, axis=0) + rng.normal(
        0, 0.27, (240, 24)
    )
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    actual = find_near_duplicate_vectors(
        cluttered(VECTORS_SCHEMA, *rows), miss_rate=1e-7
    )
    assert_same_rows(actual, cosine_components(rows))


def test_empty_input_returns_no_rows(cluttered):
    assert find_near_duplicate_vectors(cluttered(VECTORS_SCHEMA)).collect() == []
