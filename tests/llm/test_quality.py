"""Tests for the quality classifier (held-out labels) and factorization machine (explicit pairwise sums)."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from cupel.llm import queries
from cupel.llm.factorization import FactorizationMachine, SparseRows, Training
from cupel.llm.quality import QualityClassifier
from cupel.llm.recipe import is_held_out, read_table
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, random_text

DOCUMENTS = "doc_id long, text string, stars int, site string"
LABELS = "doc_id long, quality int"
SHORT_TRAINING = Training(steps=40)


def test_predicts_held_out_labels(spark, medium_shop, sample_rows):
    labels = dict(sample_rows("labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, medium_shop).collect()
    assert len(rows) == len(sample_rows("documents", "doc_id"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label in 0, 1:
        held_out = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert (
            np.mean([row.predicted == label for row in held_out]) >= (0.7, 0.95)[label]
        )


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, small_shop, tmp_path
):
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    blank_metadata = {"lang": lit(""), "source": lit("")}
    overrides = {"labels": {"quality": flipped_label}, "documents": blank_metadata}
    for table_name, columns in overrides.items():
        modified_df = (
            read_table(spark, small_shop, table_name)
            .withColumns(columns)
            .repartition(3)
        )
        modified_df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert_same_rows(
        *(
            queries.quality_scores(spark, data_dir)
            for data_dir in (small_shop, tmp_path)
        )
    )


def test_edge_case_rows_and_labels(cluttered):
    docs = [
        (n, random_text(40, n) if n % 2 else "BUY!! " * 40, n, "a") for n in range(40)
    ]
    docs += [(*row, None, None) for row in EDGE_CASE_DOCUMENTS]
    docs += [
        (50, random_text(2_000, 50), 1, "b"),
        (51, random_text(2_000, 50) + " BUY!!" * 300_000, 1, "b"),
    ]
    labels = [(n, n % 2) for n in range(30)] * 2
    labels += [
        (None, 1),
        (31, None),
        (32, 7),
        (33, 0),
        (33, 1),
        (9001, 0),
        (9005, 1),
        (777, 0),
    ]
    model = QualityClassifier.fit(
        cluttered(DOCUMENTS, *docs),
        cluttered(LABELS, *labels),
        ["stars", "site"],
        training=SHORT_TRAINING,
    )
    rows = model.score(cluttered(DOCUMENTS, *docs)).collect()
    assert len(rows) == len(docs) and all(0 <= row.score <= 1 for row in rows)
    predictions = {row.doc_id: row.predicted for row in rows}
    assert [predictions[n] for n in [*range(40), 50, 51]] == [0, 1] * 20 + [1, 0]


def test_training_uses_every_shard_of_labelled_rows(table):
    docs = table("doc_id long, text string", *((n, f"word{n}") for n in range(50)))
    labels = table(LABELS, *((n, n % 2) for n in range(100)))
    model = QualityClassifier.fit(docs, labels, training=Training(shard_entries=300))
    assert_same_rows(
        model.score(docs, 0.5).drop("score"), [(n, n % 2) for n in range(50)]
    )


def test_empty_inputs(documents, table):
    model = QualityClassifier.fit(documents([]), table(LABELS))
    assert model.score(documents([])).collect() == []
    assert_same_rows(model.score(documents([(1, "a")]), threshold=0.5), [(1, 0.5, 1)])


def test_linear_time_scores_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.2, rng.normal(size=9), rng.normal(size=(3, 9)) / 2)
    features = np.array([0, 2, 3, 7, 8])
    values = rng.normal(size=5)
    logit = 0.2 + model.weights[features] @ values
    for (a, x), (b, y) in combinations(zip(features, values), 2):
        logit += model.factors[:, a] @ model.factors[:, b] * x * y
    actual = model.probabilities(SparseRows(np.array([0, 5]), features, values))
    assert actual == pytest.approx([1 / (1 + np.exp(-logit))])


def test_factorization_machine_learns_xor_across_shards(table):
    feature_pairs = [[0, 2], [0, 3], [1, 2], [1, 3]]
    xor_labels = [0, 1, 1, 0]
    examples = table(
        "draw long, label int, features array<int>, values array<float>",
        *((n, xor_labels[n % 4], feature_pairs[n % 4], [1.0, 1.0]) for n in range(36)),
    )
    model = FactorizationMachine.fit(examples, 4, Training(shard_entries=24))
    rows = SparseRows(np.arange(0, 9, 2), np.ravel(feature_pairs), np.ones(8))
    assert model.probabilities(rows) == pytest.approx(xor_labels, abs=0.1)
