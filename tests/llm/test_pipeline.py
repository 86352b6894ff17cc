"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cupel.llm.recipe import DOCUMENT_COLUMNS, read_table
from cupel.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_DOCUMENTS

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_transforms_previous_stage_output(spark, medium_shop, sample_rows):
    docs = read_table(spark, medium_shop, "documents")
    schema, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, medium_shop))
        assert docs.dtypes == schema
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    filtered, deduplicated, decontaminated, redacted = stage_outputs

    labels = sample_rows("labels", "doc_id", "quality")
    assert sum((doc_id in filtered) == label for doc_id, label in labels) > 0.93 * len(
        labels
    )
    components = brute_force.jaccard_components(list(filtered.items()))
    assert (
        deduplicated
        == {min_id: filtered[min_id] for *_, min_id in components}
        != filtered
    )
    benchmark_items = sample_rows("benchmark", "item_id", "text")
    overlaps = brute_force.contamination(list(deduplicated.items()), benchmark_items)
    assert (
        decontaminated
        == {row[0]: deduplicated[row[0]] for row in overlaps if not row[-1]}
        != deduplicated
    )
    assert redacted.keys() == decontaminated.keys()
    for doc_id, text in decontaminated.items():
        has_pii = bool(brute_force.pattern_spans(text)) or 'token = "' in text
        assert (redacted[doc_id] != text) == has_pii
        assert not brute_force.pattern_spans(redacted[doc_id])
    assert docs.filter("n_chars != length(text)").isEmpty()

    packed = corpus_pipeline.run(spark, medium_shop)
    assert_same_rows(packed, corpus_pipeline.pack_sequences(spark, docs, medium_shop))
    assert {row.doc_id for row in packed.collect()} == redacted.keys()


def test_cli_writes_full_sequences(spark, small_shop, tmp_path):
    corpus_pipeline.main([small_shop, f"{tmp_path}/sequences"])
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert all(
        len(row.ids) == 4 * 2048 or row.n_tokens.bit_count() == 1 for row in sequences
    )
    assert sum(row.n_tokens for row in sequences) > 0.97 * 2048 * len(sequences)


@pytest.mark.parametrize("name", STAGES)
def test_edge_case_rows_and_empty_input(spark, small_shop, cluttered, name):
    rows = [(*row, None, None, None) for row in EDGE_CASE_DOCUMENTS]
    actual = STAGES[name](spark, cluttered(DOCUMENTS_SCHEMA, *rows), small_shop)
    if name == "packing":
        assert_same_rows(
            actual.filter("start = 0").select("doc_id"), [row[:1] for row in rows]
        )
    elif name == "quality":
        assert tuple(actual.columns) == DOCUMENT_COLUMNS and set(
            actual.collect()
        ) <= set(rows)
    else:
        duplicate_row = (
            (None, "no id at all", None, None, None)
            if name == "near_duplicates"
            else None
        )
        assert_same_rows(actual, [row for row in rows if row != duplicate_row])
    assert STAGES[name](spark, cluttered(DOCUMENTS_SCHEMA), small_shop).collect() == []
