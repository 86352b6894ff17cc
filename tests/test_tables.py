"""Tests for table storage: replace, append, upsert and crash recovery."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import raise_error

from cupel import Warehouse
from cupel.session import run_concurrently
from cupel.sources import tables
from cupel.sources.keyed import KeyedTable
from cupel.sources.scratch import (
    CHECKPOINT_SETTING,
    Scratch,
    materialize,
    scratch_folder,
)
from cupel.sources.tables import TableNotFoundError
from tests.comparing import assert_same_rows
from tests.failures import run_with_crashes

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def gold(spark, tmp_path):
    """Return a catalog-registered gold layer whose path contains special characters."""
    return Warehouse(
        spark, tmp_path / "it's [a] {lake}, 100%", f"{tmp_path.name}_"
    ).gold


def assert_table_rows(target: tables.Table, expected: list[tuple]) -> None:
    """Assert the table and its view hold the expected rows, then reread with no cached schema."""
    assert_same_rows(target.read(), expected)
    assert_same_rows(target.spark.table(".".join(target.view)), expected)
    with mock.patch.dict(tables._SCHEMA_CACHE, clear=True):
        assert_same_rows(target.read(), expected)


def test_reading_missing_table_raises_unless_schema_is_given(gold, table):
    with pytest.raises(TableNotFoundError):
        gold.read("t")
    assert gold.table("t").read(table("a int").schema).isEmpty()
    assert gold.read_existing(["t"]) == {}


def test_replace_overwrites_rows_and_schema(gold, table):
    target = gold.table("t")
    target.replace("one", table("a int", 1))
    target.replace("two", table("b string, c int", ("x", 2)))
    assert_table_rows(target, [("x", 2)])
    target.replace("three", target.read().limit(0))
    assert_table_rows(target, [])
    assert [path.rsplit("-", 1)[1] for path in target.superseded()] == ["one", "two"]


def test_append_widens_schema_and_is_idempotent_per_run(gold, table):
    target = gold.table("t")
    target.append("run-one", table("a int, b int", (1, 1)))
    target.append("two", table("a int, b int", (2, 2)))
    for _ in range(2):
        target.append("one", table("c int, b string, a double", (3, "x", 0.5)))
    assert_table_rows(target, [(1.0, "1", None), (2.0, "2", None), (0.5, "x", 3)])
    runs_df = target.read_by_run("run").select("b", "run")
    assert_same_rows(runs_df, [("1", "run-one"), ("2", "two"), ("x", "one")])
    assert_same_rows(target.read(before="two"), [(1, 1)])


def test_micro_batches_are_merged_and_compaction_preserves_run_names(
    gold, table, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_EVERY", 3)
    target, expected = gold.table("t"), []
    for batch_id in range(11):
        for stream_name in ["busy"] if batch_id % 5 else ["busy", "quiet"]:
            run_name = f"{tables.stream_batch_name(stream_name, batch_id)}.t"
            append_batch = partial(target.append, run_name, table("a int", batch_id))
            if batch_id == 9:
                run_with_crashes(append_batch)
            append_batch()
            expected.append((batch_id, run_name))
    assert len({Path(path).parent for path in target.read().inputFiles()}) == 6
    assert target.read(before="busy.batch10.t").count() == len(expected) - 2
    for _ in "merged", "folded":
        assert_table_rows(target, [row[:1] for row in expected])
        assert_same_rows(target.read_by_run("run"), expected)
        target.fold()


def test_concurrent_appends_are_all_visible_in_view(spark, gold, table):
    target = gold.table("t")
    run_concurrently(
        spark, (partial(target.append, f"run{n}", table("a int", n)) for n in range(8))
    )
    assert_table_rows(target, [(n,) for n in range(8)])


def test_nested_fields_merge_by_name_and_survive_compaction(gold, table):
    target = gold.table("t")
    target.append(
        "one", table("a struct<x: int>, b struct<`odd name`: int>", ((1,), (5,)))
    )
    target.append("two", table("a struct<y: string, x: int>", (("new", 2),)))
    expected = [(Row(x=1, y=None), (5,)), (Row(x=2, y="new"), None)]
    assert_table_rows(target, expected)
    target.fold()
    assert_table_rows(target, expected)
    assert len(target.superseded()) == 2


def test_failed_write_leaves_table_unchanged(gold, table):
    target = gold.table("t")
    target.replace("one", table("a int", 1))
    with pytest.raises(Exception, match="broken"):
        target.replace("two", target.read().filter(raise_error("broken").isNull()))
    assert_table_rows(target, [(1,)])
    run_with_crashes(lambda: target.append("three", table("a int", 3)))
    assert_table_rows(target, [(1,), (3,)])


@pytest.mark.parametrize("name", ["", "*", "../up", "two words"])
def test_append_rejects_path_unsafe_run_names(gold, table, name):
    with pytest.raises(ValueError, match="run name"):
        gold.table("t").append(name, table("a int", 1))


@pytest.mark.parametrize("fold_after", [1, 2, 32])
def test_upsert_keeps_latest_full_row_per_key(spark, gold, table, fold_after):
    target = KeyedTable(
        spark, f"{gold.path}/t", ["id"], (gold.namespace, "t"), fold_after
    )
    batches = [
        [(1, 5, "a"), (2, None, "b"), (None, 1, "c")],
        [(1, 4, "late"), (2, 1, None), (3, 1, "old"), (3, 2, "d")],
        [(1, 5, "tie"), (None, 2, "e")],
    ]
    for batch_id, rows in [*enumerate(batches), (1, batches[1])]:
        target.upsert(
            str(batch_id),
            table("id int, version int, value string", *rows),
            ["version"],
        )
    assert_table_rows(target, [(1, 5, "a"), (2, 1, None), (3, 2, "d"), (None, 2, "e")])


def test_replace_where_stores_only_changed_rows(gold, table):
    target = gold.keyed_table("t", ["id", "n"])
    schema = "id int, n int, value string"
    target.replace(
        "one", table(schema, (1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (2, 1, "d"))
    )
    target.replace_where(
        "two", table("id int", 1), table(schema, (1, 1, "a"), (1, 2, "B"))
    )
    assert_table_rows(target, [(1, 1, "a"), (1, 2, "B"), (2, 1, "d")])
    assert_same_rows(
        target.changes("two"), [(1, 2, "b", -1), (1, 2, "B", 1), (1, 3, "c", -1)]
    )


def test_replace_month_leaves_other_partitions_unchanged(gold, table):
    target = gold.monthly_table("t", "month")
    schema = "n int, month date"
    target.replace("one", table(schema, (1, JANUARY), (2, FEBRUARY), (3, None)))
    updates_df = table(schema, (10, JANUARY), (20, FEBRUARY), (30, None))
    target.replace_month("two", updates_df, FEBRUARY)
    assert_table_rows(target, [(1, JANUARY), (20, FEBRUARY), (3, None)])
    target.replace_month("two", updates_df, None)
    target.replace_month("three", updates_df.limit(0), FEBRUARY)
    assert_table_rows(target, [(1, JANUARY), (30, None)])
    target.replace("four", updates_df.limit(0))
    assert_table_rows(target, [])
    target.replace_month("five", updates_df, JANUARY)
    target.replace("one", updates_df)
    assert_table_rows(target, [(10, JANUARY)])


def test_latest_load_sets_watermark(warehouse, table):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 6, 1)
    future = datetime(2099, 1, 1)
    saved_rows = [("a", late), ("a", early), ("a", None), ("b", None), ("c", future)]
    warehouse.watermarks.adopt(
        table("table_name string, watermark timestamp_ntz", *saved_rows)
    )
    assert warehouse.watermarks.current() == {"a": late, "c": future}
    for run_at in early, late, early:
        warehouse.watermarks.advance("c", run_at)
    assert warehouse.watermarks.current() == {"a": late, "c": late}


def test_materialize_writes_to_shared_checkpoint_dir(spark, table):
    materialized_df = materialize(table("a int", 1))
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in uri
        for uri in materialized_df.inputFiles()
    )
    assert_same_rows(materialized_df, [(1,)])


def test_scratch_deletes_intermediate_tables_and_keeps_result(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("cupel.sources.scratch._shared_folder", lambda _: str(tmp_path))
    with Scratch() as scratch:
        state_df = scratch.store(table("a int", 1))
        for _ in range(3):
            state_df = scratch.replace(state_df, state_df.selectExpr("a + 1 AS a"))
            assert len(list(tmp_path.iterdir())) == 1
        result_df = scratch.keep(state_df.selectExpr("-a"))
    assert len(list(tmp_path.iterdir())) == 1
    assert_same_rows(result_df, [(-4,)])


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(mock_spark)
