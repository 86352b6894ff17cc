"""Tests that incremental jobs apply each batch exactly once despite crashes and replays."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import functions as F

from cupel import TableRules
from cupel.incremental.bronze import merge_into_bronze, get_merge_outcomes
from cupel.incremental.changes import apply_change_set, compute_change_set
from cupel.incremental.current import correct_daily_revenue
from cupel.incremental.held_items import OrphanItemBuffer
from cupel.incremental.history import Scd2History
from cupel.incremental.totals import DailyRevenue, RunningTotals
from cupel.sources.keyed import SIGN, KeyedTable
from tests.comparing import assert_same_rows
from tests.failures import run_with_crashes

NOW = datetime(2025, 1, 1)
NAN = float("nan")


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def merge_with_crashes_and_replay(
    merge: Callable[..., object], *batches: object
) -> None:
    """Merge each batch with a simulated crash at every write, then replay all batches."""
    steps = [partial(merge, f"d{i}", batch) for i, batch in enumerate(batches)]
    for step in steps:
        run_with_crashes(step)
    for step in steps:
        step()


def test_bronze_keeps_first_versions_and_quarantines_each_reject_once(warehouse, table):
    schema = "arrival_no int, id int"
    bronze = warehouse.bronze
    merge = partial(merge_into_bronze, bronze, "t", TableRules("id"), run_at=NOW)
    merge_with_crashes_and_replay(
        merge, table(schema, (6, 1), (5, 1), (7, None)), table(schema, (1, 1), (2, 2))
    )
    assert_same_rows(
        get_merge_outcomes(bronze, "t", "id"),
        [
            (5, 1, "d0", "inserted"),
            (6, 1, "d0", "repeated"),
            (7, None, "d0", "null_ids"),
            (1, 1, "d1", "already_stored"),
            (2, 2, "d1", "inserted"),
        ],
    )


def test_bronze_merges_on_business_key_with_missing_values(warehouse, table):
    schema = "id int, key double, arrival_no int"
    bronze = warehouse.bronze
    batches = [(None, 1.0, 0), (1, NAN, 1)], [(2, 1.0, 2), (3, None, 3)]
    for batch_id, rows in zip("ab", batches):
        merge_into_bronze(
            bronze, "t", TableRules("id", ["key"]), batch_id, table(schema, *rows), NOW
        )
    assert_same_rows(bronze.read("t"), [(1, NAN, 1), (2, 1.0, 2)])
    rejected = bronze.quarantine.read().select("id", "quarantine_reason")
    assert_same_rows(
        rejected, [(None, "NULL value in id"), (3, "DUPLICATE on ['key']")]
    )


def test_moved_or_retracted_orders_rewrite_only_affected_days(warehouse, table):
    schema = (
        "arrival_no int, order_id int, customer_id int, order_date timestamp_ntz,"
        " total_amount int, updated_at timestamp_ntz"
    )
    initial = [(n, n, 1, day(n), 10 * n, day(9)) for n in (1, 2, 3)] + [
        (4, None, 1, None, 1, None)
    ]
    moved = (5, 1, 1, day(4), None, day(10))
    retracted = (6, 2, 99, day(2), 20, day(10))
    stale = (7, 3, 1, day(5), 50, day(8))
    current = warehouse.layer("current")
    mart = DailyRevenue(warehouse.gold, "daily")
    merge = partial(
        correct_daily_revenue, current, mart, table("customer_id int", 1), run_at=NOW
    )
    merge_with_crashes_and_replay(
        merge, table(schema, *initial), table(schema, moved, retracted, stale)
    )
    expected = [(date(2024, 1, 3), 1, 30, 30.0), (date(2024, 1, 4), 1, None, None)]
    assert_same_rows(mart.read(), expected)
    changed_days = mart.totals.table.changes("d1").select(F.day("order_day"), SIGN)
    assert_same_rows(changed_days, [(1, -1), (2, -1), (4, 1)])
    assert current.quarantine.read().count() == 1


def test_total_is_null_after_last_value_is_retracted_across_compaction(
    spark, tmp_path, table
):
    target = KeyedTable(spark, str(tmp_path / "totals"), ["key"], fold_after=2)
    totals = RunningTotals(target, "rows", {"total": "value"})
    batches = [
        [("a", 5, 1), ("a", None, 1), (None, 1, 1)],
        [("b", 2, 1), (None, 2, 1)],
        [("b", 3, 1)],
        [("a", 5, -1), ("b", 2, -1), ("b", 3, -1), (None, 4, 1)],
    ]
    for batch_id, rows in enumerate(batches):
        totals.add(str(batch_id), table(f"key string, value int, {SIGN} int", *rows))
    assert_same_rows(target.read().drop("total_values"), [("a", 1, None), (None, 3, 7)])


def test_late_arriving_row_splits_scd2_version(warehouse, table):
    schema = "arrival_no int, id int, city string, updated_at timestamp_ntz"
    initial_batch = table(
        schema, (1, 1, "A", day(1)), (2, 1, "A", day(5)), (3, 2, None, day(1))
    )
    late_batch = table(
        schema, (4, 1, "B", day(3)), (5, 1, "C", None), (6, 2, None, day(2))
    )
    history = Scd2History(warehouse.layer("history"), "t", "id", ["city"])
    merge_with_crashes_and_replay(
        partial(history.merge, run_at=NOW), initial_batch, late_batch
    )
    assert_same_rows(
        history.versions.read(),
        [
            (1, 1, "A", day(1), day(3), False),
            (1, 2, "B", day(3), day(5), False),
            (1, 3, "A", day(5), None, True),
            (2, 1, None, day(1), None, True),
        ],
    )
    assert_same_rows(history.layer.quarantine.read().select("arrival_no"), [(5,)])


def test_orphan_item_is_released_to_silver_once_when_order_arrives(warehouse, table):
    orders = partial(table, "arrival_no int, order_id int")
    items = partial(
        table, "arrival_no int, order_item_id int, order_id int, product_id int"
    )
    buffer = OrphanItemBuffer(warehouse)
    merge_with_crashes_and_replay(
        lambda batch_id, batch_dfs: buffer.merge(batch_id, *batch_dfs, NOW),
        (
            orders((1, 1)),
            items((1, 10, 1, 5), (2, 20, 2, 5), (3, 30, 3, 5), (4, 40, 2, None)),
        ),
        (orders((2, 2)), items((5, 30, 1, 5))),
    )
    assert_same_rows(buffer.released.read().select("order_item_id"), [(10,), (20,)])
    assert_same_rows(buffer.held.read().select("order_item_id"), [(30,)])
    for layer, item_id in (warehouse.bronze, 30), (warehouse.silver, 40):
        assert_same_rows(layer.quarantine.read().select("order_item_id"), [(item_id,)])
    buffer_history = buffer.ever_held().select(
        "order_item_id", "delivered_in", "released_in"
    )
    assert_same_rows(buffer_history, [(20, "d0", "d1"), (30, "d0", None)])


def test_applying_change_set_reproduces_new_snapshot(warehouse, table):
    old = table("id int, value string", (1, None), (2, "a"), (3, "gone"), (4, None))
    new = table("id int, value string", (1, None), (2, "A"), (4, ""), (5, None))
    changes = compute_change_set(old, new, ["id"])
    expected_changes = [(2, "update"), (3, "delete"), (4, "update"), (5, "insert")]
    assert_same_rows(changes.select("id", "change_type"), expected_changes)
    target = warehouse.gold.keyed_table("t", ["id"])
    target.replace("old", old)
    merge_with_crashes_and_replay(partial(apply_change_set, target), changes)
    assert_same_rows(target.read(), new)
