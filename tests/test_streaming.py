"""Streams recover from a crash at any write, and micro-batch boundaries do not affect results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from cupel.shop import RULES, SCHEMAS
from cupel.streaming.layers import feed_silver
from cupel.streaming.marts import LiveDailyRevenue, LiveOrderStatus, LiveProductSales
from cupel.streaming.matching import ItemMatcher
from cupel.streaming.monitoring import DefectMonitor
from tests.comparing import assert_same_rows
from tests.failures import run_with_crashes

NOW = datetime(2025, 1, 1)
TEN = Decimal("10.00")


def day(offset: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(offset)


def run_stream_with_crashes(start_query: Callable[[], StreamingQuery]) -> None:
    run_with_crashes(lambda: start_query().awaitTermination())


@pytest.fixture
def land(warehouse):
    """Return a helper that lands one file with increasing ``arrival_no``, plus a zero-byte file."""
    counter = count()

    def write_batch(table_name: str, *rows: dict) -> None:
        batch_dir = Path(warehouse.landing.folder(table_name), f"drop-{next(counter)}")
        batch_dir.mkdir(parents=True)
        records = [
            {"arrival_no": next(counter), "landed_at": day(0), **row} for row in rows
        ]
        arrow_table = pa.Table.from_pylist(
            records, to_arrow_schema(SCHEMAS[table_name])
        )
        pq.write_table(arrow_table, batch_dir / "_upload")
        (batch_dir / "_upload").rename(batch_dir / "rows.parquet")
        (batch_dir / "empty.parquet").touch()

    return write_batch


@pytest.fixture
def landed(warehouse):
    return lambda table_name: warehouse.landing.scan(table_name, SCHEMAS[table_name])


def test_each_order_is_routed_to_silver_or_one_quarantine_table(
    warehouse, land, landed
):
    stream_args = "orders", SCHEMAS["orders"], RULES["orders"], landed
    start_query = partial(feed_silver, warehouse, *stream_args, run_at=NOW)
    land("customers", {"customer_id": 1})
    land(
        "orders",
        {"order_id": 1, "customer_id": 1},
        {"order_id": 2, "customer_id": 2},
        {},
    )
    run_stream_with_crashes(start_query)
    land("customers", {"customer_id": 2})
    land("orders", {"order_id": 2, "customer_id": 1}, {"order_id": 3, "customer_id": 2})
    run_stream_with_crashes(start_query)
    assert_same_rows(warehouse.silver.read("orders").select("order_id"), [(1,), (3,)])
    for layer, expected in [
        (
            warehouse.bronze,
            [(None, "NULL value in order_id"), (2, "DUPLICATE on ['order_id']")],
        ),
        (warehouse.silver, [(2, "customer_id not found in customer_id")]),
    ]:
        assert_same_rows(
            layer.quarantine.read().select("order_id", "quarantine_reason"), expected
        )


def test_daily_revenue_includes_late_orders_and_excludes_duplicates(
    warehouse, land, landed
):
    mart = LiveDailyRevenue(warehouse)
    order = {"customer_id": 1, "total_amount": TEN}
    land("customers", {"customer_id": 1})
    for batch in [(1, day(0)), (2, day(300))], [(1, day(1)), (3, day(0))]:
        land("orders", *({**order, "order_id": n, "order_date": ts} for n, ts in batch))
        run_stream_with_crashes(partial(mart.start, landed, NOW))
    expected = [(day(0).date(), 2, 2 * TEN, 10.0), (day(300).date(), 1, TEN, 10.0)]
    assert_same_rows(mart.read(), expected)


def test_product_sales_count_each_valid_item_once(warehouse, land, landed, table):
    mart = LiveProductSales(warehouse)
    item = {"product_id": 1, "quantity": 2, "line_total": TEN}
    land("orders", {"order_id": 1})
    for batch in [(1, 1), (2, 99)], [(1, 1), (2, 1), (3, 1)]:
        land(
            "order_items",
            *({**item, "order_item_id": pk, "order_id": fk} for pk, fk in batch),
        )
        run_stream_with_crashes(partial(mart.start, landed))
    products = table("product_id long, product_name string", (1, "kiln"), (2, "tongs"))
    assert_same_rows(
        mart.read(products), [(1, "kiln", 2, 4, 2 * TEN), (2, "tongs", 0, None, None)]
    )


def test_status_is_removed_when_it_has_no_orders(warehouse, land):
    mart = LiveOrderStatus(warehouse)
    for updated_day, status in (1, "pending"), (3, "delivered"), (2, "shipped"):
        land(
            "orders", {"order_id": 1, "status": status, "updated_at": day(updated_day)}
        )
        run_stream_with_crashes(mart.start)
    assert_same_rows(mart.read(), [("delivered", 1, None)])


def test_running_stream_picks_up_parent_rows_landed_after_start(
    warehouse, land, landed
):
    mart = LiveDailyRevenue(warehouse)
    query = mart.start(landed, NOW, every="100 milliseconds")
    try:
        for n in 1, 2:
            land("customers", {"customer_id": n})
            land("orders", {"order_id": n, "customer_id": n})
            query.processAllAvailable()
            assert_same_rows(mart.read(), [(None, n, None, None)])
    finally:
        query.stop()


def test_late_item_is_counted_in_its_event_time_windows(warehouse, land):
    monitor = DefectMonitor(warehouse)
    valid = {"order_item_id": 1, "order_id": 1, "product_id": 1}
    land("order_items", valid, {**valid, "updated_at": day(5000)})
    run_stream_with_crashes(monitor.start)
    land("order_items", {"quantity": 0, "updated_at": day(6)})
    run_stream_with_crashes(monitor.start)
    windows = {row.window_start: row[1:] for row in monitor.read().collect()}
    assert len(windows) == 20
    assert windows[date(2024, 1, 1)] == (2, 1, 1, 0.5)


def test_matcher_buffers_items_for_late_arriving_orders(warehouse, land):
    matcher = ItemMatcher(warehouse)

    def make_item(item_id: int, landed_day: int) -> dict:
        return {
            "order_item_id": item_id,
            "order_id": item_id,
            "landed_at": day(landed_day),
        }

    land("order_items", make_item(1, 0), make_item(2, 0), make_item(3, 50))
    run_stream_with_crashes(matcher.start)
    assert matcher.matches.read().isEmpty()
    land(
        "orders",
        *({"order_id": n, "landed_at": day(d)} for n, d in [(1, 10), (2, 11), (3, 40)]),
    )
    land("order_items", make_item(1, 60), make_item(4, 60))
    run_stream_with_crashes(matcher.start)
    assert matcher.matches.read().count() == 2
    run_with_crashes(matcher.close)
    matches_df = matcher.matches.read().select("order_item_id", "matched")
    assert_same_rows(matches_df, [(1, True), (2, False), (3, True), (4, False)])
