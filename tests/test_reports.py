"""Tests for the reports on small datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from cupel.analytics import queries as analytics
from cupel.audits import queries as audits
from tests.awkward_shop import write_shop
from tests.comparing import assert_same_rows

ORDER = "order_id", "customer_id", "order_date", "total_amount"
BUYERS = ("customer_id",), [(customer_id,) for customer_id in range(1, 5)]


def day(month: int, day_of_month: int = 1) -> datetime:
    return datetime(2024, month, day_of_month)


@pytest.fixture
def shop(tmp_path):
    """Return a dataset writer that takes (columns, rows) per table, with rows in arrival order."""

    def build_record(arrival_no: int, columns: tuple, row: tuple) -> dict:
        values = {
            "arrival_no": arrival_no,
            "landed_at": day(12),
            **dict(zip(columns, row)),
        }
        decimal_cols = (
            name for name in ("total_amount", "price") if values.get(name) is not None
        )
        return values | {name: Decimal(values[name]) for name in decimal_cols}

    def write_tables(**tables: tuple[tuple, list[tuple]]) -> str:
        records = {
            table: [
                build_record(arrival_no, columns, row)
                for arrival_no, row in enumerate(rows)
            ]
            for table, (columns, rows) in tables.items()
        }
        return write_shop(tmp_path, records)

    return write_tables


def test_revenue_bridge_reconciles_and_reports_no_churn_in_open_month(spark, shop):
    monthly_spend = {
        1: [10, 15, 4],
        2: [20, 5, None],
        3: [30, None, 7],
        4: [None, 40, 41],
    }
    orders = [
        (10 * customer_id + month, customer_id, day(month), amount)
        for customer_id, amounts in monthly_spend.items()
        for month, amount in enumerate(amounts, 1)
        if amount
    ]
    data_dir = shop(customers=BUYERS, orders=(ORDER, orders))
    assert_same_rows(
        analytics.revenue_bridge(spark, data_dir, day(3, 2)),
        [
            (date(2024, 1, 1), False, 0, 60, 0, 0, 0, 0, 0, 60),
            (date(2024, 2, 1), False, 60, 40, 0, 5, -15, -30, 0, 60),
            (date(2024, 3, 1), True, 60, 0, 7, 1, 0, 0, -16, 52),
        ],
    )


def test_backlog_transitions_are_never_dated_after_landing_or_run_time(spark, shop):
    versions = [
        (1, "pending", day(1, 1), day(1, 2)),
        (2, " Pending", day(1, 1), day(1, 2)),
        (1, "shipped", datetime(2028, 1, 1), day(1, 5)),
        (2, "shipped", day(1, 6), day(2, 1)),
        (3, "pending", None, day(1, 2)),
    ]
    data_dir = shop(
        orders=(("order_id", "status", "updated_at", "landed_at"), versions)
    )
    assert_same_rows(
        analytics.order_backlog(spark, data_dir, day(1, 31)),
        [
            ("pending", date(2024, 1, 1), 2, 0, 2),
            ("pending", date(2024, 1, 5), 0, 1, 1),
            ("shipped", date(2024, 1, 5), 1, 0, 1),
        ],
    )


def test_stockout_lasts_until_restock_or_run_time(spark, shop):
    stock = [(1, 5), (2, 0), (3, -1), (4, None), (5, 8), (8, 0), (20, 9)]
    versions = [(1, day(1, day_of_month), quantity) for day_of_month, quantity in stock]
    data_dir = shop(products=(("product_id", "updated_at", "stock_qty"), versions))
    assert_same_rows(
        analytics.stockout_periods(spark, data_dir, day(1, 10)),
        [(1, day(1, 2), day(1, 5), 3.0), (1, day(1, 8), None, 2.0)],
    )


def test_revenue_is_attributed_to_customer_country_at_order_time(spark, shop):
    history = ("customer_id", "country", "updated_at"), [
        (1, "FR", day(1, 20)),
        (1, "DE", day(1, 5)),
    ]
    orders = [(n, 1, day(1, n), n) for n in (1, 5, 19, 20)]
    data_dir = shop(customers=history, orders=(ORDER, orders))
    month = date(2024, 1, 1)
    assert_same_rows(
        analytics.country_revenue_at_order_time(spark, data_dir),
        [(month, None, 1, 1), (month, "DE", 2, 24), (month, "FR", 1, 20)],
    )


def test_id_gaps_are_detected_across_block_boundaries(spark, shop):
    ids = [(order_id,) for order_id in (1, 2, 2, None, 5, 4095, 4096, 9000)]
    assert_same_rows(
        audits.id_gaps(spark, shop(customers=BUYERS, orders=(("order_id",), ids))),
        [("orders", 3, 4, 2), ("orders", 6, 4094, 4089), ("orders", 4097, 8999, 4903)],
    )


def test_rejects_are_recoverable_only_if_latest_version_is_valid(spark, shop):
    prices = {1: [0, 5], 2: [0, 5, 0], 3: [5, 0], 4: [0]}
    versions = [
        (product_id, "kiln", price, day(month))
        for product_id, history in prices.items()
        for month, price in enumerate(history, 1)
    ]
    data_dir = shop(
        products=(("product_id", "product_name", "price", "updated_at"), versions)
    )
    assert_same_rows(
        audits.recoverable_rejects(spark, data_dir),
        [("products", 1, "Non-positive value in ['price']", 0, 1)],
    )


def test_dry_run_reports_rows_rejected_by_stricter_rules(spark, shop):
    orders = [
        (1, 1, day(1), 10),
        (2, 1, None, 20),
        (3, 1, day(1), -3),
        (4, 99, day(1), 0),
    ]
    assert_same_rows(
        audits.rule_change_impact(
            spark, shop(customers=BUYERS, orders=(ORDER, orders))
        ),
        [
            ("orders", None, None, 1, 10),
            ("orders", None, "required", 1, 20),
            ("orders", None, "positive", 1, -3),
            ("orders", "parent", "positive", 1, 0),
        ],
    )
