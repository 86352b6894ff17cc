"""Tests for building the bronze, silver and gold layers, individually and end to end."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, when

from cupel import Shop, TableRules, Warehouse, build_bronze, build_gold, build_silver
from cupel.plans import marts, queries
from cupel.plans.order_lines import (
    order_line_table,
    rebuild_order_lines,
    rebuild_order_month,
)
from cupel.sources.tables import TableNotFoundError
from tests.comparing import assert_same_rows

FIRST = datetime(2024, 7, 1)
SECOND = datetime(2025, 1, 1)

RULES = {
    "parents": TableRules("id", positive_fields=["price"]),
    "children": {"id_column": "n", "fk_column": "id", "ref_table": "parents"},
}


def test_bronze_overwrites_tables_and_retains_quarantine_history(warehouse, table):
    landing = warehouse.landing
    bronze = warehouse.bronze
    landing.land("parents", "one", table("id int, price int", (1, 5), (None, 6)))
    landing.land("children", "one", table("n int, id int"))
    build_bronze(landing, bronze, RULES, FIRST)
    landing.land(
        "parents", "two", table("id int, price int, new int", (1, 7, 0), (2, 8, 0))
    )
    for _ in range(2):
        counts = build_bronze(landing, bronze, RULES, SECOND).row_counts()
    assert_same_rows(bronze.read("parents"), [(1, 5, None), (2, 8, 0)])
    rejects = bronze.quarantine.read().select("price", "new", "quarantined_at")
    assert_same_rows(rejects, [(6, None, FIRST), (6, None, SECOND), (7, 0, SECOND)])
    assert_same_rows(
        counts.drop("layer"), [("parents", 2), ("children", None), ("quarantine", 3)]
    )


def test_silver_checks_foreign_keys_against_bronze_and_resets_quarantine(
    warehouse, table
):
    bronze = warehouse.bronze
    silver = warehouse.silver
    bronze.table("parents").replace("one", table("id int, price int", (1, -5)))
    bronze.table("children").replace("one", table("n int, id int", (10, 1), (20, 2)))
    counts = build_silver(bronze, silver, RULES, FIRST).row_counts()
    assert_same_rows(silver.read("children"), [(10, 1)])
    assert_same_rows(
        counts.drop("layer"), [("parents", 0), ("children", 1), ("quarantine", 2)]
    )
    bronze.table("parents").replace("two", table("id int, price int", (1, 5), (2, 5)))
    counts = build_silver(bronze, silver, RULES, SECOND).row_counts()
    assert_same_rows(counts.drop("layer"), [("parents", 2), ("children", 2)])


def test_silver_skips_missing_table_and_dependent_rule(warehouse, table):
    warehouse.bronze.table("children").replace("one", table("n int, id int", (10, 1)))
    counts = build_silver(warehouse.bronze, warehouse.silver, RULES, FIRST).row_counts()
    assert_same_rows(counts, [("silver", "children", 1)])


def test_gold_writes_no_marts_when_silver_table_is_missing(
    spark, warehouse, awkward_shop
):
    warehouse.silver.table("orders").replace(
        "one", Shop(spark, awkward_shop).silver("orders")
    )
    with pytest.raises(TableNotFoundError):
        build_gold(warehouse.silver, warehouse.gold, FIRST)
    assert warehouse.gold.read_existing(marts.MARTS) == {}


def test_marts_accept_double_amounts_and_string_dates(table):
    rows = [(1, "2024-01-01", 1.5), (2, "2024-01-01T23:00:00", None), (3, None, 2.0)]
    orders = table("order_id int, order_date string, total_amount double", *rows)
    expected = [(date(2024, 1, 1), 2, 1.5, 1.5), (None, 1, 2.0, 2.0)]
    assert_same_rows(marts.daily_revenue(orders), expected)


def test_marts_treat_nan_as_null(table):
    nan = float("nan")
    orders = table(
        "order_id int, status string, total_amount double", (1, "a", 3.0), (2, "a", nan)
    )
    assert_same_rows(marts.orders_by_status(orders), [("a", 2, 3.0, 3.0)])
    schema = "order_item_id int, product_id int, quantity double, line_total double"
    items = table(schema, (1, 1, nan, 4.0), (2, 1, 2.0, nan))
    assert_same_rows(marts.sales_per_product(items), [(1, 2, 2.0, 4.0)])


def test_rebuild_order_month_overwrites_only_target_month(
    spark, warehouse, awkward_shop
):
    shop = Shop(spark, awkward_shop)
    month = date(2024, 3, 1)
    before = rebuild_order_lines(shop.silver, warehouse.gold, FIRST)

    def read_amended(name: str):
        return shop.silver(name).withColumn("status", lit("amended"))

    rebuild_order_month(read_amended, warehouse.gold, SECOND, month)
    status = when(col("order_month") == month, "amended").otherwise(col("status"))
    after = order_line_table(warehouse.gold).read(before.schema)
    assert not after.filter("status = 'amended'").isEmpty()
    assert_same_rows(after, before.withColumn("status", status))
