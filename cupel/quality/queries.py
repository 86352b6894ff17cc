"""Named queries that run the data quality checks on the shop's raw tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cupel.quality import checks
from cupel.quality.settings import TableRules
from cupel.quality.verdicts import REASON, ValidationResult
from cupel.shop import PERIOD_END, Shop, union_table_reports

STRICT_PRODUCT_RULES = TableRules(
    required_fields=["product_id", "product_name", "category_id"],
    check_email=True,
    positive_fields=["price", "stock_qty"],
    date_fields=["updated_at"],
    fk_column="category_id",
    ref_table="categories",
)


def null_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw orders, flagging those with a missing id."""
    orders = Shop(spark, data_dir).raw("orders")
    return _report(
        checks.check_null_ids(orders, "order_id", "orders"), "order_id", "customer_id"
    )


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw order items, flagging later duplicates of a product within an order."""
    items = Shop(spark, data_dir).raw("order_items")
    result = checks.check_duplicates(items, ["order_id", "product_id"], "order_items")
    return _report(result, "order_item_id", "order_id", "product_id")


def bronze_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw orders, flagging missing ids and duplicates on customer and order time."""
    orders = Shop(spark, data_dir).raw("orders")
    result = checks.run_bronze_checks(
        orders, "order_id", ["customer_id", "order_date"], "orders"
    )
    return _report(result, "order_id", "customer_id", "order_date")


def required_fields_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw customers, flagging those with a missing name or address field."""
    customers = Shop(spark, data_dir).raw("customers")
    fields = ["first_name", "last_name", "country", "city"]
    return _report(
        checks.check_null_fields(customers, fields, "customers"), "customer_id"
    )


def email_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw customers, flagging those with a missing or malformed email."""
    customers = Shop(spark, data_dir).raw("customers")
    return _report(
        checks.check_email_format(customers, "customers"), "customer_id", "email"
    )


def positive_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw order items, flagging those with a zero or negative quantity or amount."""
    items = Shop(spark, data_dir).raw("order_items")
    fields = ["quantity", "price", "discount", "line_total"]
    result = checks.check_positive_values(items, fields, "order_items")
    return _report(result, "order_item_id", "quantity", "price", "line_total")


def future_dates_check(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Return all raw orders, flagging those with a timestamp after ``run_at``."""
    orders = Shop(spark, data_dir).raw("orders")
    fields = ["order_date", "shipped_at", "updated_at"]
    result = checks.check_no_future_dates(orders, fields, "orders", run_at=run_at)
    return _report(result, "order_id", "order_date", "updated_at")


def referential_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw order items, flagging those with no matching product."""
    shop = Shop(spark, data_dir)
    result = checks.check_referential_integrity(
        shop.raw("order_items"),
        "product_id",
        shop.raw("products"),
        "product_id",
        "order_items",
    )
    return _report(result, "order_item_id", "product_id")


def silver_checks(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Return all raw products, each with the first strict product rule it fails, if any."""
    shop = Shop(spark, data_dir)
    parents = {"categories": shop.raw("categories")}
    result = checks.run_silver_checks(
        shop.raw("products"), "products", STRICT_PRODUCT_RULES, parents, run_at=run_at
    )
    return _report(result, "product_id")


def quarantine_tag(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Return the full raw orders rejected by bronze or silver, with quarantine metadata."""
    return Shop(spark, data_dir, run_at).checked("orders").rejected


def check_metrics(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Return input, rejected and output row counts per table and check."""
    shop = Shop(spark, data_dir, run_at)
    return union_table_reports(spark, lambda table: shop.checked(table).metrics())


def _report(result: ValidationResult, *columns: str) -> DataFrame:
    return result.verdicts.select("arrival_no", *columns, REASON)
