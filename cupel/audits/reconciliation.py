"""Reconcile amounts across tables and layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from cupel.functions.money import MONEY_TOTAL_TYPE, money_sum
from cupel.operators.joins import lookup_join, flag_matches
from cupel.quality.rules import DUPLICATE, NULL_ID
from cupel.quality.verdicts import FAILED_CHECK


def reconcile_orders(check_results: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the row count and revenue of landed orders per ``outcome``.

    Orders are matched against the silver ``customers``. ``reported`` orders appear in every order
    mart; ``no_customer`` orders are missing from the customer mart.
    """
    orders = flag_matches(
        check_results, customers.select("customer_id"), "has_customer"
    )
    mart_outcome = when(col("has_customer"), "reported").otherwise("no_customer")
    return _aggregate_by_outcome(orders, mart_outcome, "total_amount")


def reconcile_items(
    check_results: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the row count and revenue of landed items per ``outcome``.

    Items are matched against the silver ``products`` and ``categories``. ``reported`` items appear
    in both item marts, ``no_category`` items only in the product mart, and ``no_product`` items in
    neither.
    """
    flagged_products = flag_matches(
        products, categories.select("category_id"), "has_category"
    )
    items = lookup_join(
        check_results,
        flagged_products.select("product_id", "has_category"),
        "product_id",
    )
    mart_outcome = (
        when(col("has_category"), "reported")
        .when(~col("has_category"), "no_category")
        .otherwise("no_product")
    )
    return _aggregate_by_outcome(items, mart_outcome, "line_total")


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compare each order's total with the sum of its line items and classify the difference."""
    is_miscalculated = col("line_total") != col("quantity").cast("decimal(19,0)") * col(
        "price"
    )
    line_totals = items.groupBy("order_id").agg(
        count("*").alias("line_count"),
        money_sum("line_total").alias("lines_total"),
        count_if(is_miscalculated).alias("miscalculated_lines"),
    )
    joined = orders.select("order_id", "total_amount").join(
        line_totals, "order_id", "left"
    )
    difference = (col("total_amount") - col("lines_total")).cast(MONEY_TOTAL_TYPE)
    match_status = (
        when(col("line_count") == 0, "no_lines")
        .when(difference.isNull(), "unknown")
        .when(difference == 0, "match")
        .otherwise("mismatch")
    )
    filled = joined.fillna(0, ["line_count", "miscalculated_lines"])
    return filled.withColumns({"difference": difference, "verdict": match_status})


def _aggregate_by_outcome(
    check_results: DataFrame, mart_outcome: Column, amount_column: str
) -> DataFrame:
    failed_check = col(FAILED_CHECK)
    outcome = (
        when(failed_check.isNull(), mart_outcome)
        .when(failed_check.isin(NULL_ID, DUPLICATE), failed_check)
        .otherwise("silver_rejected")
    )
    return check_results.groupBy(outcome.alias("outcome")).agg(
        count("*").alias("row_count"), money_sum(amount_column).alias("amount")
    )
