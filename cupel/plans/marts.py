"""The five revenue marts, defined as transformations of the silver tables.

Facts are aggregated by key before joining to their dimension, so a hot key such as a guest account
or best seller cannot skew the join. This relies on unique ids in silver. All statuses are included,
sums and averages ignore null and NaN amounts, and a dimension row without facts has a count of 0
and null measures.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cupel.functions.columns import nan_as_null
from cupel.functions.money import safe_divide
from cupel.functions.times import utc_day


def order_measures(orders: DataFrame) -> list[Column]:
    """Return aggregate expressions for order count, revenue and average order value."""
    amount = nan_as_null(orders, "total_amount")
    revenue = F.sum(amount)
    return [
        count("order_id").alias("total_orders"),
        revenue.alias("total_revenue"),
        safe_divide(revenue, count(amount)).alias("avg_order_value"),
    ]


def sales_per_product(order_items: DataFrame) -> DataFrame:
    """Aggregate order line count, units sold and revenue for each product with sales."""
    return order_items.groupBy("product_id").agg(
        count("order_item_id").alias("times_ordered"),
        F.sum(nan_as_null(order_items, "quantity")).alias("total_units_sold"),
        F.sum(nan_as_null(order_items, "line_total")).alias("total_revenue"),
    )


def customer_revenue(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order count, revenue, average order value and last order date per customer."""
    last_order_date = F.max("order_date").alias("last_order_date")
    totals = orders.groupBy("customer_id").agg(*order_measures(orders), last_order_date)
    customer_dim = customers.select(
        "customer_id", "first_name", "last_name", "email", "country", "city"
    )
    return customer_dim.join(totals, "customer_id", "left").fillna(0, "total_orders")


def product_sales(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return order line count, units sold and revenue per product, including unsold products."""
    unit_price = col("price").alias("unit_price")
    product_dim = products.select("product_id", "product_name", unit_price, "stock_qty")
    sales = sales_per_product(order_items)
    return product_dim.join(sales, "product_id", "left").fillna(0, "times_ordered")


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate order measures per UTC day with orders. Undated orders are grouped under null."""
    day = utc_day(orders, "order_date").alias("order_day")
    return orders.groupBy(day).agg(*order_measures(orders))


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Aggregate order measures by status, without normalizing the status values."""
    return orders.groupBy("status").agg(*order_measures(orders))


def category_performance(
    categories: DataFrame, products: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return sales totals for every category. Here ``total_orders`` counts order lines."""
    product_categories = products.select("product_id", "category_id")
    sales = sales_per_product(order_items).join(product_categories, "product_id")
    revenue = F.sum("total_revenue").cast(sales.schema["total_revenue"].dataType)
    totals = sales.groupBy("category_id").agg(
        F.sum("times_ordered").alias("total_orders"),
        F.sum("total_units_sold").alias("total_units_sold"),
        revenue.alias("total_revenue"),
    )
    category_dim = categories.select("category_id", "category_name")
    return category_dim.join(totals, "category_id", "left").fillna(0, "total_orders")


@dataclass(frozen=True)
class Mart:
    """A mart definition: its build function, silver input tables and fact count column."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    count_column: str = "total_orders"

    def of(self, read_silver: Callable[[str], DataFrame]) -> DataFrame:
        """Build the mart, using ``read_silver`` to load each input table by name."""
        return self.build(*map(read_silver, self.inputs))


MARTS = {
    "customer_revenue": Mart(customer_revenue, ("customers", "orders")),
    "product_sales": Mart(product_sales, ("products", "order_items"), "times_ordered"),
    "daily_revenue": Mart(daily_revenue, ("orders",)),
    "orders_by_status": Mart(orders_by_status, ("orders",)),
    "category_performance": Mart(
        category_performance, ("categories", "products", "order_items")
    ),
}
