"""Product revenue rankings and inventory metrics."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from cupel.functions.money import money_sum, safe_divide
from cupel.functions.times import SECONDS_PER_DAY, seconds_between, time_literal
from cupel.incremental.history import build_scd2_versions
from cupel.operators.first_rows import keep_last, top_n_per_key
from cupel.operators.ordered import OrderedGroups, group_sum, running_sum
from cupel.shop import VERSION_COLUMNS
from cupel.sources.scratch import materialize


def compute_product_revenue(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Add total ``revenue`` to each product, dropping products with no sales or null revenue."""
    sales = order_items.groupBy("product_id").agg(
        money_sum("line_total").alias("revenue")
    )
    return products.join(sales.dropna(subset="revenue"), "product_id")


def get_top_products_per_category(
    categories: DataFrame, sales: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` products by revenue in each category, with their revenue share.

    ``sales`` is the output of :func:`compute_product_revenue`.
    """
    sales = materialize(
        sales.select("category_id", "product_id", "product_name", "revenue")
    )
    top_n = top_n_per_key(
        sales, ["category_id"], [desc("revenue"), "product_id"], n, "rank"
    )
    totals = sales.groupBy("category_id").agg(F.sum("revenue").alias("total"))
    return (
        top_n.join(totals, "category_id")
        .join(categories, "category_id")
        .select(
            "category_id",
            "category_name",
            col("rank").alias("revenue_rank"),
            "product_id",
            "product_name",
            "revenue",
            safe_divide("revenue", "total").alias("category_share"),
        )
    )


def assign_abc_classes(
    sales: DataFrame,
    a_cutoff: Decimal = Decimal("0.80"),
    b_cutoff: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank products with positive revenue and assign their ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    eligible = sales.filter("revenue > 0").select(
        "product_id", "revenue", (-col("revenue")).alias("highest_first")
    )
    ranked = OrderedGroups.of(eligible, [], ["highest_first", "product_id"]).measure(
        revenue_rank=running_sum(lit(1)),
        so_far=running_sum("revenue"),
        total=group_sum("revenue"),
    )
    prior_sum = col("so_far") - col("revenue")
    total = col("total")
    abc_class = (
        when(prior_sum < total * a_cutoff, "A")
        .when(prior_sum < total * b_cutoff, "B")
        .otherwise("C")
    )
    return ranked.rows.select(
        "product_id",
        "revenue",
        "revenue_rank",
        safe_divide("so_far", total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def days_of_cover(
    products: DataFrame,
    versions: DataFrame,
    purchases: DataFrame,
    as_of: datetime,
    days: int = 90,
) -> DataFrame:
    """Estimate days of cover from each product's latest stock and sales over the last ``days``."""
    units_col = f"units_{days}d"
    order_date = col("order_date")
    stock = keep_last(versions, ["product_id"], VERSION_COLUMNS).select(
        "product_id", "stock_qty"
    )
    units_sold = (
        purchases.filter(order_date >= time_literal(as_of - timedelta(days)))
        .filter(order_date < time_literal(as_of))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias(units_col))
    )
    on_hand = when(col("stock_qty") < 0, 0).otherwise(col("stock_qty")).cast("long")
    return (
        stock.join(products, "product_id", "semi")
        .join(units_sold, "product_id", "left")
        .fillna(0, units_col)
        .withColumn("days_of_cover", safe_divide(on_hand * days, units_col))
    )


def find_stockout_periods(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Find each product's out-of-stock periods from its ingested versions up to ``as_of``.

    An ongoing period has a null ``restocked_at``, and its duration is measured up to ``as_of``.
    """
    cutoff = time_literal(as_of)
    valid = versions.dropna(subset=["product_id", "stock_qty"]).filter(
        col("updated_at") <= cutoff
    )
    flagged = valid.withColumn("is_out", col("stock_qty") <= 0)
    stockouts = build_scd2_versions(flagged, "product_id", ["is_out"]).filter("is_out")
    seconds = seconds_between("valid_from", coalesce("valid_to", cutoff))
    return stockouts.select(
        "product_id",
        col("valid_from").alias("sold_out_at"),
        col("valid_to").alias("restocked_at"),
        safe_divide(seconds, lit(SECONDS_PER_DAY)).alias("days_out"),
    )
