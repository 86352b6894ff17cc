"""Named business reports built on the shop's cleaned data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cupel.analytics.baskets import Baskets
from cupel.analytics.bundles import find_frequent_itemsets
from cupel.analytics.centrality import compute_copurchase_scores
from cupel.analytics.customers import (
    compute_rfm_metrics,
    compute_cohort_retention,
    add_rfm_scores,
)
from cupel.analytics.identity import build_identity_clusters, find_similar_names
from cupel.analytics.orders import compute_daily_backlog, compute_status_transitions
from cupel.analytics.products import (
    assign_abc_classes,
    get_top_products_per_category,
    days_of_cover,
    find_stockout_periods,
    compute_product_revenue,
)
from cupel.analytics.revenue import (
    aggregate_by_country_at_order_time,
    rollup_by_region,
    compute_monthly_bridge,
    compute_weekly_trend,
)
from cupel.plans.marts import MARTS
from cupel.shop import PERIOD_END, Shop


def revenue_trend(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Return daily revenue with its trailing-week total, week-over-week ratio and YTD total."""
    return compute_weekly_trend(Shop(spark, data_dir, run_at).dated_orders())


def revenue_bridge(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Break down each month's revenue change by new, returning, retained and lapsed customers."""
    return compute_monthly_bridge(
        Shop(spark, data_dir, run_at).dated_orders(), run_at.date()
    )


def country_revenue_at_order_time(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Aggregate monthly orders and revenue by the customer's country at order time."""
    shop = Shop(spark, data_dir, run_at)
    return aggregate_by_country_at_order_time(
        shop.dated_orders(), shop.raw("customers")
    )


def regional_revenue_rollup(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Roll up customers, buyers, orders and revenue by city, by country and overall."""
    return rollup_by_region(
        MARTS["customer_revenue"].of(Shop(spark, data_dir, run_at).sound)
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, n: int = 5
) -> DataFrame:
    """Return the top ``n`` products by revenue in each category, with their revenue share."""
    shop = Shop(spark, data_dir)
    sales = compute_product_revenue(shop.silver("products"), shop.silver("order_items"))
    return get_top_products_per_category(shop.silver("categories"), sales, n)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue: class A covers the first 80%, B the next 15% and C the rest."""
    shop = Shop(spark, data_dir)
    return assign_abc_classes(
        compute_product_revenue(shop.silver("products"), shop.silver("order_items"))
    )


def stock_cover(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Estimate days of cover per silver product from its latest stock and 90-day sales rate."""
    shop = Shop(spark, data_dir, run_at)
    return days_of_cover(
        shop.silver("products"), shop.raw("products"), shop.purchases(), run_at
    )


def stockout_periods(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Return each product's out-of-stock periods and their duration in days."""
    return find_stockout_periods(Shop(spark, data_dir).raw("products"), run_at)


def customer_rfm(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Score silver customers with orders from 1 to 5 on recency, frequency and monetary value."""
    shop = Shop(spark, data_dir, run_at)
    metrics = compute_rfm_metrics(
        shop.sound("orders").dropna(subset="order_date"), run_at.date()
    )
    return add_rfm_scores(metrics.join(shop.silver("customers"), "customer_id", "semi"))


def cohort_retention(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Return monthly retention for customer cohorts defined by first order month."""
    return compute_cohort_retention(Shop(spark, data_dir, run_at).dated_orders())


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and duration of transitions between each pair of order statuses."""
    return compute_status_transitions(Shop(spark, data_dir).raw("orders"))


def order_backlog(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Return daily counts of orders entering, leaving and remaining in each status."""
    return compute_daily_backlog(Shop(spark, data_dir).raw("orders"), run_at)


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts in the same city whose names are within edit distance 1."""
    return find_similar_names(Shop(spark, data_dir).bronze("customers"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a cluster linked by a shared email or a shared name and address."""
    return build_identity_clusters(Shop(spark, data_dir).bronze("customers"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that share at least two orders, with confidence and lift."""
    return Baskets.of(Shop(spark, data_dir).silver("order_items")).repeated_pairs()


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's neighbour count and PageRank score in the co-purchase graph."""
    baskets = Baskets.of(Shop(spark, data_dir).silver("order_items"))
    return baskets.neighbour_counts().join(
        compute_copurchase_scores(baskets), "product_id"
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets that appear in at least 0.1% of orders and in at least five orders."""
    return find_frequent_itemsets(Shop(spark, data_dir).silver("order_items"))
