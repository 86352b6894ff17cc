"""Named approximate queries on the shop's tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.operators.unions import union_all
from cupel.session import run_concurrently
from cupel.shop import PERIOD_END, Shop
from cupel.sketches.distributions import (
    buyers_per_period,
    daily_buyer_sketches,
    frequent_values,
    monthly_percentiles,
)
from cupel.sketches.membership import KeyBloomFilter
from cupel.sources.tables import run_name
from cupel.sources.warehouse import Warehouse

# Foreign keys used in joins and mart aggregations, where hot keys can cause data skew.
JOIN_KEYS = {
    "orders": "customer_id",
    "order_items": "product_id",
    "products": "category_id",
}


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Write daily buyer sketches and estimate distinct buyers by day, month, year and overall."""
    orders_df = Shop(spark, data_dir, run_at).dated_orders()
    sketch_table = Warehouse.temporary(spark).gold.table("daily_buyer_sketches")
    sketch_table.replace(run_name(run_at), daily_buyer_sketches(orders_df))
    return buyers_per_period(sketch_table.read())


def approx_order_value_quantiles(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = PERIOD_END,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate monthly order value percentiles, by default the quartiles, p90 and p99."""
    return monthly_percentiles(
        Shop(spark, data_dir, run_at).silver("orders"), percentiles
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, product and category ids that make up at least 1% of non-null references."""
    shop = Shop(spark, data_dir)

    def find_hot_keys(table: str, column: str) -> DataFrame:
        labels = lit(table).alias("source_table"), lit(column).alias("column_name")
        return frequent_values(shop.raw(table), column).select(*labels, "*")

    return union_all(
        run_concurrently(
            spark, (partial(find_hot_keys, *key) for key in JOIN_KEYS.items())
        )
    )


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of order ids and return the raw items that are definitely orphans."""
    shop = Shop(spark, data_dir)
    order_id_filter = KeyBloomFilter(
        Warehouse.temporary(spark).bronze.table("order_id_filter")
    )
    order_id_filter.add(run_name(shop.run_at), shop.raw("orders"), "order_id")
    items_df = shop.raw("order_items").select("arrival_no", "order_item_id", "order_id")
    return order_id_filter.absent(items_df, "order_id")
