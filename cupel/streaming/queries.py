"""Named queries that backfill a stream from historical data and return its output.

The history is replayed in ``batches`` steps, and the stream restarts from its checkpoint for each.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.times import seconds_between, time_literal
from cupel.operators.unions import union_all
from cupel.quality.verdicts import REASON
from cupel.shop import PERIOD_END, RULES, SCHEMAS, Shop
from cupel.sources.replay import split_into_ordered_batches
from cupel.sources.warehouse import Warehouse
from cupel.streaming.layers import feed_bronze, feed_silver
from cupel.streaming.marts import LiveDailyRevenue, LiveOrderStatus, LiveProductSales
from cupel.streaming.matching import ItemMatcher
from cupel.streaming.monitoring import DefectMonitor
from cupel.streaming.runner import backfill

BATCHES = 3


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream order items into bronze and return each item with its quarantine reason, if any."""
    warehouse = Warehouse.temporary(spark)
    table = "order_items"
    job = partial(feed_bronze, warehouse, table, SCHEMAS[table], RULES[table])
    _backfill_in_arrival_order(Shop(spark, data_dir), table, batches, warehouse, job)
    items = union_all(
        [warehouse.bronze.table(table).read(), warehouse.bronze.quarantine.read()]
    )
    return items.select("arrival_no", "order_item_id", "order_id", "line_total", REASON)


def stream_silver_orders(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = PERIOD_END,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream orders through bronze and silver; return each with any rejection layer and reason."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    table = "orders"
    validation_args = SCHEMAS[table], RULES[table], shop.raw
    job = partial(feed_silver, warehouse, table, *validation_args, run_at=run_at)
    _backfill_in_arrival_order(shop, table, batches, warehouse, job)
    sinks = (
        warehouse.silver.table(table),
        warehouse.bronze.quarantine,
        warehouse.silver.quarantine,
    )
    rejected_in = col("pipeline_layer").alias("rejected_in")
    orders = union_all(sink.read() for sink in sinks)
    return orders.select("arrival_no", "order_id", "customer_id", rejected_in, REASON)


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = PERIOD_END,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream orders into the daily revenue mart and return its final contents."""
    shop = Shop(spark, data_dir)
    mart = LiveDailyRevenue(Warehouse.temporary(spark))
    job = partial(mart.start, shop.raw, run_at)
    _backfill_in_arrival_order(shop, "orders", batches, mart.warehouse, job)
    return mart.read()


def stream_product_sales(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream order items into running totals; return lines, units and revenue per valid product."""
    shop = Shop(spark, data_dir)
    mart = LiveProductSales(Warehouse.temporary(spark))
    job = partial(mart.start, shop.raw)
    _backfill_in_arrival_order(shop, "order_items", batches, mart.warehouse, job)
    return mart.read(shop.silver("products"))


def stream_current_status(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream order versions and return the order count and revenue by current status."""
    mart = LiveOrderStatus(Warehouse.temporary(spark))
    _backfill_in_arrival_order(
        Shop(spark, data_dir), "orders", batches, mart.warehouse, mart.start
    )
    return mart.read()


def stream_order_item_match(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream items and orders; return each item, joined to its order if within the tolerance."""
    shop = Shop(spark, data_dir)
    matcher = ItemMatcher(Warehouse.temporary(spark))
    landing_time = seconds_between(time_literal(PERIOD_END), "landed_at")
    history = {
        table: split_into_ordered_batches(shop.raw(table), landing_time, batches)
        for table in ("orders", "order_items")
    }
    backfill(matcher.warehouse.landing, history, matcher.start)
    matcher.close()
    return matcher.matches.read()


def stream_quality_windows(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream order items and return row counts and defect metrics per sliding seven-day window."""
    shop = Shop(spark, data_dir)
    monitor = DefectMonitor(Warehouse.temporary(spark))
    _backfill_in_arrival_order(
        shop, "order_items", batches, monitor.warehouse, monitor.start
    )
    return monitor.read()


def _backfill_in_arrival_order(
    shop: Shop,
    table: str,
    batches: int,
    warehouse: Warehouse,
    job: Callable[[], StreamingQuery],
) -> None:
    history = split_into_ordered_batches(shop.raw(table), col("arrival_no"), batches)
    backfill(warehouse.landing, {table: history}, job)
