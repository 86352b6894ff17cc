"""Named queries that replay landing data through an incremental job in quarterly batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, when

from cupel.functions.money import MONEY_TOTAL_TYPE
from cupel.incremental.bronze import OUTCOMES, merge_into_bronze, get_merge_outcomes
from cupel.incremental.changes import apply_change_set, compute_change_set
from cupel.incremental.current import correct_daily_revenue, upsert_latest
from cupel.incremental.held_items import OrphanItemBuffer
from cupel.incremental.history import Scd2History
from cupel.incremental.totals import DailyRevenue
from cupel.operators.ordered import OrderedGroups, running_sum
from cupel.plans.marts import MARTS
from cupel.shop import MID_YEAR, PERIOD_END, RULES, Shop
from cupel.sources.replay import quarterly_batches
from cupel.sources.tables import run_name
from cupel.sources.warehouse import Warehouse

TRACKED_CUSTOMER_COLUMNS = ("first_name", "last_name", "email", "country", "city")


def bronze_incremental_merge(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Merge order items into bronze and return outcome counts and running totals per batch."""
    bronze = Warehouse.temporary(spark).bronze
    table = "order_items"
    for batch_name, items in quarterly_batches(Shop(spark, data_dir).raw(table)):
        merge_into_bronze(bronze, table, RULES[table], batch_name, items, run_at)
    outcome = col("outcome")
    batch_stats_df = (
        get_merge_outcomes(bronze, table, RULES[table].id_column)
        .groupBy(to_date("delivery").alias("quarter_start"))
        .agg(
            count("*").alias("delivered"),
            *(count_if(outcome == name).alias(name) for name in OUTCOMES),
            F.sum(when(outcome == "inserted", col("line_total"))).alias("added"),
        )
    )
    ordered = OrderedGroups.of(batch_stats_df, [], ["quarter_start"])
    totals_df = ordered.measure(
        table_rows=running_sum("inserted"), added=running_sum("added")
    ).rows
    return totals_df.withColumn(
        "table_line_total", col("added").cast(MONEY_TOTAL_TYPE)
    ).drop("added")


def orders_latest_upsert(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Upsert orders and return the latest version of each."""
    current = Warehouse.temporary(spark).layer("current")
    for batch_name, orders in quarterly_batches(Shop(spark, data_dir).raw("orders")):
        upsert_latest(current, "orders", "order_id", batch_name, orders, run_at)
    latest_df = current.keyed_table("orders", ["order_id"]).read()
    return latest_df.select(*latest_df.columns[2:], "arrival_no", "landed_at")


def customer_history(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Build SCD Type 2 customer history and return every version with its validity period."""
    layer = Warehouse.temporary(spark).layer("history")
    history = Scd2History(layer, "customers", "customer_id", TRACKED_CUSTOMER_COLUMNS)
    for batch_name, customers in quarterly_batches(
        Shop(spark, data_dir).raw("customers")
    ):
        history.merge(batch_name, customers, run_at)
    return history.versions.read()


def daily_revenue_refresh(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Update daily revenue after each batch and return the mart for the latest order versions."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    current = warehouse.layer("current")
    customers = shop.raw("customers")
    mart = DailyRevenue(warehouse.gold, "current_daily_revenue")
    for batch_name, orders in quarterly_batches(shop.raw("orders")):
        correct_daily_revenue(current, mart, customers, batch_name, orders, run_at)
    return mart.read()


def customer_revenue_changes(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = PERIOD_END,
    first_run_at: datetime = MID_YEAR,
) -> DataFrame:
    """Apply a change set to an earlier customer mart snapshot and return the changed customers."""
    shop = Shop(spark, data_dir, run_at)
    gold = Warehouse.temporary(spark).gold
    build_mart = MARTS["customer_revenue"].of
    batch_name = run_name(run_at)
    mart = gold.keyed_table("customer_revenue", ["customer_id"])
    mart.replace(
        run_name(first_run_at), build_mart(shop.as_landed_by(first_run_at).sound)
    )
    change_feed = gold.table("customer_revenue_changes")
    change_feed.append(
        batch_name,
        compute_change_set(
            mart.read(before=batch_name), build_mart(shop.sound), mart.keys
        ),
    )
    changes_df = change_feed.read_batch(batch_name)
    apply_change_set(mart, batch_name, changes_df)
    return changes_df.select(
        "customer_id",
        "change_type",
        col("old.total_orders").alias("old_orders"),
        col("new.total_orders").alias("new_orders"),
        col("old.total_revenue").alias("old_revenue"),
        col("new.total_revenue").alias("new_revenue"),
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Buffer orphan items until their order arrives and return their hold and release quarters."""
    shop = Shop(spark, data_dir)
    buffer = OrphanItemBuffer(Warehouse.temporary(spark))
    for batch_name, orders, items in quarterly_batches(
        shop.raw("orders"), shop.raw("order_items")
    ):
        buffer.merge(batch_name, orders, items, run_at)
    return buffer.ever_held().select(
        "order_item_id",
        "order_id",
        "line_total",
        to_date("delivered_in").alias("held_in"),
        to_date("released_in").alias("released_in"),
    )
