"""Named queries that run the batch jobs on a temporary warehouse and read back their output."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, substring_index, when
from pyspark.sql.types import StructType

from cupel.functions.money import money_sum
from cupel.functions.times import time_literal
from cupel.operators.unions import create_empty_df, union_all
from cupel.plans.cascade import FOREIGN_KEYS, build_strict_silver
from cupel.plans.erasure import erase_customers
from cupel.plans.gate import publish_if_sound
from cupel.plans.layers import (
    Rules,
    build_bronze,
    build_gold,
    build_silver,
    replace_tables,
)
from cupel.plans.marts import MARTS
from cupel.plans.order_lines import rebuild_order_lines
from cupel.quality.verdicts import REASON, TAG_SCHEMA
from cupel.session import run_concurrently
from cupel.shop import (
    MID_YEAR,
    PERIOD_END,
    RULES,
    SCHEMAS,
    TABLES,
    Shop,
    union_table_reports,
    source_columns,
)
from cupel.sources.tables import run_name
from cupel.sources.warehouse import Layer, Warehouse

_RAW_FIELDS = {field.name: field for schema in SCHEMAS.values() for field in schema}
QUARANTINE_SCHEMA = StructType([*_RAW_FIELDS.values(), *TAG_SCHEMA])

# The shop's rules, except that products must be unique per order and order totals must be positive.
STRICTER_RULES = RULES | {
    "orders": replace(RULES["orders"], positive_fields=["total_amount"]),
    "order_items": replace(
        RULES["order_items"], key_columns=["order_id", "product_id"]
    ),
}

_GATE_REPORT_SCHEMA = """
    run_no int, mart string, blocked_by string, published_run int, row_count bigint,
    total_revenue decimal(28,2)"""


def bronze_layer(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Build bronze and return every raw row with its quarantine reason, if any."""
    bronze = Warehouse.temporary(spark, in_catalog=True).bronze
    build_bronze(Shop(spark, data_dir).landing, bronze, RULES, run_at)
    return _read_validation_results(bronze).select(
        "source_table", "arrival_no", "record_id", REASON
    )


def silver_layer(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Build silver and return every bronze row with its quarantine reason, if any."""
    warehouse = Warehouse.temporary(spark, in_catalog=True)
    _run_silver(Shop(spark, data_dir, run_at), warehouse)
    return _read_validation_results(warehouse.silver)


def gold_layer(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Build gold and return each mart's row count, order or line count, and revenue."""
    shop = Shop(spark, data_dir, run_at)
    warehouse = Warehouse.temporary(spark, in_catalog=True)
    silver_tables = {table: shop.silver(table) for table in TABLES}
    replace_tables(warehouse.silver, silver_tables, run_name(run_at))
    build_gold(warehouse.silver, warehouse.gold, run_at)
    return union_all(
        mart_df.agg(
            lit(name).alias("mart"),
            count("*").alias("row_count"),
            coalesce(F.sum(MARTS[name].count_column), lit(0)).alias("counted"),
            money_sum("total_revenue").alias("total_revenue"),
        )
        for name, mart_df in warehouse.gold.read_existing(MARTS).items()
    )


def bronze_quarantine_append(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = PERIOD_END,
    first_run_at: datetime = MID_YEAR,
) -> DataFrame:
    """Build bronze twice as more data lands and return the quarantine, appended by both runs."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    _land_tables(shop.as_landed_by(first_run_at), TABLES, warehouse, first_run_at)
    build_bronze(warehouse.landing, warehouse.bronze, RULES, first_run_at)
    build_bronze(shop.landing, warehouse.bronze, RULES, run_at)
    return warehouse.bronze.quarantine.read(QUARANTINE_SCHEMA)


def silver_quarantine_refresh(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = PERIOD_END,
    first_run_at: datetime = MID_YEAR,
) -> DataFrame:
    """Build silver twice as more data lands and return the quarantine, replaced by the last run."""
    warehouse = Warehouse.temporary(spark)
    _run_silver(
        Shop(spark, data_dir, first_run_at).as_landed_by(first_run_at), warehouse
    )
    _run_silver(Shop(spark, data_dir, run_at), warehouse)
    return warehouse.silver.quarantine.read(QUARANTINE_SCHEMA)


def layer_row_counts(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = PERIOD_END,
    tables: Iterable[str] = ("products", "orders", "order_items"),
) -> DataFrame:
    """Build bronze and silver from a subset of tables and report row counts and missing tables."""
    warehouse = Warehouse.temporary(spark)
    _land_tables(Shop(spark, data_dir), tables, warehouse, run_at)
    bronze_result = build_bronze(warehouse.landing, warehouse.bronze, RULES, run_at)
    silver_result = build_silver(warehouse.bronze, warehouse.silver, RULES, run_at)
    return bronze_result.row_counts().unionByName(silver_result.row_counts())


def gold_publish_gate(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = PERIOD_END,
    first_run_at: datetime = MID_YEAR,
    reject_limits: Sequence[float] = (0.25, 0.05),
) -> DataFrame:
    """Run the gated pipeline twice and report blockers and published version per run and mart."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    _land_tables(shop.as_landed_by(first_run_at), TABLES, warehouse, first_run_at)
    runs = zip([warehouse.landing, shop.landing], reject_limits, [first_run_at, run_at])
    run_numbers = {}
    reports = [create_empty_df(spark, StructType.fromDDL(_GATE_REPORT_SCHEMA))]
    for run_no, (landing, reject_limit, run_time) in enumerate(runs, start=1):
        blocked_by = ",".join(
            publish_if_sound(landing, warehouse, reject_limit, run_time)
        )
        run_numbers[run_name(run_time)] = run_no
        for name in MARTS:
            mart = warehouse.gold.table(name)
            report = spark.range(1).select()
            if batches := mart.batches():
                report = mart.read().agg(
                    lit(run_numbers[batches[-1].name]).alias("published_run"),
                    count("*").alias("row_count"),
                    money_sum("total_revenue").alias("total_revenue"),
                )
            labels = {"run_no": run_no, "mart": name, "blocked_by": blocked_by}
            reports.append(
                report.withColumns({key: lit(value) for key, value in labels.items()})
            )
    return union_all(reports)


def customer_revenue(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Return order count, revenue, average order value and last order date per valid customer."""
    return _stored_mart(Shop(spark, data_dir, run_at), "customer_revenue", Shop.sound)


def product_sales(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Return order line count, units sold and revenue per valid product, including unsold ones."""
    return _stored_mart(Shop(spark, data_dir, run_at), "product_sales")


def daily_revenue(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Return order count, revenue and average order value per day, oldest first."""
    return _stored_mart(Shop(spark, data_dir, run_at), "daily_revenue").orderBy(
        "order_day"
    )


def orders_by_status(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Return order count, revenue and average order value per status, most orders first."""
    mart_df = _stored_mart(Shop(spark, data_dir, run_at), "orders_by_status")
    return mart_df.orderBy(desc("total_orders"), "status")


def category_performance(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Return order line count, units sold and revenue per valid category, highest revenue first."""
    mart_df = _stored_mart(Shop(spark, data_dir, run_at), "category_performance")
    return mart_df.orderBy(desc("total_revenue"), "category_id")


def silver_cascade(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Build strict silver and list each silver product, order and item with any missing parent."""
    shop = Shop(spark, data_dir, run_at)
    strict_layer = Warehouse.temporary(spark).layer("strict_silver")
    build_strict_silver(
        {table: shop.silver(table) for table in TABLES}, strict_layer, run_at
    )
    results_df = _read_validation_results(
        strict_layer, [table for table, parents in FOREIGN_KEYS.items() if parents]
    )
    missing_parent = substring_index(REASON, " ", -1).alias("missing_parent")
    return results_df.select("source_table", "record_id", missing_parent)


def order_line_fact(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Return every valid order line with its order, customer, product and category."""
    gold = Warehouse.temporary(spark).gold
    return rebuild_order_lines(Shop(spark, data_dir, run_at).silver, gold, run_at)


def _land_tables(
    shop: Shop, tables: Iterable[str], warehouse: Warehouse, run_at: datetime
) -> None:
    land = warehouse.landing.land
    name = run_name(run_at)
    run_concurrently(
        shop.spark, (partial(land, table, name, shop.raw(table)) for table in tables)
    )


def _run_silver(shop: Shop, warehouse: Warehouse) -> None:
    bronze_tables = {table: shop.bronze(table) for table in TABLES}
    replace_tables(warehouse.bronze, bronze_tables, run_name(shop.run_at))
    build_silver(warehouse.bronze, warehouse.silver, RULES, shop.run_at)


def _stored_mart(
    shop: Shop, name: str, read_table: Callable[[Shop, str], DataFrame] = Shop.silver
) -> DataFrame:
    table = Warehouse.temporary(shop.spark, in_catalog=True).gold.table(name)
    table.replace(run_name(shop.run_at), MARTS[name].of(partial(read_table, shop)))
    return table.read()


def _read_validation_results(layer: Layer, tables: Iterable[str] = TABLES) -> DataFrame:
    """Read the record ids from a layer's tables and quarantine, with any quarantine reason."""
    id_columns = {table: col(RULES[table].id_column) for table in tables}
    valid_dfs = (
        layer.table(table)
        .read(SCHEMAS[table])
        .select(
            lit(table).alias("source_table"), record_id.alias("record_id"), "arrival_no"
        )
        for table, record_id in id_columns.items()
    )
    source_id = coalesce(
        *(when(col("source_table") == table, id_columns[table]) for table in id_columns)
    )
    rejected_df = layer.quarantine.read(QUARANTINE_SCHEMA).select(
        "source_table", source_id.alias("record_id"), "arrival_no", REASON
    )
    return union_all([*valid_dfs, rejected_df])
