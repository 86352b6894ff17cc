"""Named audit queries on the shop's landed tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.audits.gaps import find_missing_id_ranges
from cupel.audits.loads import summarize_late_arrivals, compute_reject_rate_trend
from cupel.audits.prices import compare_to_list_price, find_price_outliers
from cupel.audits.profile import profile_columns
from cupel.audits.reconciliation import (
    reconcile_order_totals,
    reconcile_items,
    reconcile_orders,
)
from cupel.audits.rejects import (
    summarize_rule_violations,
    compare_rule_outcomes,
    find_corrected_rejects,
    find_duplicate_ids,
    sample_for_review,
)
from cupel.audits.resubmissions import find_resubmitted_orders
from cupel.functions.money import MONEY_TOTAL_TYPE
from cupel.quality.checks import run_silver_checks
from cupel.quality.settings import TableRules
from cupel.quality.verdicts import FAILED_CHECK, REASON
from cupel.shop import (
    AMOUNT_COLUMNS,
    PERIOD_END,
    RULES,
    Shop,
    union_table_reports,
    source_columns,
)
from cupel.sources.scratch import materialize
from cupel.sources.tables import run_name
from cupel.sources.warehouse import Warehouse

# Stricter version of the shop's rules: every row in the marts has a date and a positive amount.
REVENUE_RULES = {
    "orders": replace(
        RULES["orders"],
        required_fields=["order_id", "customer_id", "order_date", "total_amount"],
        positive_fields=["total_amount"],
    ),
    "order_items": replace(
        RULES["order_items"],
        required_fields=["order_item_id", "order_id", "product_id", "line_total"],
        positive_fields=["quantity", "price", "line_total"],
    ),
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, cardinality, skew and length for every source column."""
    shop = Shop(spark, data_dir)
    return union_table_reports(
        spark, lambda table: profile_columns(shop.raw(table), source_columns(table))
    )


def lost_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that landed more than once and the updates lost by keep-first deduplication."""
    fields = ["customer_id", "order_date", "status", "total_amount"]
    amount_change = col("newest.total_amount") - col("kept.total_amount")
    return find_duplicate_ids(
        Shop(spark, data_dir).raw("orders"), "order_id", fields
    ).select(
        "order_id",
        "row_count",
        "distinct_versions",
        col("kept.status").alias("kept_status"),
        col("newest.status").alias("newest_status"),
        "changed_fields",
        amount_change.cast(MONEY_TOTAL_TYPE).alias("amount_change"),
    )


def rule_overlap(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Count bronze orders and items by the combination of silver rules they violate."""
    shop = Shop(spark, data_dir)

    def summarize_table(table: str) -> DataFrame:
        bronze = shop.bronze(table)
        parents = shop.parents(table)
        return summarize_rule_violations(
            bronze, RULES[table], parents, AMOUNT_COLUMNS[table], run_at
        )

    return union_table_reports(spark, summarize_table, AMOUNT_COLUMNS)


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = PERIOD_END,
    proposed: Mapping[str, TableRules] = REVENUE_RULES,
) -> DataFrame:
    """Compare check outcomes for orders, items and revenue under current and proposed rules."""
    shop = Shop(spark, data_dir)

    def compute_impact(table: str) -> DataFrame:
        rule_sets = RULES[table], proposed[table]
        parents = shop.parents(table) | proposed[table].parent_in(shop.raw)
        return compare_rule_outcomes(
            shop.bronze(table), *rule_sets, parents, AMOUNT_COLUMNS[table], run_at
        )

    return union_table_reports(spark, compute_impact, proposed)


def recoverable_rejects(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Return records rejected by the silver checks for which a corrected version has landed."""
    shop = Shop(spark, data_dir)

    def find_recoverable(table: str) -> DataFrame:
        rules, parents = RULES[table], shop.parents(table)
        result = run_silver_checks(
            shop.bronze(table), table, rules, parents, run_at=run_at
        )
        return find_corrected_rejects(
            result.rejected, shop.raw(table), rules, parents, run_at
        )

    return union_table_reports(spark, find_recoverable)


def id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's missing id ranges, which may indicate rows lost before landing."""
    shop = Shop(spark, data_dir)

    def select_ids(table: str) -> DataFrame:
        return shop.raw(table).select(col(RULES[table].id_column).alias("record_id"))

    return find_missing_id_ranges(union_table_reports(spark, select_ids))


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Break down landed revenue by pipeline outcome to explain differences between mart totals."""
    shop = Shop(spark, data_dir, run_at)

    def reconcile_table(table: str) -> DataFrame:
        check_results = shop.checked(table).verdicts
        if table == "orders":
            return reconcile_orders(check_results, shop.silver("customers"))
        return reconcile_items(
            check_results, shop.silver("products"), shop.silver("categories")
        )

    return union_table_reports(spark, reconcile_table, AMOUNT_COLUMNS)


def order_total_reconciliation(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Reconcile valid orders with their valid line items, and line totals with quantity * price."""
    shop = Shop(spark, data_dir, run_at)
    return reconcile_order_totals(shop.silver("orders"), shop.sound("order_items"))


def load_quality_trend(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Return the reject rate per table and load, alerting on spikes relative to prior loads."""
    shop = Shop(spark, data_dir, run_at)

    def get_check_results(table: str) -> DataFrame:
        return shop.checked(table).verdicts.select("landed_at", FAILED_CHECK)

    return compute_reject_rate_trend(union_table_reports(spark, get_check_results))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and the rows a watermark would miss or re-ingest, per table and load."""
    shop = Shop(spark, data_dir)
    timestamps = union_table_reports(
        spark, lambda table: shop.raw(table).select("landed_at", "updated_at")
    )
    return summarize_late_arrivals(timestamps)


def price_at_order_time(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Compare each valid line item's price with the list price at order time."""
    shop = Shop(spark, data_dir, run_at)
    return compare_to_list_price(shop.purchases(), shop.raw("products"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid line items priced above 10x or below 0.1x their product's median."""
    return find_price_outliers(Shop(spark, data_dir).silver("order_items"))


def double_submitted_orders(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Return valid orders placed within ten minutes after one with the same customer and amount."""
    return find_resubmitted_orders(Shop(spark, data_dir, run_at).silver("orders"))


def quarantine_review_sample(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = PERIOD_END,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Write a seeded sample of full rejected rows per table and reason, and return a listing."""
    shop = Shop(spark, data_dir, run_at)
    rejects = materialize(
        union_table_reports(spark, lambda table: shop.checked(table).rejected)
    )
    sample_table = Warehouse.temporary(spark).layer("review").table("quarantine_sample")
    sample_table.replace(run_name(run_at), sample_for_review(rejects, size, seed))
    return sample_table.read().select(
        "source_table", REASON, "sample_no", "group_rows", "arrival_no"
    )
