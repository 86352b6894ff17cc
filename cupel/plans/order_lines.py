"""Denormalized order line fact table for reporting."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame

from cupel.functions.times import period_start, utc_day
from cupel.operators.joins import lookup_join
from cupel.session import estimate_source_bytes
from cupel.sources.monthly import MonthlyTable
from cupel.sources.tables import run_name
from cupel.sources.warehouse import Layer

SilverReader = Callable[[str], DataFrame]

# Up to this input size, repartitioning by month is cheap and avoids writing small files.
MAX_GATHERED_BYTES = 64 << 20


def order_lines(silver: SilverReader) -> DataFrame:
    """Enrich each order item with its order, customer, product and category, where they exist.

    Orders and products are enriched first, so the items, by far the largest table, go through
    two joins rather than four. The month column is derived last to keep it out of the shuffles.
    """
    orders = silver("orders")
    month = period_start(utc_day(orders, "order_date"), "month").alias("order_month")
    orders = lookup_join(
        orders.select("order_id", "order_date", "status", "customer_id"),
        silver("customers").select("customer_id", "country"),
        "customer_id",
    )
    products = lookup_join(
        silver("products").select("product_id", "product_name", "category_id"),
        silver("categories").select("category_id", "category_name"),
        "category_id",
    )
    items = silver("order_items").select(
        "order_item_id", "order_id", "product_id", "quantity", "line_total"
    )
    lines = lookup_join(lookup_join(items, orders, "order_id"), products, "product_id")
    country_index = lines.columns.index("country")
    return lines.select(
        *lines.columns[:country_index], month, *lines.columns[country_index:]
    )


def order_line_table(gold: Layer) -> MonthlyTable:
    """Return the order line fact table, partitioned by order month."""
    return gold.monthly_table("order_line_fact", "order_month")


def rebuild_order_lines(
    silver: SilverReader, gold: Layer, run_at: datetime
) -> DataFrame:
    """Overwrite the whole table and return its rows.

    A large table is written directly from its final join to avoid shuffling the widest rows.
    """
    lines = order_lines(silver)
    table = order_line_table(gold)
    table.replace(
        run_name(run_at),
        lines,
        gather=estimate_source_bytes(lines) <= MAX_GATHERED_BYTES,
    )
    return table.read(lines.schema)


def rebuild_order_month(
    silver: SilverReader, gold: Layer, run_at: datetime, month: date | None
) -> None:
    """Overwrite only the given month's partition. ``None`` selects the null-month partition."""
    order_line_table(gold).replace_month(run_name(run_at), order_lines(silver), month)
