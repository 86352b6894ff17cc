"""Marts updated on every micro-batch. They use no watermark, so late data is never dropped."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.times import as_utc
from cupel.incremental.bronze import insert_new
from cupel.incremental.totals import DailyRevenue, RunningTotals
from cupel.quality.rules import get_referenced_parents, filter_by_content_rules
from cupel.shop import RULES, SCHEMAS, VERSION_COLUMNS
from cupel.sources.landing import LandedRows
from cupel.sources.warehouse import Warehouse
from cupel.streaming.runner import STATE_LAYER, ParentReader, start_landing_stream


@dataclass(frozen=True)
class LiveDailyRevenue:
    """Daily revenue from the orders stream, deduplicated to the first row per order."""

    warehouse: Warehouse

    def start(
        self,
        parents: ParentReader,
        run_at: datetime | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the orders stream, validating customer IDs against the customers in ``parents``."""
        job, sink = "live_daily_revenue", self._mart().add
        return _start_silver_stream(
            self.warehouse, job, "orders", parents, sink, run_at, every
        )

    def read(self) -> DataFrame:
        """Read the mart as of the last committed batch."""
        return self._mart().read()

    def _mart(self) -> DailyRevenue:
        return DailyRevenue(self.warehouse.gold, "live_daily_revenue")


@dataclass(frozen=True)
class LiveProductSales:
    """Order line count, units sold and revenue per product from the order items stream."""

    warehouse: Warehouse

    def start(self, parents: ParentReader, every: str | None = None) -> StreamingQuery:
        """Start the order items stream, validating order IDs against the orders in ``parents``."""
        job = "live_product_sales"
        sink = self._totals().add
        return _start_silver_stream(
            self.warehouse, job, "order_items", parents, sink, None, every
        )

    def read(self, products_df: DataFrame) -> DataFrame:
        """Return totals for the given cleaned products. Unsold ones have 0 lines and null sums."""
        totals = self._totals()
        sales_df = totals.table.read().select("product_id", totals.count, *totals.sums)
        names_df = products_df.select("product_id", "product_name")
        return names_df.join(sales_df, "product_id", "left").fillna(0, totals.count)

    def _totals(self) -> RunningTotals:
        table = self.warehouse.gold.keyed_table("live_product_sales", ["product_id"])
        sums = {"total_units_sold": "quantity", "total_revenue": "line_total"}
        return RunningTotals(table, "times_ordered", sums)


@dataclass(frozen=True)
class LiveOrderStatus:
    """Order count and revenue by status, based on the latest version of each order."""

    warehouse: Warehouse

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the orders stream. Versions may arrive out of order."""
        job = "live_order_status"
        state_table = self.warehouse.layer(STATE_LAYER).keyed_table(job, ["order_id"])

        def process_batch(batch_name: str, batch: LandedRows) -> None:
            versions_df = batch.rows.select(
                "order_id", "status", "total_amount", *VERSION_COLUMNS
            )
            state_table.upsert(
                batch_name, versions_df.dropna(subset="order_id"), VERSION_COLUMNS
            )
            self._totals().add(batch_name, state_table.changes(batch_name))

        return start_landing_stream(
            self.warehouse, job, {"orders": SCHEMAS["orders"]}, process_batch, every
        )

    def read(self) -> DataFrame:
        """Return one row for each status that currently has at least one order."""
        return (
            self._totals()
            .table.read()
            .select("status", "total_orders", "total_revenue")
        )

    def _totals(self) -> RunningTotals:
        table = self.warehouse.gold.keyed_table("live_order_status", ["status"])
        sums = {"total_revenue": "total_amount"}
        return RunningTotals(table, "total_orders", sums, few_keys=True)


def _start_silver_stream(
    warehouse: Warehouse,
    job: str,
    table: str,
    parents: ParentReader,
    sink: Callable[[str, DataFrame], None],
    run_at: datetime | None,
    every: str | None,
) -> StreamingQuery:
    """Start a stream that sends ``sink`` the rows that are new to the job and pass silver checks."""
    rules = RULES[table]
    state_table = warehouse.layer(STATE_LAYER).table(job)

    def process_batch(batch_name: str, batch: LandedRows) -> None:
        pruned_batch = replace(batch, rows=batch.rows.drop("landed_at", "updated_at"))
        inserted_df = insert_new(state_table, rules, batch_name, pruned_batch)
        referenced_parents = get_referenced_parents(inserted_df, rules, parents)
        sink(
            batch_name,
            filter_by_content_rules(
                inserted_df, rules, referenced_parents, as_utc(run_at)
            ),
        )

    return start_landing_stream(
        warehouse, job, {table: SCHEMAS[table]}, process_batch, every
    )
