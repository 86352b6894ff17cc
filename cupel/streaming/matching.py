"""Join the order items stream to the orders stream, regardless of which side arrives first."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.columns import any_of
from cupel.functions.times import time_literal
from cupel.operators.first_rows import keep_first
from cupel.operators.joins import filter_by_keys, lookup_join
from cupel.session import cached, run_concurrently
from cupel.shop import SCHEMAS
from cupel.sources.landing import LandedRows
from cupel.sources.tables import Table
from cupel.sources.warehouse import Warehouse
from cupel.streaming.runner import STATE_LAYER, start_landing_stream

_LANDING_ORDER = ("landed_at", "arrival_no")
_ORDER_COLUMNS = ("order_id", "customer_id", "order_date", *_LANDING_ORDER)
_ITEM_COLUMNS = ("order_item_id", "order_id", "line_total", *_LANDING_ORDER)


@dataclass(frozen=True)
class ItemMatcher:
    """Writes each item once, flagged as matched if its order landed within ``tolerance`` of it.

    Both streams are deduplicated to the first row per id, however late a duplicate arrives.
    Spark's stream-stream join cannot run after this deduplication, so pending items are buffered
    in a state table instead. Each stream must arrive in ``landed_at`` order, but either may lag
    behind the other by any amount.
    """

    warehouse: Warehouse
    tolerance: timedelta = timedelta(days=10)

    @property
    def matches(self) -> Table:
        """The output table of items whose match result is final."""
        return self.warehouse.silver.table("order_item_matches")

    @property
    def waiting(self) -> Table:
        """The state table of pending items, whose result a later batch could still change."""
        return self.warehouse.layer(STATE_LAYER).table("item_match_waiting")

    @property
    def _orders(self) -> Table:
        return self.warehouse.layer(STATE_LAYER).table("item_match_orders")

    @property
    def _progress(self) -> Table:
        return self.warehouse.layer(STATE_LAYER).table("item_match_progress")

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over the landed orders and order items."""
        schemas = {table: SCHEMAS[table] for table in ("orders", "order_items")}
        return start_landing_stream(
            self.warehouse, "item_match", schemas, self._apply, every
        )

    def close(self, name: str = "closing") -> None:
        """Finalize all pending items. Call this once both streams have ended."""
        pending_items = self.waiting.read(before=name)
        orders = self._orders_of(pending_items)
        self.matches.append(
            name, self._outcomes(lookup_join(pending_items, orders, "order_id"))
        )
        self.waiting.replace(name, pending_items.limit(0))

    def _apply(self, name: str, new_orders: LandedRows, new_items: LandedRows) -> None:
        orders = new_orders.rows.dropna(subset="order_id").select(*_ORDER_COLUMNS)
        batch_times = orders.select("landed_at")
        seen_times = batch_times.union(
            self._progress.read(batch_times.schema, before=name)
        )
        high_watermark = seen_times.agg(F.max("landed_at").alias("landed_at"))
        writes = [
            partial(
                self._orders.append,
                name,
                keep_first(orders, ["order_id"], _LANDING_ORDER),
            ),
            partial(self._progress.replace, name, high_watermark),
        ]
        run_concurrently(self.warehouse.spark, writes)

        items = new_items.rows.dropna(subset="order_item_id").select(*_ITEM_COLUMNS)
        batch_ids = items.select("order_item_id")
        finalized_ids = filter_by_keys(
            self.matches.read(batch_ids.schema, before=name), batch_ids
        )
        items = items.unionByName(self.waiting.read(items.schema, before=name))
        deduplicated_items = keep_first(items, ["order_item_id"], _LANDING_ORDER)
        pending_items = deduplicated_items.join(finalized_ids, "order_item_id", "anti")
        joined_df = lookup_join(pending_items, self._orders_of(items), "order_id")

        is_final = self._settled(items)
        with cached(joined_df):
            writes = [
                partial(
                    self.matches.append,
                    name,
                    self._outcomes(joined_df.filter(is_final)),
                ),
                partial(
                    self.waiting.replace,
                    name,
                    joined_df.filter(~is_final).drop("order"),
                ),
            ]
            run_concurrently(self.warehouse.spark, writes)

    def _orders_of(self, items: DataFrame) -> DataFrame:
        """Return the earliest row so far of each referenced order, as the struct ``order``."""
        orders = filter_by_keys(self._orders.read(), items.select("order_id"))
        order_struct = struct("landed_at", "customer_id", "order_date").alias("order")
        return keep_first(orders, ["order_id"], _LANDING_ORDER).select(
            "order_id", order_struct
        )

    def _settled(self, items: DataFrame) -> Column:
        """Return a predicate that is true once no future item or order row can change the result.

        More rows may still arrive with a stream's latest ``landed_at``, so only earlier timestamps
        count as complete.
        """
        actions = (
            df.agg(F.max("landed_at")).first for df in (items, self._progress.read())
        )
        (items_watermark,), (orders_watermark,) = run_concurrently(
            self.warehouse.spark, actions
        )
        if items_watermark is None or orders_watermark is None:
            return lit(False)
        match_cutoff = least("order.landed_at", col("landed_at") + self.tolerance)
        return (col("landed_at") < time_literal(items_watermark)) & (
            match_cutoff < time_literal(orders_watermark)
        )

    def _outcomes(self, items: DataFrame) -> DataFrame:
        matched = any_of(
            [F.abs(col("order.landed_at") - col("landed_at")) <= self.tolerance]
        )
        return items.select(
            "order_item_id",
            "order_id",
            "line_total",
            matched.alias("matched"),
            when(matched, col("order.customer_id")).alias("customer_id"),
            when(matched, col("order.order_date")).alias("order_date"),
        )
