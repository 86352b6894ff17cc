"""Buffer orphan order items until their parent order arrives."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cupel.incremental.bronze import merge_into_bronze
from cupel.operators.joins import filter_by_keys, lookup_join
from cupel.quality.checks import run_silver_checks
from cupel.quality.rules import REASON_TEMPLATES, SILVER
from cupel.quality.verdicts import tag_rejects
from cupel.session import run_concurrently
from cupel.shop import RULES
from cupel.sources.tables import Table
from cupel.sources.warehouse import Warehouse

_ITEMS_TABLE = "order_items"
_DELIVERED_IN = "delivered_in"
_RELEASED_IN = "released_in"
_MISSING_ORDER_REASON = REASON_TEMPLATES["parent"].format("order_id", "order_id")


@dataclass(frozen=True)
class OrphanItemBuffer:
    """Loads order items into silver, retrying those whose parent order is missing.

    A full rebuild rejects orphan items permanently. Here they are buffered in a separate quarantine
    table and rechecked with every batch. Silver rows record their arrival batch in ``delivered_in``.
    """

    warehouse: Warehouse

    @property
    def held(self) -> Table:
        """The table of pending orphan items, tagged with rejection metadata."""
        return self.warehouse.silver.table("held_order_items")

    @property
    def released(self) -> Table:
        """The silver table of order items."""
        return self.warehouse.silver.table(_ITEMS_TABLE)

    def merge(
        self, name: str, orders: DataFrame, items: DataFrame, run_at: datetime
    ) -> None:
        """Merge a batch of orders and items, and release items whose parent order now exists."""
        spark = self.warehouse.spark
        bronze = self.warehouse.bronze
        silver = self.warehouse.silver
        merges = [
            partial(merge_into_bronze, bronze, table, RULES[table], name, df, run_at)
            for table, df in ((_ITEMS_TABLE, items), ("orders", orders))
        ]
        new_items, new_orders = run_concurrently(spark, merges)
        valid_df, rejected_df = run_silver_checks(
            new_items, _ITEMS_TABLE, RULES[_ITEMS_TABLE], run_at=run_at
        )
        incoming_df = valid_df.withColumn(_DELIVERED_IN, lit(name))
        pending_df = incoming_df.unionByName(
            self.held.read(incoming_df.schema, before=name)
        )
        # Previously buffered items can only be released by orders in this batch.
        order_ids = bronze.read("orders").select("order_id")
        parent_ids = filter_by_keys(order_ids, incoming_df.select("order_id"))
        parent_ids = parent_ids.union(new_orders.select("order_id"))

        def release_items() -> None:
            self.released.append(
                name, lookup_join(pending_df, parent_ids, "order_id", "semi")
            )
            orphans_df = pending_df.join(
                self.released.read_batch(name), "order_item_id", "anti"
            )
            self.held.replace(
                name,
                tag_rejects(
                    orphans_df, _ITEMS_TABLE, _MISSING_ORDER_REASON, SILVER, run_at
                ),
            )

        write_rejects = partial(
            silver.quarantine.append, f"{name}.{_ITEMS_TABLE}", rejected_df
        )
        run_concurrently(spark, [release_items, write_rejects])

    def ever_held(self) -> DataFrame:
        """Return every item that was ever buffered. ``released_in`` is null for pending items."""
        released_df = self.released.read_by_run(_RELEASED_IN)
        delayed_df = released_df.filter(col(_RELEASED_IN) != col(_DELIVERED_IN))
        return delayed_df.unionByName(self.held.read(delayed_df.schema))
