"""Block-partitioned baskets, packed once for reuse in iterative computations.

Joining values to basket entries and summing them by order shuffles every entry twice per pass.
Instead, whole baskets are hash-partitioned into blocks. Each pass sends a product's value once to
each block that contains the product and gets one partial sum back; the entries are shuffled as
packed int32 values.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cupel.sources.scratch import materialize

# Within these bounds, use one block per core. A task keeps a few values per block entry in memory.
MIN_BLOCK_ENTRIES = 50_000
MAX_BLOCK_ENTRIES = 8_000_000

_ENTRIES_PER_ROW = 1 << 14


@dataclass(frozen=True)
class BasketBlocks:
    """Materialized basket blocks. A task processes a whole block, so no basket is ever split."""

    packed: DataFrame
    """One row per ``block`` and ``piece``. ``slots`` holds each entry's product rank within the
    block, and ``starts`` is a bitmap marking the first entry of each basket."""
    routes: DataFrame
    """Routing table from each ``product_id`` to the ``blocks`` that contain it."""
    count: int
    """The number of blocks."""

    @classmethod
    def of(
        cls, entries: DataFrame, max_block_entries: int | None = None
    ) -> BasketBlocks:
        """Build blocks from materialized, distinct ``order_id`` and ``product_id`` rows.

        ``max_block_entries`` overrides ``MAX_BLOCK_ENTRIES`` for computations that need more
        memory per entry.
        """
        num_entries = entries.count()
        cores = entries.sparkSession.sparkContext.defaultParallelism
        min_blocks = math.ceil(num_entries / (max_block_entries or MAX_BLOCK_ENTRIES))
        num_blocks = max(1, min(cores, num_entries // MIN_BLOCK_ENTRIES), min_blocks)
        block_id = (
            pmod(xxhash64("order_id"), lit(num_blocks)).cast("int").alias("block")
        )
        assigned = entries.select(block_id, "order_id", "product_id")

        def pack_block(table: pa.Table) -> pa.Table:
            basket_ids, slots = (
                pc.rank(table[name].combine_chunks(), tiebreaker="dense")
                .to_numpy()
                .astype("<i4")
                for name in ("order_id", "product_id")
            )
            sort_order = np.lexsort((slots, basket_ids))
            slots, starts = (
                slots[sort_order] - 1,
                np.diff(basket_ids[sort_order], prepend=0) > 0,
            )
            offsets = range(_ENTRIES_PER_ROW, len(table), _ENTRIES_PER_ROW)
            columns = {
                "block": table["block"][: len(offsets) + 1],
                "piece": np.arange(len(offsets) + 1, dtype=np.int32),
                "slots": [chunk.tobytes() for chunk in np.split(slots, offsets)],
                "starts": [
                    np.packbits(chunk).tobytes() for chunk in np.split(starts, offsets)
                ],
            }
            return pa.table(columns)

        blocks = assigned.repartitionById(num_blocks, "block").groupBy("block")
        packed = blocks.applyInArrow(
            pack_block, "block int, piece int, slots binary, starts binary"
        )
        routes = assigned.groupBy("product_id").agg(
            collect_set("block").alias("blocks")
        )
        return cls(materialize(packed), materialize(routes), num_blocks)

    def partner_sums(self, values: DataFrame) -> DataFrame:
        """Sum ``value`` over the other products in each product's baskets, per block."""

        def sum_block(
            products: pa.Table, basket_ids: np.ndarray, slots: np.ndarray
        ) -> pa.Table:
            weights = products["value"].fill_null(0).to_numpy()[slots]
            sums = np.bincount(
                slots, np.bincount(basket_ids, weights)[basket_ids] - weights
            )
            return pa.table({"product_id": products["product_id"], "value": sums})

        values = values.select("product_id", col("value").cast("double"))
        return self.apply(values, sum_block, values.schema)

    def apply(
        self,
        product_attrs: DataFrame,
        func: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Apply ``func`` to every block. ``product_attrs`` has one row per ``product_id``.

        ``func`` receives the attributes of the block's products and, for each entry, its basket
        index (in ascending order) and its product's row index in those attributes.
        """

        def unpack_and_apply(attrs: pa.Table, packed: pa.Table) -> pa.Table:
            packed = packed.sort_by("piece")
            slots = np.frombuffer(b"".join(packed["slots"].to_pylist()), "<i4")
            starts = np.frombuffer(b"".join(packed["starts"].to_pylist()), np.uint8)
            basket_ids = (
                np.unpackbits(starts, count=len(slots)).cumsum(dtype=np.int64) - 1
            )
            return func(attrs.sort_by("product_id"), basket_ids, slots)

        routed = self.routes.join(product_attrs, "product_id", "left")
        replicated = routed.withColumn("block", explode("blocks")).drop("blocks")
        grouped_attrs, grouped_entries = (
            df.repartitionById(self.count, "block").groupBy("block")
            for df in (replicated, self.packed)
        )
        return grouped_attrs.cogroup(grouped_entries).applyInArrow(
            unpack_and_apply, schema.toNullable()
        )
