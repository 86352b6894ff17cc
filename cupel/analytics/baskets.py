"""Market basket analysis. A basket is the set of products in one order.

One order may contain much of the catalogue, so this module avoids enumerating all pairs of a very
large basket. Each product's largest basket is stored as its ``home``. Co-occurrences in the home
basket are derived from its size or from a single lookup, and only the product's smaller baskets
are expanded into pairs. An order that is the home basket of all its products generates no pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count_if,
    explode,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cupel.analytics.basket_blocks import BasketBlocks
from cupel.functions.money import safe_divide
from cupel.operators.joins import TILE_ROWS, lookup_join, flag_matches, tiled_join
from cupel.operators.ordered import OrderedGroups, group_sum, running_sum
from cupel.operators.unions import union_all
from cupel.sources.scratch import materialize

_MAX_PAIRS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Baskets:
    """Materialized basket contents shared by the analyses in this package."""

    entries: DataFrame
    """One row per ``order_id`` and ``product_id``, with the basket's ``size``."""
    count: int
    """The number of baskets."""
    largest: int
    """The size of the largest basket."""

    @classmethod
    def of(cls, order_items: DataFrame) -> Baskets:
        """Build baskets from order items, ignoring quantities and duplicate lines."""
        distinct_items = materialize(
            order_items.select("order_id", "product_id").distinct()
        )
        baskets = OrderedGroups.of(distinct_items, ["order_id"], ["product_id"])
        one = lit(1)
        entries = materialize(
            baskets.measure(size=group_sum(one), place=running_sum(one)).rows
        )
        basket_count, max_size = entries.agg(
            count_if(col("place") == 1), F.max("size")
        ).first()
        return cls(entries.drop("place"), basket_count, max_size or 0)

    @cached_property
    def products(self) -> DataFrame:
        """Per-product ``baskets`` count, ``home`` basket and ``weight`` (total co-occurrences)."""
        return materialize(
            self.entries.groupBy("product_id").agg(
                F.count("*").alias("baskets"),
                F.max(struct("size", "order_id")).alias("home"),
                F.sum(col("size") - 1).alias("weight"),
            )
        )

    def repeated_pairs(self) -> DataFrame:
        """Return product pairs that share at least two baskets, with confidence and lift.

        Of the baskets that two products share, only the largest can be the home basket of either.
        A pair with two shared baskets therefore co-occurs in at least one non-home basket, and
        counting only those misses at most one: the smaller of the two home baskets, if it also
        contains the other product.
        """
        with_counts = self._visited(self._away_from_home(self.entries))
        non_home = with_counts.select("order_id", "visitors", "product_id")
        left, right = (
            non_home.withColumnRenamed("product_id", f"product_{side}") for side in "ab"
        )
        pairs = (
            tiled_join(left, right, "order_id", "visitors", "visitors")
            .filter("product_a < product_b")
            .groupBy("product_a", "product_b")
            .agg(F.count("*").alias("met_away"))
        )
        product_stats = self.products.select("product_id", "baskets", "home")
        for side in "ab":
            side_stats = product_stats.toDF(
                f"product_{side}", f"baskets_{side}", f"home_{side}"
            )
            pairs = lookup_join(pairs, side_stats, f"product_{side}")
        use_home_a = col("home_a") <= col("home_b")
        join_keys = {
            "order_id": least("home_a", "home_b")["order_id"],
            "product_id": when(use_home_a, col("product_b")).otherwise(
                col("product_a")
            ),
        }
        pairs = flag_matches(
            pairs.withColumns(join_keys), self.entries.select(*join_keys), "met_at_home"
        )
        pair_count = col("met_away") + col("met_at_home").cast("long")
        return pairs.filter(pair_count >= 2).select(
            "product_a",
            "product_b",
            pair_count.alias("pair_baskets"),
            safe_divide(pair_count, "baskets_a").alias("confidence_ab"),
            safe_divide(pair_count, "baskets_b").alias("confidence_ba"),
            (
                safe_divide(pair_count, "baskets_a")
                * safe_divide(lit(self.count), "baskets_b")
            ).alias("lift"),
        )

    def neighbour_counts(self) -> DataFrame:
        """Return each product's exact number of distinct co-purchased products as ``neighbours``.

        Small baskets are expanded into distinct pairs. For large baskets, a product's neighbours
        are the other products in its home basket plus those it only co-occurs with elsewhere.
        Products in exactly the same large baskets form an equivalence class, identified by
        ``twin``. Neighbours in those baskets are counted once per class, so overlapping large
        orders are never expanded into product pairs.
        """
        pairs = self._met_in_ordinary_baskets().withColumn("members", lit(1))
        if self.largest > TILE_ROWS:
            pairs = self._with_large_baskets(pairs)
        other_counts = pairs.groupBy("product_id").agg(
            F.sum("members").alias("elsewhere")
        )
        large_home_count = when(col("home.size") > TILE_ROWS, col("home.size") - 1)
        neighbour_count = zeroifnull(large_home_count) + zeroifnull("elsewhere")
        with_counts = self.products.join(other_counts, "product_id", "left")
        return with_counts.select("product_id", neighbour_count.alias("neighbours"))

    def partner_sums(self, values: DataFrame) -> DataFrame:
        """Sum ``value`` over the other products in each product's baskets as ``partner_sum``.

        Subtracting the product's own value from the basket total avoids generating pairs. Small
        baskets are aggregated per block, and large ones with a join that can be split across tasks.
        """
        partials = self._blocks.partner_sums(values)
        value = col("value")
        if self.largest > TILE_ROWS:
            large = lookup_join(
                self.entries.filter(col("size") > TILE_ROWS), values, "product_id"
            )
            totals = large.groupBy("order_id").agg(F.sum(value).alias("total"))
            with_totals = lookup_join(large, totals, "order_id")
            partials = partials.union(
                with_totals.select("product_id", col("total") - value)
            )
        return partials.groupBy("product_id").agg(F.sum(value).alias("partner_sum"))

    @property
    def _ordinary(self) -> DataFrame:
        return self.entries.filter(col("size").between(2, TILE_ROWS))

    @cached_property
    def _blocks(self) -> BasketBlocks:
        return BasketBlocks.of(self._ordinary)

    def _met_in_ordinary_baskets(self) -> DataFrame:
        """Return distinct ``(product_id, other)`` pairs in small baskets, in both directions."""
        num_pairs = self._ordinary.agg(F.sum((col("size") - 1) / 2)).first()[0] or 0
        cores = self.entries.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(cores, math.ceil(num_pairs / _MAX_PAIRS_PER_TASK))
        pairs = (
            self._ordinary.repartition(num_partitions, "order_id")
            .groupBy("order_id")
            .agg(collect_list("product_id").alias("products"))
            .select(explode("products").alias("low"), "products")
            .select("low", explode("products").alias("high"))
            .filter("low < high")
            .distinct()
        )
        both_directions = stack(lit(2), "low", "high", "high", "low")
        return pairs.select(both_directions.alias("product_id", "other"))

    def _away_from_home(self, entries: DataFrame) -> DataFrame:
        home_baskets = self.products.select("product_id", "home")
        with_home = lookup_join(entries.filter("size > 1"), home_baskets, "product_id")
        return with_home.filter(col("order_id") != col("home.order_id"))

    def _met_away_from_home(self, entries: DataFrame) -> DataFrame:
        """Pair each ``product_id`` with every co-occurring ``other`` not in its home basket."""
        non_home = self._away_from_home(entries).select(
            "order_id", "size", "product_id", col("home.order_id").alias("home_id")
        )
        others = entries.withColumnRenamed("product_id", "other")
        cooccurrences = tiled_join(non_home, others, "order_id", "size", "size")
        home_entries = self.entries.selectExpr(
            "order_id AS home_id", "product_id AS other"
        )
        pairs = cooccurrences.select("product_id", *home_entries.columns).distinct()
        return lookup_join(pairs, home_entries, home_entries.columns, "anti").drop(
            "home_id"
        )

    def _with_large_baskets(self, small_basket_pairs: DataFrame) -> DataFrame:
        """Return partial neighbour counts (``members``) outside a product's large home basket."""
        large = self.entries.filter(col("size") > TILE_ROWS)
        hashes = (bit_xor(xxhash64(lit(seed), "order_id")) for seed in (0, 1))
        signatures = large.groupBy("product_id").agg(struct(*hashes).alias("baskets"))
        classes = signatures.groupBy("baskets").agg(
            F.min("product_id").alias("twin"), F.count("*").alias("members")
        )
        class_members = materialize(
            lookup_join(signatures, classes, "baskets").drop("baskets")
        )
        representatives = class_members.filter("product_id = twin").select(
            "product_id", "members"
        )
        class_entries = materialize(large.join(representatives, "product_id", "semi"))

        weighted = lookup_join(
            self._met_away_from_home(class_entries),
            representatives.toDF("other", "members"),
            "other",
        )
        class_totals = (
            weighted.groupBy("product_id").sum("members").toDF("twin", "members")
        )
        class_map = class_members.select("product_id", "twin")
        large_counts = lookup_join(class_map, class_totals, "twin", "inner")

        join_keys = ["twin", "other_twin"]
        class_baskets = class_entries.select("order_id", "product_id")
        pairs = lookup_join(small_basket_pairs, class_map, "product_id")
        pairs = materialize(
            lookup_join(pairs, class_map.toDF("other", "other_twin"), "other")
        )
        candidates = (
            pairs.select(join_keys)
            .distinct()
            .join(class_baskets.toDF("order_id", "twin"), "twin")
        )
        overlap = candidates.join(
            class_baskets.toDF("order_id", "other_twin"), ["order_id", "other_twin"]
        )
        small_only = lookup_join(
            pairs, overlap.select(join_keys).distinct(), join_keys, "anti"
        )
        return union_all(
            df.select("product_id", "members") for df in (large_counts, small_only)
        )

    def _visited(self, entries: DataFrame) -> DataFrame:
        """Add ``visitors``, an upper bound on the number of non-home entries in each basket.

        Small baskets use their size. Large baskets use an exact count and are dropped if it is 0.
        """
        size = col("size")
        if self.largest <= TILE_ROWS:
            return entries.withColumn("visitors", size)
        upper_bound = when(size <= TILE_ROWS, size).otherwise(col("visitors"))
        with_counts = lookup_join(entries, self._visitors_of_large_baskets, "order_id")
        return with_counts.withColumn("visitors", upper_bound).dropna(subset="visitors")

    @cached_property
    def _visitors_of_large_baskets(self) -> DataFrame:
        large = self._away_from_home(self.entries).filter(col("size") > TILE_ROWS)
        return materialize(
            large.groupBy("order_id").agg(F.count("*").alias("visitors"))
        )
