"""Frequent itemset mining over order baskets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    sequence,
    sort_array,
)

from cupel.functions.money import safe_divide
from cupel.operators.joins import TILE_ROWS, lookup_join
from cupel.operators.skew import get_shuffle_partitions
from cupel.operators.unions import union_all
from cupel.sources.scratch import Scratch, materialize


def find_frequent_itemsets(
    order_items: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    min_baskets: int = 5,
) -> DataFrame:
    """Find all itemsets of two or more products that meet both ``min_support`` and ``min_baskets``.

    As in Apriori, each pass extends only the frequent itemsets, by one product. Each occurrence of
    an itemset carries the later products in its basket as candidate extensions. These are frequent
    themselves, so there are at most (mean basket size / ``min_support``) of them, which bounds the
    row size even for the largest order.
    """
    entries = materialize(order_items.select("order_id", "product_id").distinct())
    basket_count = entries.select("order_id").distinct().count()
    min_count = max(math.ceil(basket_count * min_support), min_baskets)

    def count_frequent(occurrences: DataFrame, key: str) -> DataFrame:
        counts = occurrences.groupBy(key).agg(count("*").alias("baskets"))
        return counts.filter(col("baskets") >= min_count)

    frequent_products = materialize(
        count_frequent(entries, "product_id").drop("baskets")
    )
    frequent = lookup_join(entries, frequent_products, "product_id", "semi").select(
        "order_id", array("product_id").alias("product_ids")
    )
    levels = []
    with Scratch() as scratch:
        candidates = scratch.store(_extend_itemsets(frequent))
        while True:
            levels.append(
                level := materialize(count_frequent(candidates, "product_ids"))
            )
            # A frequent itemset of size n requires n frequent subsets of size n - 1.
            if level.count() < len(levels) + 2:
                break
            frequent = lookup_join(
                candidates, level.select("product_ids"), "product_ids", "semi"
            )
            candidates = scratch.advance(_extend_itemsets(frequent))
    return union_all(levels).select(
        "product_ids",
        F.size("product_ids").alias("set_size"),
        "baskets",
        safe_divide("baskets", lit(basket_count)).alias("support"),
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Within each basket, merge pairs of frequent itemsets that differ only in their last product.

    Large prefix groups are split into chunks and repartitioned before pairing to avoid skew.
    """
    prefix = F.slice("product_ids", 1, F.size("product_ids") - 1).alias("stem")
    groups = occurrences.groupBy("order_id", prefix).agg(
        sort_array(collect_list(element_at("product_ids", -1))).alias("ends")
    )
    size = F.size("ends")
    chunk_size = greatest(floor(TILE_ROWS**2 / size), lit(1)).cast("int")
    chunks = groups.withColumn(
        "skipped", explode(sequence(lit(0), size - 1, chunk_size))
    )
    large = chunks.filter(size > TILE_ROWS).repartition(
        get_shuffle_partitions(groups.sparkSession)
    )
    chunk_items = posexplode(F.slice("ends", col("skipped") + 1, chunk_size)).alias(
        "position", "first"
    )
    exploded = chunks.filter(size <= TILE_ROWS).union(large).select("*", chunk_items)
    extensions = F.slice("ends", col("skipped") + col("position") + 2, size)
    return exploded.select(
        "order_id", "stem", "first", explode(extensions).alias("second")
    ).select("order_id", concat("stem", array("first", "second")).alias("product_ids"))
