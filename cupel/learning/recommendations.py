"""Recommend products that each customer has not yet purchased.

Products that the same customers tend to buy are grouped into clusters (the ``taste`` column).
A customer is modelled as picking a cluster in proportion to their past purchases and then a
product by its popularity within that cluster or, occasionally, by its global popularity. The
top-N recommendations under this model are exact and need no customer-product cross join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    nullif,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cupel.analytics.basket_blocks import BasketBlocks
from cupel.operators.first_rows import top_n_per_key
from cupel.operators.joins import lookup_join, flag_matches
from cupel.operators.ordered import OrderedGroups, group_sum, running_sum
from cupel.sources.scratch import Scratch, materialize

NUM_CLUSTERS = 64
TRAINING_ITERATIONS = 3
# Global popularity has the same weight as this many of a customer's own purchases.
POPULARITY_WEIGHT = 10

# Sentinel cluster id for the whole catalogue. Learned clusters are numbered from 1.
_GLOBAL_CLUSTER = 0
_RANKS_PER_PAGE = 16
# Number of top-ranked products to broadcast per cluster. Few customers need more.
_LEADING_PLACES = 1_024
_PURCHASES_PER_BLOCK = 1_000_000


class Recommender:
    """Cluster-based recommender trained on purchases with ``customer_id`` and ``product_id``.

    Purchases are partitioned once into blocks that keep each customer's history together.
    ``tastes`` is the number of clusters and ``passes`` the number of training iterations. Each
    iteration sends the current cluster assignments to the blocks and aggregates their votes.
    """

    def __init__(
        self,
        purchases: DataFrame,
        tastes: int = NUM_CLUSTERS,
        passes: int = TRAINING_ITERATIONS,
    ):
        self._bought = materialize(
            purchases.select("customer_id", "product_id").distinct()
        )
        self._pairs = max(self._bought.count(), 1)
        buyer_counts_df = materialize(
            self._bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
        )
        histories_df = self._bought.dropna().withColumnRenamed(
            "customer_id", "order_id"
        )
        blocks = BasketBlocks.of(histories_df, _PURCHASES_PER_BLOCK)
        with Scratch() as scratch:
            self._products = scratch.store(_seed_clusters(buyer_counts_df, tastes))
            for _ in range(passes):
                self._products = scratch.replace(
                    self._products, self._reassigned_tastes(blocks)
                )
            scratch.keep(self._products)
        self._charts = materialize(_charts(self._products))

    def offers(self, count: int) -> DataFrame:
        """Return the top ``count`` unpurchased products per customer, with ``offer_rank`` and ``score``."""
        cluster_counts_df = _count_purchases_per_cluster(self._labelled()).dropna(
            subset="taste"
        )
        return self._best(cluster_counts_df.unionByName(self._owned_overall()), count)

    def popular_offers(self, count: int) -> DataFrame:
        """Return the popularity baseline: unpurchased products ranked by buyer count alone."""
        return self._best(self._owned_overall(), count)

    def _labelled(self) -> DataFrame:
        return lookup_join(
            self._bought, self._products.select("product_id", "taste"), "product_id"
        )

    def _owned_overall(self) -> DataFrame:
        purchase_counts_df = self._bought.groupBy("customer_id").agg(
            F.count("*").alias("owned")
        )
        return purchase_counts_df.withColumn("taste", lit(_GLOBAL_CLUSTER))

    def _reassigned_tastes(self, blocks: BasketBlocks) -> DataFrame:
        """Reassign each product to the cluster most overrepresented in its buyers' other purchases.

        Each buyer has one vote, split across the clusters of their other purchases, which limits
        the influence of accounts that buy everything.
        """
        cluster_sizes = (
            self._products.dropna(subset="taste")
            .groupBy("taste")
            .sum("buyers")
            .collect()
        )
        total_size = sum(size for _, size in cluster_sizes)
        priors = {cluster_id: size / total_size for cluster_id, size in cluster_sizes}
        assignments_df = _assign_clusters(
            _compute_cluster_votes(blocks, self._products), priors, blocks.count
        )
        joined_df = self._products.join(assignments_df, "product_id", "left")
        return joined_df.select(
            "product_id", "buyers", coalesce("winner", "taste").alias("taste")
        )

    def _best(self, cluster_counts_df: DataFrame, count: int) -> DataFrame:
        """Return each customer's top ``count`` offers from the clusters they have purchased from.

        A cluster's top ``count + owned`` ranks contain at least ``count`` unpurchased products
        that outrank the rest, so lower ranks can be pruned. Candidates from other clusters can
        also be pruned if they score below the product at that cutoff rank.
        """
        cutoff_rank = col("owned") + count
        pages = explode(sequence(lit(1), ceil(cutoff_rank / _RANKS_PER_PAGE)))
        cluster_weight = when(
            col("taste") != _GLOBAL_CLUSTER, col("owned") / col("size")
        ).otherwise(0.0)
        score = col("buyers") * (cluster_weight + POPULARITY_WEIGHT / self._pairs)

        def get_candidates(counts_df: DataFrame, rankings_df: DataFrame) -> DataFrame:
            paged_df = lookup_join(
                counts_df.withColumn("page", pages),
                rankings_df,
                ["taste", "page"],
                "inner",
            )
            return paged_df.filter(col("place") <= cutoff_rank)

        top_ranked_df = broadcast(self._charts.filter(col("place") <= _LEADING_PLACES))
        cutoffs_df = lookup_join(
            cluster_counts_df.withColumn("place", cutoff_rank),
            top_ranked_df,
            ["taste", "place"],
        )
        score_threshold = F.max(coalesce(score, lit(0.0))).over(
            Window.partitionBy("customer_id")
        )
        thresholds_df = cutoffs_df.select(
            *cluster_counts_df.columns, score_threshold.alias("floor")
        )
        broadcast_candidates_df = get_candidates(
            thresholds_df.filter(cutoff_rank <= _LEADING_PLACES), top_ranked_df
        )
        fallback_candidates_df = get_candidates(
            cluster_counts_df.filter(cutoff_rank > _LEADING_PLACES), self._charts
        )
        candidates_df = (
            broadcast_candidates_df.filter(score >= col("floor"))
            .drop("floor")
            .unionByName(fallback_candidates_df)
            .groupBy("customer_id", "product_id")
            .agg(F.max(score).alias("score"))
            .join(self._bought, ["customer_id", "product_id"], "anti")
        )
        sort_order = [desc("score"), "product_id"]
        top_offers_df = top_n_per_key(
            candidates_df, ["customer_id"], sort_order, count, "offer_rank"
        )
        return top_offers_df.select("customer_id", "offer_rank", "product_id", "score")


def hit_rate(offers: DataFrame, later_purchases: DataFrame) -> float | None:
    """Return the fraction of customers with offers who later purchased at least one of them."""
    purchased_df = later_purchases.select("customer_id", "product_id").distinct()
    by_customer = flag_matches(offers, purchased_df, "taken").groupBy("customer_id")
    hits_df = by_customer.agg(bool_or("taken").cast("int").alias("hit"))
    return hits_df.agg(avg("hit")).first()[0]


def _compute_cluster_votes(blocks: BasketBlocks, products: DataFrame) -> DataFrame:
    """Return parallel ``product_ids`` and ``votes`` arrays per block, cluster and product shard."""
    num_shards = blocks.count

    def compute_block_votes(
        block_products: pa.Table, buyer_indices: np.ndarray, product_indices: np.ndarray
    ) -> pa.Table:
        basket_sizes = np.bincount(buyer_indices)
        purchase_clusters = (
            block_products["taste"].fill_null(0).to_numpy()[product_indices]
        )
        other_counts = (basket_sizes - 1).repeat(basket_sizes)
        shard_ids = block_products["shard"].to_numpy()
        shard_order = np.argsort(shard_ids, kind="stable")
        product_ids = block_products["product_id"].combine_chunks()
        tables = []
        for cluster_id in range(1, max(purchase_clusters.max(), 1) + 1):
            in_cluster = purchase_clusters == cluster_id
            others_in_cluster = (
                np.bincount(
                    buyer_indices[in_cluster], minlength=len(basket_sizes)
                ).repeat(basket_sizes)
                - in_cluster
            )
            voting_rows = np.flatnonzero(others_in_cluster > 0)
            votes = np.bincount(
                product_indices[voting_rows],
                others_in_cluster[voting_rows] / other_counts[voting_rows],
                len(block_products),
            )
            voted_indices = shard_order[votes[shard_order] > 0]
            unique_shards, shard_starts = np.unique(
                shard_ids[voted_indices], return_index=True
            )
            offsets = np.append(shard_starts, len(voted_indices)).astype(np.int32)
            columns = {
                "shard": unique_shards,
                "taste": np.full(len(unique_shards), cluster_id, np.int32),
                "product_ids": pa.ListArray.from_arrays(
                    offsets, product_ids.take(voted_indices)
                ),
                "votes": pa.ListArray.from_arrays(
                    offsets, votes[voted_indices].astype(float)
                ),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    shard_col = pmod(xxhash64("product_id"), lit(num_shards)).cast("int").alias("shard")
    id_type = products.schema["product_id"].dataType.simpleString()
    schema = f"shard int, taste int, product_ids array<{id_type}>, votes array<double>"
    product_attributes_df = products.select("product_id", "taste", shard_col)
    return blocks.apply(
        product_attributes_df, compute_block_votes, StructType.fromDDL(schema)
    )


def _assign_clusters(
    votes: DataFrame, priors: dict[int, float], num_shards: int
) -> DataFrame:
    """Assign each product with votes to the cluster whose votes most exceed their expected value.

    Clusters are compared by Pearson residual. Ties go to the highest cluster id.
    """

    def select_best_clusters(shard_votes: pa.Table) -> pa.Table:
        shard_votes = shard_votes.sort_by("taste")
        product_ids, weights = (
            shard_votes[name].combine_chunks() for name in ("product_ids", "votes")
        )
        encoded_ids = product_ids.flatten().dictionary_encode()
        weights = weights.flatten().to_numpy()
        product_indices = encoded_ids.indices.to_numpy()
        offsets = product_ids.offsets.to_numpy()
        vote_totals = np.bincount(product_indices, weights)
        best_residuals = np.full(len(vote_totals), -np.inf)
        best_clusters = np.zeros(len(vote_totals), np.int32)
        cluster_ids, cluster_starts = np.unique(
            shard_votes["taste"].to_numpy(), return_index=True
        )
        for cluster_id, start, end in zip(
            cluster_ids, offsets[cluster_starts], offsets[[*cluster_starts[1:], -1]]
        ):
            observed = np.bincount(
                product_indices[start:end], weights[start:end], len(vote_totals)
            )
            expected = priors[cluster_id] * vote_totals
            residuals = np.round((observed - expected) / np.sqrt(expected), 9)
            is_best = (observed > 0) & (residuals >= best_residuals)
            best_residuals[is_best], best_clusters[is_best] = (
                residuals[is_best],
                cluster_id,
            )
        return pa.table({"product_id": encoded_ids.dictionary, "winner": best_clusters})

    id_type = votes.schema["product_ids"].dataType.elementType.simpleString()
    by_shard = votes.repartitionById(num_shards, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        select_best_clusters, f"product_id {id_type}, winner int"
    )


def _count_purchases_per_cluster(labelled_df: DataFrame) -> DataFrame:
    return labelled_df.groupBy("customer_id", "taste").agg(F.count("*").alias("owned"))


def _seed_clusters(products: DataFrame, tastes: int) -> DataFrame:
    """Seed one cluster from each of the ``tastes`` most popular products, leaving the rest unassigned."""
    top_products = products.orderBy(desc("buyers"), "product_id").take(tastes)
    seed_ids = lit([row.product_id for row in top_products]).cast("array<bigint>")
    cluster_id = nullif(array_position(seed_ids, col("product_id")).cast("int"), lit(0))
    return products.withColumn("taste", cluster_id)


def _charts(products: DataFrame) -> DataFrame:
    """Rank products by buyer count, both within their cluster and globally.

    ``place`` is the product's rank and ``size`` is the sum of buyer counts in that ranking.
    """
    entries_df = products.select(
        "product_id",
        "buyers",
        (-col("buyers")).alias("most_first"),
        explode(array_compact(array("taste", lit(_GLOBAL_CLUSTER)))).alias("taste"),
    )
    ranked = OrderedGroups.of(
        entries_df, ["taste"], ["most_first", "product_id"]
    ).measure(place=running_sum(lit(1)), size=group_sum("buyers"))
    return ranked.rows.withColumn("page", ceil(col("place") / _RANKS_PER_PAGE))
