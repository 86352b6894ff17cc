"""Identity resolution for customer accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, nullif

from cupel.functions.text import folded
from cupel.operators.components import connected_components
from cupel.operators.joins import lookup_join
from cupel.operators.similarity import pairs_within_one_edit
from cupel.sources.scratch import materialize

NAME_AND_ADDRESS = ["first_name", "last_name", "country", "city"]


def find_similar_names(customers: DataFrame) -> DataFrame:
    """Find pairs of accounts in the same city whose full names are within edit distance 1."""
    complete = _normalize_match_columns(customers, NAME_AND_ADDRESS).dropna()
    accounts = complete.withColumn("name", concat_ws(" ", "first_name", "last_name"))
    pairs = pairs_within_one_edit(accounts, "customer_id", ["country", "city"], "name")
    return pairs.toDF("customer_id_a", "customer_id_b", "edit_distance")


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Return every account with its cluster id (the lowest member id) and cluster size.

    Accounts are linked transitively by a shared email or a shared name and address. Each is linked
    to the lowest id with the same value, so a placeholder used by many accounts adds one edge per
    account rather than one per pair.
    """
    accounts = materialize(
        _normalize_match_columns(customers, ["email", *NAME_AND_ADDRESS])
    )

    def build_edges(candidates: DataFrame, match_keys: list[str]) -> DataFrame:
        groups = candidates.groupBy(*match_keys).agg(
            F.min("customer_id").alias("b"), count("*").alias("accounts")
        )
        matched = lookup_join(
            candidates, groups.filter("accounts > 1"), match_keys, "inner"
        )
        return matched.select(col("customer_id").alias("a"), "b")

    edges = build_edges(
        accounts.filter(col("email").contains("@")), ["email"]
    ).unionByName(
        build_edges(accounts.dropna(subset=NAME_AND_ADDRESS), NAME_AND_ADDRESS)
    )
    members = connected_components(edges).withColumnRenamed("node", "customer_id")
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return accounts.join(
        lookup_join(members, clusters, "component"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _normalize_match_columns(customers: DataFrame, columns: list[str]) -> DataFrame:
    """Select the id and normalized columns. Empty strings become null so they never match."""
    normalized = (nullif(folded(name), lit("")).alias(name) for name in columns)
    return customers.select("customer_id", *normalized)
