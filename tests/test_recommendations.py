"""Tests for the recommender against a brute-force reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from cupel.learning import recommendations
from cupel.learning.recommendations import POPULARITY_WEIGHT, Recommender
from tests.comparing import assert_same_rows
from tests.costs import measured


def expected_recommendations(
    baskets: list[set[int]], num_clusters: int, iterations: int, top_k: int
) -> list[tuple]:
    buyers = Counter(product for products in baskets for product in products)
    clusters = dict(
        zip(sorted(buyers, key=lambda p: (-buyers[p], p)), range(1, num_clusters + 1))
    )

    def count_cluster_purchases() -> Counter:
        return Counter(
            clusters[p] for products in baskets for p in products if p in clusters
        )

    for _ in range(iterations):
        votes_by_product, sizes = defaultdict(Counter), count_cluster_purchases()
        for products in baskets:
            for product in products:
                for other in products & clusters.keys() - {product}:
                    votes_by_product[product][clusters[other]] += 1 / (
                        len(products) - 1
                    )
        for product, votes in votes_by_product.items():
            expected = {c: sizes[c] / sizes.total() * votes.total() for c in votes}
            scores = {
                c: round((votes[c] - expected[c]) / math.sqrt(expected[c]), 9)
                for c in votes
            }
            clusters[product] = max(zip(scores.values(), scores))[1]

    rows, sizes = [], count_cluster_purchases()
    for customer, products in enumerate(baskets):
        affinity = {
            c: sum(clusters.get(p) == c for p in products) / sizes[c] for c in sizes
        }
        ranked = sorted(
            (
                -buyers[p]
                * (
                    affinity.get(clusters.get(p), 0)
                    + POPULARITY_WEIGHT / buyers.total()
                ),
                p,
            )
            for p in buyers.keys() - products
        )
        rows += [
            (customer, rank, p) for rank, (_, p) in enumerate(ranked[:top_k], start=1)
        ]
    return rows


@pytest.mark.parametrize("leading_places", [6, 1_024])
def test_recommendations_match_brute_force_top_k(table, monkeypatch, leading_places):
    monkeypatch.setattr(recommendations, "_LEADING_PLACES", leading_places)
    monkeypatch.setattr(recommendations, "_PURCHASES_PER_BLOCK", 80)
    rng = random.Random(0)
    weights = [1 / rank for rank in range(1, 61)]
    baskets = [
        set(rng.choices(range(60), weights, k=rng.randint(1, 9))) for _ in range(50)
    ]
    rows = (
        (customer, p) for customer, products in enumerate(baskets) for p in products
    )
    actual = Recommender(
        table("customer_id long, product_id long", *rows), 4, 2
    ).offers(3)
    assert_same_rows(actual.drop("score"), expected_recommendations(baskets, 4, 2, 3))


def test_votes_are_aggregated_before_shuffle(spark):
    product = "if(id % 100 < 64, id % 100, id) AS product_id"
    purchases = spark.range(10_000, numPartitions=2).selectExpr(
        "id DIV 100 customer_id", product
    )
    with measured(spark) as metrics:
        Recommender(purchases, tastes=64, passes=1)
    assert 0 < metrics.shuffled_rows < 3_600 * 64
