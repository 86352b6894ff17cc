"""Tests for market basket analysis against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from cupel import Shop
from cupel.analytics.baskets import Baskets
from cupel.analytics.bundles import find_frequent_itemsets
from cupel.analytics.queries import product_copurchase_rank
from tests.comparing import assert_same_rows
from tests.costs import measured

ITEMS_SCHEMA = "order_id long, product_id long"


def random_baskets(seed: int) -> list[list[int]]:
    rng = random.Random(seed)
    sizes = [25, 25, *(rng.choice([1, 1, 2, 3, 5, 8]) for _ in range(60))]
    return [sorted(rng.sample(range(30), size)) for size in sizes]


def as_items(baskets: list[list[int]]) -> list[tuple[int, int]]:
    return [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ] * 2


@pytest.fixture
def small_tiles(monkeypatch):
    """Reduce the tile size so five-product baskets exercise the large-basket code paths."""
    for module in (
        "cupel.operators.joins",
        "cupel.analytics.baskets",
        "cupel.analytics.bundles",
    ):
        monkeypatch.setattr(f"{module}.TILE_ROWS", 4)


def test_repeated_pairs_are_counted_exactly_when_baskets_are_tiled(table, small_tiles):
    baskets = random_baskets(0)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    actual = Baskets.of(table(ITEMS_SCHEMA, *as_items(baskets))).repeated_pairs()
    expected = [(*pair, count) for pair, count in pair_counts.items() if count >= 2]
    assert_same_rows(actual.select("product_a", "product_b", "pair_baskets"), expected)


def test_single_large_order_avoids_pair_explosion(spark, table):
    large_order = spark.range(100_000).selectExpr("0L AS order_id", "id AS product_id")
    baskets = Baskets.of(
        large_order.union(table(ITEMS_SCHEMA, (1, 5), (1, 6), (1, -1)))
    )
    assert_same_rows(
        baskets.repeated_pairs().select("product_a", "product_b"), [(5, 6)]
    )
    outliers = baskets.neighbour_counts().filter("neighbours != 99999")
    assert_same_rows(outliers, [(5, 100_000), (6, 100_000), (-1, 2)])


def test_neighbour_counts_are_exact_for_overlapping_large_orders(spark, table):
    first, second = (
        spark.range(start, start + 100_000).selectExpr(
            f"{order}L AS order_id", "id AS product_id"
        )
        for order, start in enumerate([0, 40_000])
    )
    small_order = table(ITEMS_SCHEMA, (2, 5), (2, 50_000), (2, 139_999), (2, -1))
    counts = Baskets.of(first.union(second).union(small_order)).neighbour_counts()
    baseline_expr = "if(product_id BETWEEN 40000 AND 99999, 139999, 99999)"
    expected = [(5, 100_001), (139_999, 100_001), (50_000, 140_000), (-1, 3)]
    assert_same_rows(counts.filter(f"neighbours != {baseline_expr}"), expected)


def test_neighbour_counts_match_brute_force_for_mixed_basket_sizes(table, small_tiles):
    baskets = random_baskets(2)[2:30]
    adjacency = {
        p: {q for b in baskets if p in b for q in b}
        for basket in baskets
        for p in basket
    }
    actual = Baskets.of(table(ITEMS_SCHEMA, *as_items(baskets))).neighbour_counts()
    assert_same_rows(
        actual, [(product, len(ids) - 1) for product, ids in adjacency.items()]
    )


def test_finds_frequent_itemsets_of_every_size(table, small_tiles):
    baskets = random_baskets(1)[2:] + [[1, 2, 3, 4, 5, 6]] * 3
    itemsets = Counter(
        s for b in baskets for size in range(2, 9) for s in combinations(b, size)
    )
    actual = find_frequent_itemsets(
        table(ITEMS_SCHEMA, *as_items(baskets)), Fraction(1, 25), min_baskets=2
    )
    expected = [
        (list(products), count) for products, count in itemsets.items() if count >= 3
    ]
    assert_same_rows(actual.select("product_ids", "baskets"), expected)


@pytest.mark.parametrize("shop", ["small_shop", "awkward_shop"])
def test_copurchase_scores_match_exact_pagerank(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    if shop == "awkward_shop":
        request.getfixturevalue("small_tiles")
    items = (
        Shop(spark, data_dir)
        .silver("order_items")
        .select("order_id", "product_id")
        .collect()
    )
    (orders, rows), (products, columns) = (
        np.unique(v, return_inverse=True) for v in zip(*items)
    )
    incidence = np.zeros((len(orders), len(products)))
    incidence[rows, columns] = 1
    weights = incidence.T @ incidence
    np.fill_diagonal(weights, 0)
    has_edges = weights.any(axis=0)
    weights = weights[has_edges][:, has_edges]
    num_nodes = has_edges.sum()
    coefficients = np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(num_nodes, 0.15 / num_nodes)
    )

    actual = sorted(product_copurchase_rank(spark, data_dir).collect())
    assert [row[:2] for row in actual] == list(
        zip(products[has_edges], (weights > 0).sum(axis=0))
    )
    assert [row.score for row in actual] == pytest.approx(expected_scores, rel=1e-3)
    assert sum(row.score for row in actual) == pytest.approx(1, abs=1e-9)


def test_copurchase_rank_is_empty_without_orders(spark, empty_shop):
    assert product_copurchase_rank(spark, empty_shop).isEmpty()


def test_partner_sums_are_exact_across_blocks_and_chunks(
    table, small_tiles, monkeypatch
):
    monkeypatch.setattr("cupel.analytics.basket_blocks.MAX_BLOCK_ENTRIES", 20)
    monkeypatch.setattr("cupel.analytics.basket_blocks._ENTRIES_PER_ROW", 8)
    baskets, expected = random_baskets(3), Counter()
    for basket in (basket for basket in baskets if len(basket) > 1):
        expected.update({product: float(sum(basket) - product) for product in basket})
    values = table("product_id long, value double", *((n, float(n)) for n in range(30)))
    actual = Baskets.of(table(ITEMS_SCHEMA, *as_items(baskets))).partner_sums(values)
    assert dict(actual.collect()) == dict(expected)


def test_partner_sums_shuffle_small_fraction_of_input_rows(spark):
    items = spark.range(40_000).selectExpr(
        "id DIV 4 AS order_id", "id % 101 AS product_id"
    )
    baskets = Baskets.of(items)
    values = spark.range(101).selectExpr("id product_id", "1D value")
    baskets.partner_sums(values).collect()
    with measured(spark) as metrics:
        assert (
            sum(row.partner_sum for row in baskets.partner_sums(values).collect())
            == 120_000
        )
    assert 0 < metrics.shuffled_rows < 4_000
