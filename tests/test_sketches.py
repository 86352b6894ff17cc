"""Tests for sketch-based estimates against exact results."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from cupel import Shop
from cupel.sketches import queries
from cupel.sketches.distributions import buyers_per_period, daily_buyer_sketches
from cupel.sketches.membership import KeyBloomFilter


@pytest.fixture(params=["medium_shop", "awkward_shop", "empty_shop"])
def shop(spark, request) -> Shop:
    return Shop(spark, request.getfixturevalue(request.param))


def test_approx_distinct_buyers_are_within_tolerance(spark, shop):
    buyers = defaultdict(list, {("all", None): []})
    for order in shop.dated_orders().collect():
        day = order.order_date.date()
        period_starts = day, day.replace(day=1), day.replace(month=1, day=1), None
        for period in zip(["day", "month", "year", "all"], period_starts):
            buyers[period].append(order.customer_id)
    actual = queries.approx_distinct_buyers(spark, shop.data_dir).collect()
    assert {row[:2]: row.total_orders for row in actual} == {
        k: len(v) for k, v in buyers.items()
    }
    for row in actual:
        assert row.buyers == pytest.approx(len(set(buyers[row[:2]])), rel=0.05, abs=2)


def test_daily_sketches_stay_small_and_merge_without_double_counting(spark):
    day = "date_add(DATE '2024-01-01', int(id % 2)) AS order_date"
    sketches = daily_buyer_sketches(
        spark.range(1_000_000).selectExpr(day, "id DIV 2 customer_id")
    )
    assert all(len(row.buyers) < 20_000 for row in sketches.collect())
    for period in buyers_per_period(sketches).collect():
        assert period.buyers == pytest.approx(500_000, rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, shop):
    amounts_by_month = defaultdict(list)
    for order in shop.dated_orders().dropna(subset="total_amount").collect():
        amounts_by_month[order.order_date.date().replace(day=1)].append(
            order.total_amount
        )
    actual = queries.approx_order_value_quantiles(spark, shop.data_dir).collect()
    assert len(actual) == 5 * len(amounts_by_month)
    for month, percentile, order_count, amount in actual:
        amounts = amounts_by_month[month]
        assert order_count == len(amounts) and amount in amounts
        assert (
            sum(other <= amount for other in amounts)
            >= (percentile / 100 - 0.005) * order_count
        )
        assert (
            sum(other < amount for other in amounts)
            <= (percentile / 100 + 0.005) * order_count
        )


def test_hot_keys_are_keys_with_at_least_one_percent_of_rows(spark, shop):
    expected = set()
    for table, column in queries.JOIN_KEYS.items():
        counts = Counter(
            row[0] for row in shop.raw(table).select(column).dropna().collect()
        )
        total = counts.total()
        expected |= {
            (table, column, k, total, n) for k, n in counts.items() if 100 * n >= total
        }
    assert set(queries.approx_hot_keys(spark, shop.data_dir).collect()) == expected


def test_orphan_screen_has_no_false_positives_and_few_false_negatives(spark, shop):
    order_ids = {row.order_id for row in shop.raw("orders").collect()} - {None}
    items = (
        shop.raw("order_items")
        .select("arrival_no", "order_item_id", "order_id")
        .collect()
    )
    orphans = {item for item in items if item.order_id not in order_ids}
    flagged = set(queries.approx_orphan_screen(spark, shop.data_dir).collect())
    missed = {item.order_id for item in orphans - flagged}
    assert flagged <= orphans and None not in missed and len(missed) <= 2


def test_bloom_filter_supports_incremental_batches(spark, warehouse):
    bloom_filter = KeyBloomFilter(warehouse.bronze.table("keys"))
    bloom_filter.add("one", spark.range(10_000), "id", capacity=20_000)
    bloom_filter.add("two", spark.range(10_000, 20_000).selectExpr("int(id)"), "id")
    absent = bloom_filter.absent(spark.range(40_000), "id")
    assert absent.filter("id < 20000").isEmpty()
    assert absent.count() > 19_950
    assert bloom_filter.table.read().count() < 1_000
