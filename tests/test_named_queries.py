"""Tests for all named queries on typical, edge-case and empty data, against any reference SQL."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from cupel.catalogue import load_expected_sql, get_named_queries
from cupel.operators.skew import MAX_GROUP_ROWS_SETTING
from tests.comparing import assert_same_rows, run_sql, normalize_column_types

QUERIES = get_named_queries()
EXACT_QUERY_NAMES = [
    name for name, query in QUERIES.items() if load_expected_sql(query)
]

# Force the large-data code paths on a tiny dataset, in a time zone with daylight saving time.
STRESS_SETTINGS = {
    MAX_GROUP_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.crossJoin.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="module")
def results(request, spark, small_shop, awkward_shop, empty_shop):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    stress_session = spark.newSession()
    for setting in STRESS_SETTINGS.items():
        stress_session.conf.set(*setting)
    query_args = {
        "small_shop": (spark, small_shop),
        "awkward_shop": (stress_session, awkward_shop),
        "empty_shop": (spark, empty_shop),
    }

    def run_query(name: str, shop: str) -> tuple[list, list]:
        result = QUERIES[name](*query_args[shop])
        return normalize_column_types(result.dtypes), result.collect()

    selected = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["shop"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["small_shop", "awkward_shop", "empty_shop"])
@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_exact_query_matches_reference_sql(request, results, name, shop):
    columns, rows = results[name, shop].result()
    expected_columns, expected = run_sql(
        load_expected_sql(QUERIES[name]), request.getfixturevalue(shop)
    )
    assert columns == expected_columns
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("shop", ["awkward_shop", "empty_shop"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in EXACT_QUERY_NAMES]
)
def test_query_without_reference_sql_returns_finite_values_on_edge_cases(
    results, name, shop
):
    _, rows = results[name, shop].result()
    assert rows or shop == "empty_shop"
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize("shop", ["awkward_shop"])
@pytest.mark.parametrize(
    "name, column, descending",
    [
        ("daily_revenue", "order_day", False),
        ("orders_by_status", "total_orders", True),
        ("category_performance", "total_revenue", True),
    ],
)
def test_mart_is_sorted_with_nulls_lowest(results, name, shop, column, descending):
    sort_keys = [
        (row[column] is not None, row[column])
        for row in results[name, shop].result()[1]
    ]
    assert sort_keys == sorted(sort_keys, reverse=descending)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
