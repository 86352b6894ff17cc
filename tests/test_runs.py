"""Tests for run logs, the publish quality gate, deletes, erasure and catalog-backed layers."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cupel import (
    CatalogLayer,
    TableRules,
    build_silver,
    publish_if_sound,
    sync_deletes,
)
from cupel.catalogue import load_expected_sql
from cupel.plans import layers, queries
from cupel.plans.gate import DECISIONS_TABLE
from cupel.plans.marts import Mart
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.failures import run_with_crashes

FIRST, SECOND, THIRD = (datetime(2024, month, 1) for month in (1, 2, 3))
PRICES_SCHEMA = "id int, price int"
RULES = {"t": TableRules("id", positive_fields=["price"])}
MARTS = {"total": Mart(lambda df: df.selectExpr("sum(price) AS total_revenue"), ("t",))}


def test_blocked_run_preserves_last_published_marts(warehouse, table):
    def publish(run_at: datetime, *rows: tuple) -> list[str]:
        warehouse.landing.land("t", str(run_at.month), table(PRICES_SCHEMA, *rows))
        job = partial(
            publish_if_sound, warehouse.landing, warehouse, 0.3, run_at, RULES, MARTS
        )
        return run_with_crashes(job) if run_at == SECOND else job()

    assert publish(FIRST) == ["t"]
    assert not warehouse.gold.table("total").exists()
    assert publish(SECOND, *((row_id, int(row_id >= 3)) for row_id in range(10))) == []
    assert publish(THIRD, (10, 0), (11, 100)) == ["t"]
    assert_same_rows(warehouse.gold.read("total"), [(7,)])
    assert warehouse.silver.read("t").count() == 8
    assert_same_rows(
        warehouse.runs.read(DECISIONS_TABLE).select("run_at", "reject_rate", "blocks"),
        [(FIRST, None, True), (SECOND, 0.3, False), (THIRD, 1 / 3, True)],
    )


def test_quality_gate_report_lists_marts_from_published_run(spark, small_shop):
    report = queries.gold_publish_gate(spark, small_shop, reject_limits=(0, 1))
    assert all(
        "orders" in row.blocked_by and row[3:] == (None,) * 3 for row in report.take(5)
    )
    published = report.filter("run_no = 2 AND published_run = 2 AND blocked_by = ''")
    expected = (
        f"SELECT * EXCLUDE (counted) FROM ({load_expected_sql(queries.gold_layer)})"
    )
    assert_matches_sql(
        published.select("mart", "row_count", "total_revenue"), expected, small_shop
    )


def test_silver_builds_from_catalog_table_written_by_another_job(
    spark, warehouse, table
):
    upstream_bronze = CatalogLayer(spark, "bronze", "another_job")
    table(PRICES_SCHEMA, (1, 5), (2, 0)).write.saveAsTable("another_job.t", "json")
    run = build_silver(upstream_bronze, warehouse.silver, RULES, FIRST)
    assert_same_rows(warehouse.silver.read("t"), [(1, 5)])
    assert_same_rows(
        run.metrics(), [(FIRST, "t", "positive", "SILVER", 2, 1, 1, False)]
    )
