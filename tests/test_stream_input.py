"""Streaming and batch reads return the same rows, regardless of how the files were landed."""

from __future__ import annotations

import os
import time
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from cupel import TableRules, Warehouse, build_bronze
from cupel.catalogue import load_expected_sql, get_named_queries
from cupel.session import run_concurrently
from cupel.sources.compaction import compact
from cupel.sources.landing import LandingZone
from cupel.streaming.layers import feed_bronze
from tests.comparing import assert_matches_sql, assert_same_rows

NOW = datetime(2025, 1, 1)
MONTH_SECONDS = 31 * 86_400
RULES = TableRules("id")


@pytest.fixture
def rows(table):
    def build_df(*values: tuple, quantity_type: str = "long"):
        df = table(f"arrival_no long, id long, quantity {quantity_type}", *values)
        return df.withColumn("landed_at", lit("2024-01-01").cast("timestamp_ntz"))

    return build_df


@pytest.fixture
def agree(warehouse, rows):
    """Return a helper that catches the stream up and asserts it matches a fresh batch run."""

    def assert_stream_matches_batch() -> None:
        feed_bronze(warehouse, "t", rows().schema, RULES, run_at=NOW).awaitTermination()
        batch_bronze = Warehouse.temporary(warehouse.spark).bronze
        build_bronze(warehouse.landing, batch_bronze, {"t": RULES}, NOW)
        for table_name in "t", "quarantine":
            assert_same_rows(
                warehouse.bronze.read(table_name), batch_bronze.read(table_name)
            )

    return assert_stream_matches_batch


def test_streams_handle_multi_file_loads_with_old_and_reversed_mtimes(
    spark, awkward_shop, monkeypatch
):
    original_land = LandingZone.land

    def land_backdated_files(landing: LandingZone, table: str, name: str, rows) -> None:
        original_land(landing, table, name, rows.repartitionByRange(3, "arrival_no"))
        paths = sorted(Path(landing.root).glob(f"{table}/*/part-*"))
        for age_months, path in enumerate(
            [*paths, Path(landing.notices(table), f"load-{name}")]
        ):
            if name in str(path):
                os.utime(path, (time.time() - age_months * MONTH_SECONDS,) * 2)

    monkeypatch.setattr(LandingZone, "land", land_backdated_files)
    queries = [
        query
        for name, query in get_named_queries().items()
        if name.startswith("stream_")
    ]
    results = run_concurrently(
        spark, (partial(query, spark, awkward_shop) for query in queries)
    )
    assert len(queries) == 7
    for query, result_df in zip(queries, results):
        assert_matches_sql(result_df, load_expected_sql(query), awkward_shop)


def test_load_is_ingested_exactly_once_and_only_when_complete(warehouse, rows, agree):
    landing = warehouse.landing

    def write_incomplete_load(name: str, df) -> Path:
        landing.loads("t").append(name, df)
        (success_marker,) = Path(landing.folder("t")).glob(f"*-{name}/_SUCCESS")
        success_marker.unlink()
        return success_marker

    landing.land("t", "first", rows((1, 1, 1)))
    write_incomplete_load("retried", rows((2, 2, 1), (3, 3, 1)))
    slow_load_marker = write_incomplete_load("slow", rows((4, 4, 1)))
    agree()
    slow_load_marker.touch()
    landing.land("t", "slow", rows((4, 4, 1)))
    agree()
    landing.land("t", "retried", rows((2, 2, 1), (3, 3, 1)))
    agree()
    assert warehouse.bronze.read("t").count() == 4


def test_compaction_does_not_skip_or_reprocess_rows(warehouse, rows, agree):
    landing = warehouse.landing
    landing.land("t", "read", rows((1, 1, 1), (2, 1, 2)))
    agree()
    for row_id in 3, 4:
        landing.land("t", f"unread-{row_id}", rows((row_id, row_id, 1)))
        compact(landing, "t")
        for path in landing.retired_files("t"):
            Path(landing.folder("t"), path).unlink(missing_ok=True)
        agree()


def test_stream_handles_duplicate_rows_and_type_widening(warehouse, rows, agree):
    for load_name in "once", "twice":
        warehouse.landing.land("t", load_name, rows((7, 1, 1), (7, 1, 1)))
    warehouse.landing.land("t", "later", rows((1, 1, 9)))
    agree()
    warehouse.landing.land(
        "t", "wider", rows((8, 2, 0.5), (9, 2, 1.5), quantity_type="double")
    )
    agree()
    assert_same_rows(warehouse.bronze.read("t").select("quantity"), [(1.0,), (0.5,)])
