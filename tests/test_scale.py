"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

from __future__ import annotations

import io
from contextlib import redirect_stdout
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

import cupel
from cupel.catalogue import get_named_queries
from cupel.incremental.bronze import merge_into_bronze
from cupel.operators import joins
from cupel.operators.first_rows import keep_first
from cupel.operators.joins import flag_matches
from cupel.operators.ordered import OrderedGroups, running_sum
from cupel.quality.rules import get_referenced_parents
from cupel.session import cached
from tests.comparing import get_physical_plan

ROW_COUNT = 240_000


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Disable auto-broadcast and return rows where a third share one key and a third have null."""
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id AS arrival_no", key_expr
    )


def largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    tasks = rows.select(
        spark_partition_id().alias("task"), F.hash("*").alias("content")
    )
    sizes = (
        tasks.groupBy("task").agg(count("*").alias("size"), F.max("content")).collect()
    )
    assert sum(task.size for task in sizes) == ROW_COUNT
    return max(task.size for task in sizes) / ROW_COUNT


def test_bronze_checks_avoid_skew_on_duplicate_and_null_ids(skewed):
    assert (
        largest_task_share(
            cupel.run_bronze_checks(skewed, "key", ["key"], "t").verdicts
        )
        < 0.1
    )


def test_referential_integrity_check_avoids_skew_on_hot_foreign_key(skewed):
    result = cupel.check_referential_integrity(skewed, "key", skewed, "key", "t")
    assert largest_task_share(result.verdicts) < 0.1


def test_consecutive_lookups_on_same_key_avoid_skew(skewed):
    keys = skewed.select("key").distinct()
    assert (
        largest_task_share(
            flag_matches(flag_matches(skewed, keys, "once"), keys, "twice")
        )
        < 0.1
    )


def test_cached_join_avoids_skew(skewed):
    flagged = flag_matches(skewed, skewed.select("key").distinct(), "found")
    with cached(flagged):
        assert largest_task_share(flagged) < 0.1


def test_global_running_total_is_distributed_across_tasks(skewed):
    groups = OrderedGroups.of(skewed, [], ["arrival_no"])
    assert largest_task_share(groups.measure(place=running_sum(lit(1))).rows) < 0.1


def test_keep_first_applies_window_group_limit_before_shuffle(skewed):
    before_shuffle = get_physical_plan(
        keep_first(skewed, ["key"], ["arrival_no"])
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in before_shuffle


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_shop):
    plan = get_physical_plan(get_named_queries()["revenue_trend"](spark, small_shop))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
    assert "ReadSchema: struct<customer_id:bigint>" in plan
    assert "status" not in plan and "email" not in plan


def test_merge_pushes_batch_id_ranges_down_to_target_scan(spark, warehouse, table):
    target = warehouse.bronze.keyed_table("t", ["id"])
    target.replace("one", spark.range(100))
    with mock.patch.object(joins, "MAX_ID_RANGES", 2):
        matched = target.read(only=table("id long", 3, *range(90, 120, 5)))
    with redirect_stdout(io.StringIO()) as plan:
        matched.explain("formatted")
    assert "GreaterThanOrEqual(id,3),LessThanOrEqual(id,3)" in plan.getvalue()
    assert "GreaterThanOrEqual(id,90),LessThanOrEqual(id,115)" in plan.getvalue()
    assert sorted(matched.collect()) == [(3,), (90,), (95,)]


def shuffled_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the application so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


@pytest.mark.parametrize("key", ["id", "string(id)"])
def test_batch_shuffle_size_does_not_scale_with_target_size(
    spark, configure, monkeypatch, key
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 0)
    rules = cupel.TableRules("key", fk_column="key", ref_table="t")

    def measure_shuffle_bytes(target_size: int) -> int:
        layer = cupel.Warehouse.temporary(spark).bronze
        columns = (f"{key} key", "id arrival_no")
        for name in "t", "current":
            layer.table(name).replace(
                "old", spark.range(target_size).selectExpr(*columns)
            )
        batch_df = spark.range(0, target_size, target_size // 2_000).selectExpr(
            *columns
        )
        bytes_before = shuffled_bytes(spark)
        merge_into_bronze(layer, "t", rules, "new", batch_df, None)
        layer.keyed_table("current", ["key"]).upsert("new", batch_df, ["arrival_no"])
        parents = get_referenced_parents(batch_df, rules, layer.read)
        assert (
            cupel.run_silver_checks(batch_df, "t", rules, parents).good.count() == 2_000
        )
        return shuffled_bytes(spark) - bytes_before

    assert 0 < measure_shuffle_bytes(1_000_000) < 1.5 * measure_shuffle_bytes(100_000)


def test_value_checks_do_not_shuffle(spark, small_shop):
    for name in "required_fields", "email_format", "positive_values", "future_dates":
        assert "Exchange" not in get_physical_plan(
            get_named_queries()[f"{name}_check"](spark, small_shop)
        )
