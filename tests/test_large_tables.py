"""Tests that large-table code paths match small-table results without shuffling most rows."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

import cupel
from cupel.audits import profile
from cupel.incremental.bronze import merge_into_bronze
from cupel.operators import joins, key_sets
from cupel.operators.joins import filter_by_keys
from cupel.plans import layers, order_lines
from cupel.plans.cascade import build_strict_silver
from cupel.plans.erasure import erase_customers
from cupel.plans.gate import publish_if_sound
from cupel.quality.rules import (
    get_referenced_parents,
    filter_by_content_rules,
    filter_by_key_rules,
)
from cupel.shop import MID_YEAR, PERIOD_END, TABLES, Shop
from cupel.sources.compaction import compact
from tests.comparing import assert_same_rows
from tests.costs import measured

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
ROWS, NOTE_BYTES = 20_000, 128
IDS = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**40, 2**63 - 1]


@pytest.fixture(autouse=True)
def every_table_is_large(configure):
    configure({BROADCAST_THRESHOLD: 1})


@pytest.fixture
def wide(spark) -> DataFrame:
    """Return a DataFrame with a long string column and duplicate keys in the last 100 rows."""
    columns = (
        "id AS arrival_no",
        f"id % {ROWS - 100} AS key",
        "sha2(string(id), 512) AS note",
    )
    return spark.range(ROWS, numPartitions=2).selectExpr(*columns)


def test_duplicate_and_orphan_checks_avoid_full_shuffle(spark, wide):
    with measured(spark) as metrics:
        assert (
            len(cupel.run_bronze_checks(wide, "key", ["key"], "t").rejected.collect())
            == 100
        )
        result = cupel.check_referential_integrity(
            wide, "key", spark.range(5, ROWS), "id", "t"
        )
        assert len(result.rejected.collect()) == 10
    assert 0 < metrics.shuffled_bytes < ROWS * NOTE_BYTES / 4


@pytest.mark.parametrize("words", [1, 1 << 21])
def test_key_sets_are_exact_across_id_range_and_bitmap_limits(
    table, monkeypatch, words
):
    monkeypatch.setattr(key_sets, "MAX_WORDS", words)
    df = table("id long", *IDS * 2)
    keys = table("id long", *IDS[::2] * 2)
    expected = [(value, value in IDS[2::2]) for value in IDS * 2]
    assert_same_rows(key_sets.flag_known_keys(df, keys, "found"), expected)
    assert_same_rows(
        key_sets.filter_known_keys(df, keys), [(v,) for v, known in expected if known]
    )
    assert_same_rows(
        key_sets.exclude_keys(df, keys), [(v,) for v, known in expected if not known]
    )


@pytest.mark.parametrize("keys", [["id"], ["text"], ["id", "text"], ["amount"]])
def test_dedup_matches_full_shuffle_result(table, configure, keys):
    values = zip(
        IDS + IDS[:6], [None, "a", *"bcdefghijk", None, *"alman"], [0.0, -0.0, None] * 6
    )
    schema = "arrival_no long, id long, text string, amount double"
    df = table(schema, *((arrival_no, *row) for arrival_no, row in enumerate(values)))
    actual = cupel.run_bronze_checks(df, "id", keys, "t").verdicts.collect()
    configure({BROADCAST_THRESHOLD: -1})
    assert set(actual) == set(
        cupel.run_bronze_checks(df, "id", keys, "t").verdicts.collect()
    )
    assert len(actual) == 18


def test_batch_ids_are_broadcast_in_under_one_byte_each(spark):
    existing = spark.range(0, 10**6, 1_000, 2)
    batch = spark.range(0, 800_000, 1, 2)
    with measured(spark) as metrics:
        assert filter_by_keys(existing, batch).count() == 800
    assert 0 < metrics.fetched_bytes < 800_000


@pytest.mark.parametrize("delivered", [IDS[::2], IDS[1::2], [None], []])
def test_filter_by_keys_is_exact_across_int64_range(table, delivered):
    actual = filter_by_keys(
        table("id long", *IDS * 2), table("id long", *delivered * 3)
    )
    assert_same_rows(actual, [(value,) for value in delivered * 2])


def test_staged_rejects_are_not_shuffled(spark, warehouse, wide, monkeypatch):
    monkeypatch.setattr(layers, "MAX_BYTES_TOGETHER", 0)
    silver = warehouse.silver
    result = cupel.check_positive_values(wide, ["key"], "t")
    with measured(spark) as metrics:
        layers.write_validated_tables(
            silver, [result], silver.quarantine.replace, "one", [wide]
        )
    assert metrics.shuffled_rows == 0
    assert_same_rows(
        silver.quarantine.read().select("arrival_no"), [(0,), (ROWS - 100,)]
    )


@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_tables_use_zstd_unless_codec_is_configured(
    warehouse, table, configure, chosen, used
):
    configure({"spark.sql.parquet.compression.codec": chosen} if chosen else {})
    target = warehouse.bronze.table("t")
    target.replace("one", table("id long", 1).coalesce(1))
    (path,) = Path(target.path).glob("*/*.parquet")
    assert pq.read_metadata(path).row_group(0).column(0).compression == used


def test_quality_gate_avoids_full_shuffle(spark, warehouse, wide):
    warehouse.landing.land("t", "one", wide)
    rules = {"t": cupel.TableRules("key", positive_fields=["key"])}
    with measured(spark) as metrics:
        assert publish_if_sound(warehouse.landing, warehouse, 0, PERIOD_END, rules) == [
            "t"
        ]
    assert 0 < metrics.shuffled_bytes < ROWS * NOTE_BYTES / 4


def test_upsert_fetches_under_two_bytes_per_id(spark, warehouse):
    target = warehouse.bronze.keyed_table("t", ["id"])
    target.replace("one", spark.range(0, 10, 1, 1).selectExpr("id", "1 AS version"))
    batch = spark.range(0, 400_000, 1, 2).selectExpr("id", "2 AS version")
    with measured(spark) as metrics:
        target.upsert("two", batch, ["version"])
    assert target.changes("two").count() == 400_010
    assert 0 < metrics.fetched_bytes < 2 * 400_000


def test_strict_silver_build_avoids_full_shuffle(spark, warehouse, wide):
    foreign_keys = {"p": {}, "t": {"p": "key"}}
    parents = spark.range(5, ROWS).toDF("key")
    with measured(spark) as metrics:
        deduped = filter_by_key_rules(wide, cupel.TableRules("key"), ["arrival_no"])
        build_strict_silver(
            {"p": parents, "t": deduped}, warehouse.silver, PERIOD_END, foreign_keys
        )
    assert 0 < metrics.shuffled_bytes < ROWS * NOTE_BYTES / 4
    valid = warehouse.silver.read("t").select("arrival_no")
    assert sorted(row.arrival_no for row in valid.collect()) == list(
        range(5, ROWS - 100)
    )
    assert warehouse.silver.quarantine.read().count() == 5


def test_silver_quarantines_orphans_without_full_shuffle(spark, warehouse, wide):
    layers.replace_tables(
        warehouse.bronze, {"t": wide, "p": wide.filter("key >= 5")}, "one"
    )
    rules = {"t": cupel.TableRules("key", fk_column="key", ref_table="p")}
    with measured(spark) as metrics:
        layers.build_silver(warehouse.bronze, warehouse.silver, rules, PERIOD_END)
    assert warehouse.silver.quarantine.read().count() == 10
    assert 0 < metrics.shuffled_bytes < ROWS * NOTE_BYTES / 4


def test_merge_fetches_under_two_bytes_per_id(spark, warehouse):
    bronze = warehouse.bronze
    rules = cupel.TableRules("id")
    batch = spark.range(0, 400_000, 1, 2).selectExpr("id", "id AS arrival_no")
    bronze.table("t").replace("one", batch.filter("id < 10"))
    with measured(spark) as metrics:
        inserted = merge_into_bronze(bronze, "t", rules, "two", batch, PERIOD_END)
    assert inserted.count() == 399_990
    assert 0 < metrics.fetched_bytes < 2 * 400_000


def test_customer_erasure_avoids_full_shuffle(spark, warehouse, wide, table):
    customers = warehouse.bronze.table("customers")
    customers.replace("one", wide.toDF("arrival_no", "customer_id", "city"))
    with measured(spark) as metrics:
        erase_customers(warehouse, table("customer_id long", 7, None), PERIOD_END)
    erased = customers.read().filter("city IS NULL")
    assert_same_rows(erased, [(7, 7, None), (ROWS - 93, 7, None)])
    assert 0 < metrics.shuffled_bytes < ROWS * NOTE_BYTES / 4


def test_compaction_does_not_buffer_entire_file_in_memory(spark, warehouse):
    landing, num_rows = warehouse.landing, 200_000
    landing.land("t", "one", spark.range(num_rows, numPartitions=1))
    with measured(spark) as metrics:
        compact(landing, "t")
    assert metrics.task_memory < 20 * num_rows
    assert len(landing.data_files("t")) == len(landing.retired_files("t")) == 1
    assert landing.scan_in_order("t").rows.filter("id = _row").count() == num_rows


def test_profiling_task_memory_is_bounded_as_table_grows(
    spark, configure, monkeypatch, tmp_path
):
    monkeypatch.setattr(profile, "TASK_BYTES", 100_000, raising=False)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
            "spark.sql.files.minPartitionNum": 1,
            "spark.sql.files.openCostInBytes": 1,
            "spark.sql.shuffle.partitions": 32,
        }
    )

    def measure_task_memory(n_files: int) -> float:
        spark.range(n_files * 20_000, numPartitions=n_files).write.parquet(
            f"{tmp_path}/{n_files}"
        )
        with measured(spark) as metrics:
            actual = profile.profile_columns(
                spark.read.parquet(f"{tmp_path}/{n_files}"), ["id"]
            )
            assert [row.distinct_count for row in actual.collect()] == [
                n_files * 20_000
            ]
        return metrics.task_memory

    assert 0 < measure_task_memory(20) < 2 * measure_task_memory(2)


def test_derived_silver_avoids_full_shuffle(spark, wide):
    rules = cupel.TableRules("key", fk_column="key", ref_table="p")
    with measured(spark) as metrics:
        bronze = filter_by_key_rules(wide, rules, ["arrival_no"])
        silver = filter_by_content_rules(
            bronze, rules, {"p": wide.filter("key >= 5")}, PERIOD_END
        )
        assert sorted(row.arrival_no for row in silver.collect()) == list(
            range(5, ROWS - 100)
        )
    assert 0 < metrics.shuffled_bytes < ROWS * NOTE_BYTES / 4


def test_detects_duplicate_ids_without_shuffling_one_row_per_id(spark, wide):
    with measured(spark) as metrics:
        _, candidates = key_sets.split_duplicate_candidates(wide, ["key"])
    assert 0 < metrics.shuffled_rows < ROWS / 10
    assert sorted(row.key for row in candidates.collect()) == sorted([*range(100)] * 2)


def test_detects_duplicate_ids_for_any_occurrence_count(table):
    id_counts = {
        64 * n + offset: n for n in (2, 3, 8, 15, 16, 17, 257) for offset in (0, 23, 47)
    }
    id_counts |= {-(2**63): 16, -17: 2, -1: 17, 2**63 - 1: 9, None: 2}
    ids = [value for value, count in id_counts.items() for _ in range(count)]
    df = table("id long", *ids, -18, 129, 1025).repartition(3)
    unique, candidates = key_sets.split_duplicate_candidates(df, ["id"])
    assert {-18, 129} <= {row.id for row in unique.collect()} <= {-18, 129, 1025}
    assert unique.count() + candidates.count() == len(ids) + 3


@pytest.mark.parametrize("chosen", [None, "v1"])
def test_ids_are_delta_encoded_unless_writer_version_is_configured(
    warehouse, configure, chosen
):
    configure({"parquet.writer.version": chosen} if chosen else {})
    target = warehouse.bronze.table("t")
    target.replace("one", warehouse.spark.range(ROWS, numPartitions=1))
    (path,) = Path(target.path).glob("*/*.parquet")
    encodings = pq.read_metadata(path).row_group(0).column(0).encodings
    assert ("DELTA_BINARY_PACKED" in encodings) == (chosen is None)
    assert pq.read_table(path)["id"].to_pylist() == list(range(ROWS))


@pytest.fixture
def scattered(spark) -> DataFrame:
    """Return a batch of 100,000 IDs that are too sparse to share bitmap words."""
    return spark.range(0, 100_000, 1, 2).selectExpr(
        "xxhash64(id) AS id", "id AS arrival_no"
    )


@pytest.mark.parametrize("broadcast_ids", [0, joins.MAX_BROADCAST_IDS])
def test_upsert_keeps_new_ids_on_executors(
    warehouse, scattered, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", broadcast_ids)
    target = warehouse.bronze.keyed_table("t", ["id"])
    target.replace(
        "one", scattered.filter("arrival_no < 10").selectExpr("id", "-1L arrival_no")
    )
    with measured(warehouse.spark) as metrics:
        target.upsert("two", scattered, ["arrival_no"])
    assert target.changes("two").count() == 100_010
    assert 0 < metrics.fetched_bytes < 4 * 100_000


def test_parent_lookup_for_large_batch_runs_on_executors(spark, scattered):
    rules = cupel.TableRules(fk_column="id", ref_table="p")
    parent = scattered.filter("arrival_no >= 5")
    with measured(spark) as metrics:
        parents = get_referenced_parents(scattered, rules, lambda _: parent)
        assert parents["p"].count() == 99_995
    assert 0 < metrics.fetched_bytes < 4 * 100_000


@pytest.mark.parametrize("broadcast_ids", [0, joins.MAX_BROADCAST_IDS])
@pytest.mark.parametrize("delivered", [IDS[::2], IDS[1::2]])
def test_executor_side_id_matching_is_exact(
    table, monkeypatch, delivered, broadcast_ids
):
    monkeypatch.setattr(joins, "FEW_WORDS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", broadcast_ids)
    existing = table("id long", *IDS * 2)
    keys = table("id long", *delivered * 3, 2, 999)
    expected = [(value,) for value in delivered]
    assert_same_rows(joins.get_redelivered_keys(existing, keys), expected)
    assert_same_rows(joins.get_redelivered_rows(existing, keys), expected * 2)


@pytest.mark.parametrize(
    ("together", "copies"), [(layers.MAX_BYTES_TOGETHER, 1), (0, 2)]
)
def test_writes_compressed_rejects_without_shuffle(
    warehouse, wide, monkeypatch, together, copies
):
    monkeypatch.setattr(layers, "MAX_BYTES_TOGETHER", together)
    silver = warehouse.silver
    df = wide.withColumn("key", -wide.key)
    result = cupel.check_positive_values(df, ["key"], "t")
    with measured(warehouse.spark) as metrics:
        layers.write_validated_tables(
            silver, [result], silver.quarantine.replace, "one", [df]
        )
    assert silver.quarantine.read().count() == ROWS
    assert metrics.shuffled_rows == 0
    assert 0 < metrics.written_bytes < 0.6 * copies * ROWS * NOTE_BYTES


def test_merge_keeps_sparse_ids_on_executors(spark, warehouse, scattered):
    bronze = warehouse.bronze
    rules = cupel.TableRules("id")
    bronze.table("t").replace("one", scattered.filter("arrival_no < 60000"))
    with measured(spark) as metrics:
        inserted = merge_into_bronze(bronze, "t", rules, "two", scattered, PERIOD_END)
    assert sorted(row.arrival_no for row in inserted.collect()) == list(
        range(60_000, 100_000)
    )
    assert bronze.quarantine.read().count() == 60_000
    assert 0 < metrics.fetched_bytes < 5 * 100_000


def test_order_lines_are_written_without_final_shuffle(
    warehouse, awkward_shop, monkeypatch
):
    spark = warehouse.spark
    silver = warehouse.silver
    gold = warehouse.gold
    shop = Shop(spark, awkward_shop)
    layers.replace_tables(silver, {name: shop.silver(name) for name in TABLES}, "one")
    with measured(spark) as baseline_metrics:
        expected = order_lines.rebuild_order_lines(
            silver.read, gold, MID_YEAR
        ).collect()
    monkeypatch.setattr(order_lines, "MAX_GATHERED_BYTES", 0, raising=False)
    with measured(spark) as metrics:
        actual = order_lines.rebuild_order_lines(silver.read, gold, PERIOD_END)
    assert expected and metrics.shuffled_rows == baseline_metrics.shuffled_rows - len(
        expected
    )
    assert_same_rows(actual, [tuple(row) for row in expected])
    partition_dirs = {Path(path).parent for path in actual.inputFiles()}
    assert len(partition_dirs) == len({row.order_month for row in expected}) > 1
