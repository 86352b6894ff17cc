"""Propagate hard deletes from the source, which watermark-based loads cannot detect."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, lit

from cupel.functions.columns import named
from cupel.operators.key_sets import exclude_keys
from cupel.plans.layers import DELETED_IDS_TABLE, Rules, build_gold, build_silver
from cupel.plans.loads import Source
from cupel.plans.marts import MARTS, Mart
from cupel.plans.refresh import inventory
from cupel.quality.settings import TableRules
from cupel.session import run_concurrently
from cupel.shop import RULES
from cupel.sources.tables import run_name
from cupel.sources.warehouse import Warehouse


def sync_deletes(
    source: Source,
    warehouse: Warehouse,
    run_at: datetime,
    rules: Rules = RULES,
    marts: Mapping[str, Mart] = MARTS,
) -> DataFrame:
    """Remove records deleted in the source from all layers and return the warehouse inventory.

    Only the source's id column is read. Deleted ids are stored as tombstones alongside their
    bronze table, so a rebuild from the landing zone also excludes them. A tombstone is removed if
    its id reappears in the source. The landing zone and the bronze quarantine are not modified.
    To resume an interrupted run, call this again with the same ``run_at``.
    """
    bronze = warehouse.bronze
    run_id = f"{run_name(run_at)}.deletes"

    def sync_table(table: str) -> None:
        bronze_table = bronze.table(table)
        id_col = TableRules.of(rules[table]).id_column
        if not (id_col and bronze_table.exists()):
            return
        bronze_df = bronze_table.read(before=run_id)
        tombstones = bronze.table(DELETED_IDS_TABLE.format(table=table))
        known_ids_df = bronze_df.select(named(id_col))
        known_ids_df = known_ids_df.union(
            tombstones.read(known_ids_df.schema, before=run_id)
        )
        tombstones.replace(
            run_id, _find_missing_ids(known_ids_df, source[table].select(named(id_col)))
        )
        if not tombstones.read().isEmpty():
            bronze_table.replace(run_id, exclude_keys(bronze_df, tombstones.read()))

    run_concurrently(
        warehouse.spark,
        (partial(sync_table, table) for table in rules if table in source),
    )
    build_silver(bronze, warehouse.silver, rules, run_at, run_id)
    build_gold(warehouse.silver, warehouse.gold, run_at, marts, run_id)
    return inventory(warehouse, rules, marts)


def _find_missing_ids(known_ids_df: DataFrame, source_ids_df: DataFrame) -> DataFrame:
    """Return the distinct known ids that are missing from the source, shuffling each input once."""
    ids_df = known_ids_df.withColumn("_lost", lit(True)).union(
        source_ids_df.withColumn("_lost", lit(False))
    )
    flagged_df = ids_df.groupBy(*map(named, known_ids_df.columns)).agg(
        bool_and("_lost").alias("_lost")
    )
    return flagged_df.filter("_lost").drop("_lost")
