"""Stream files from the landing zone into the bronze and silver layers.

Spark's built-in streaming deduplication keeps an arbitrary row per key and drops the rest, whereas
bronze must keep the first row and quarantine duplicates, however late they arrive. The bronze
table itself therefore serves as the deduplication state.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cupel.functions.times import as_utc
from cupel.incremental.bronze import merge_into_bronze
from cupel.quality.checks import run_silver_checks
from cupel.quality.rules import get_referenced_parents
from cupel.quality.settings import TableRules
from cupel.session import cached, run_concurrently
from cupel.sources.landing import LandedRows
from cupel.sources.warehouse import Warehouse
from cupel.streaming.runner import ParentReader, start_landing_stream


def feed_bronze(
    warehouse: Warehouse,
    table: str,
    schema: StructType,
    rules: TableRules,
    *,
    run_at: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends the first row per key to bronze and quarantines the rest."""

    def process_batch(batch_name: str, batch: LandedRows) -> None:
        merge_into_bronze(
            warehouse.bronze, table, rules, batch_name, batch, as_utc(run_at)
        )

    return start_landing_stream(
        warehouse, f"bronze_{table}", {table: schema}, process_batch, every
    )


def feed_silver(
    warehouse: Warehouse,
    table: str,
    schema: StructType,
    rules: TableRules,
    parents: ParentReader,
    *,
    run_at: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stream rows through bronze into silver, quarantining rows in the layer that rejects them.

    Without ``run_at``, future-date checks use each micro-batch's processing time.
    """
    silver = warehouse.silver

    def process_batch(batch_name: str, batch: LandedRows) -> None:
        now = as_utc(run_at)
        inserted_df = merge_into_bronze(
            warehouse.bronze, table, rules, batch_name, batch, now
        )
        referenced_parents = get_referenced_parents(inserted_df, rules, parents)
        result = run_silver_checks(
            inserted_df, table, rules, referenced_parents, run_at=now
        )
        with cached(result.marked):
            writes = [
                partial(silver.table(table).append, batch_name, result.good),
                partial(
                    silver.quarantine.append, f"{batch_name}.{table}", result.rejected
                ),
            ]
            run_concurrently(warehouse.spark, writes)

    return start_landing_stream(
        warehouse, f"silver_{table}", {table: schema}, process_batch, every
    )
