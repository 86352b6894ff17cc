"""Current-state (SCD Type 1) tables, where an update overwrites the previous version."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cupel.incremental.totals import DailyRevenue
from cupel.quality.checks import check_null_ids, run_silver_checks
from cupel.quality.rules import get_referenced_parents
from cupel.quality.verdicts import FAILED_CHECK, REASON
from cupel.session import run_concurrently
from cupel.shop import RULES, VERSION_COLUMNS
from cupel.sources.keyed import KeyedTable
from cupel.sources.warehouse import Layer


def upsert_latest(
    current: Layer,
    table: str,
    id_column: str,
    name: str,
    delivery: DataFrame,
    run_at: datetime,
    annotate: Callable[[DataFrame], DataFrame] | None = None,
) -> KeyedTable:
    """Upsert the latest row for each ID and quarantine rows with a missing ID.

    The latest row overwrites the entire stored row, including with nulls. Late-arriving older
    versions are ignored, so batch order does not matter. ``annotate`` can add columns to the
    rows before they are written.
    """
    target = current.keyed_table(table, [id_column])
    valid_df, rejected_df = check_null_ids(delivery, id_column, table, run_at=run_at)
    updates_df = annotate(valid_df) if annotate else valid_df
    writes = [
        partial(target.upsert, name, updates_df, VERSION_COLUMNS, keyed_like=valid_df),
        partial(current.quarantine.append, f"{name}.{table}", rejected_df),
    ]
    run_concurrently(current.spark, writes)
    return target


def correct_daily_revenue(
    current: Layer,
    mart: DailyRevenue,
    customers: DataFrame,
    name: str,
    delivery: DataFrame,
    run_at: datetime,
) -> None:
    """Upsert a batch of orders and update daily revenue for the affected dates only.

    A superseded version is retracted from its date and the new version is added to its own, so an
    update can move or remove an order. Each version is validated against the silver rules once, on
    arrival, and the result is stored with it so that retractions exactly match what was added.
    """

    def validate_orders(orders: DataFrame) -> DataFrame:
        parents = get_referenced_parents(orders, RULES["orders"], lambda _: customers)
        result = run_silver_checks(
            orders, "orders", RULES["orders"], parents, run_at=run_at
        )
        return result.verdicts.drop(REASON)

    target = upsert_latest(
        current, "judged_orders", "order_id", name, delivery, run_at, validate_orders
    )
    mart.add(name, target.changes(name).filter(col(FAILED_CHECK).isNull()))
