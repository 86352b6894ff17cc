"""Erase customer PII from the warehouse while preserving orders and revenue."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cupel.functions.columns import any_of, named
from cupel.operators.key_sets import flag_known_keys
from cupel.session import run_concurrently
from cupel.sources import files
from cupel.sources.compaction import compact
from cupel.sources.listing import is_hidden
from cupel.sources.scratch import Scratch
from cupel.sources.tables import Table, run_name
from cupel.sources.warehouse import QUARANTINE, Warehouse

PII_COLUMNS = ("first_name", "last_name", "email", "city")

_CUSTOMERS, _ID = "customers", "customer_id"
_PII_TABLES = (
    ("bronze", _CUSTOMERS),
    ("bronze", QUARANTINE),
    ("silver", _CUSTOMERS),
    ("silver", QUARANTINE),
    ("gold", "customer_revenue"),
)


def erase_customers(
    warehouse: Warehouse,
    customers_df: DataFrame,
    run_at: datetime,
    pii_cols: Sequence[str] = PII_COLUMNS,
) -> list[str]:
    """Set ``pii_cols`` to null in every row whose ``customer_id`` is in ``customers_df``.

    Covers the landing zone, bronze, silver, their quarantines and the customer mart. Rebuild any
    other tables containing these columns afterwards. Rows are never added, removed, reordered or
    revalidated, and tables with nothing left to erase are not rewritten, so the job is idempotent.

    Subsequent jobs never read the erased values, but Cupel does not delete stored files.
    **Erasure is complete only once the returned stale files have been deleted.**
    """
    spark = warehouse.spark
    landing = warehouse.landing
    run_id = f"{run_name(run_at)}.erasure"
    tables = [warehouse.layer(layer).table(table) for layer, table in _PII_TABLES]
    with Scratch() as scratch:
        ids_df = scratch.store(customers_df.select(_ID).dropna().distinct())

        def flag_for_erasure(df: DataFrame) -> DataFrame:
            has_pii = any_of(
                named(column).isNotNull() for column in pii_cols if column in df.columns
            )
            return flag_known_keys(df, ids_df, "_erase").withColumn(
                "_erase", col("_erase") & has_pii
            )

        def erase_pii(df: DataFrame) -> DataFrame:
            masked_cols = {
                c: when(~col("_erase"), named(c)) for c in pii_cols if c in df.columns
            }
            return flag_for_erasure(df).withColumns(masked_cols).drop("_erase")

        def needs_erasure(df: DataFrame) -> bool:
            return (
                _ID in df.columns
                and not flag_for_erasure(df).filter("_erase").isEmpty()
            )

        def erase_from_landing() -> None:
            if needs_erasure(landing.scan(_CUSTOMERS)):
                compact(landing, _CUSTOMERS, change=erase_pii)

        def erase_from_table(table: Table) -> None:
            if table.exists() and needs_erasure(table.read()):
                table.rewrite(f"{run_id}-{table.next_number()}", erase_pii)
            elif table.exists():
                table.publish()

        run_concurrently(
            spark,
            [
                erase_from_landing,
                *(partial(erase_from_table, table) for table in tables),
            ],
        )
    return _find_stale_files(warehouse, tables)


def _find_stale_files(warehouse: Warehouse, tables: Sequence[Table]) -> list[str]:
    """List superseded landing files and data files left by earlier or interrupted runs."""
    contents = warehouse.landing.contents(_CUSTOMERS)
    folder = warehouse.landing.folder(_CUSTOMERS)
    file_sizes = contents.listing.sizes if contents.listing else {}
    paths = [
        f"{folder}/{path}"
        for path in file_sizes
        if file_sizes[path] and path not in contents.sizes
    ]
    for batch in (batch for table in tables for batch in table.superseded()):
        file_names = files.glob_paths(warehouse.spark, batch, "*")
        paths += [f"{batch}/{name}" for name in file_names if not is_hidden(name)]
    return paths
