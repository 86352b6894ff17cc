"""A strict silver layer that enforces referential integrity by cascading rejections."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cupel.operators.key_sets import flag_known_keys
from cupel.plans.layers import write_validated_tables
from cupel.quality.rules import Rule
from cupel.quality.verdicts import ValidationResult
from cupel.sources.tables import run_name
from cupel.sources.warehouse import Layer

# Maps each table to its parent tables and their join keys, in validation order.
# Parents must be listed before their children.
FOREIGN_KEYS = {
    "customers": {},
    "categories": {},
    "products": {"categories": "category_id"},
    "orders": {"customers": "customer_id"},
    "order_items": {"orders": "order_id", "products": "product_id"},
}


def build_strict_silver(
    silver: Mapping[str, DataFrame],
    strict_layer: Layer,
    run_at: datetime,
    foreign_keys: Mapping[str, Mapping[str, str]] = FOREIGN_KEYS,
) -> None:
    """Write the silver rows whose parents are all valid, and quarantine the rest.

    The reject reason names the first missing parent, e.g. ``order_id not found in orders``.
    All marts built on these tables cover the same set of orders.
    """
    results_by_table: dict[str, ValidationResult] = {}
    for table, parents in foreign_keys.items():
        df, rules = silver[table], []
        for parent, key in parents.items():
            df = flag_known_keys(
                df, results_by_table[parent].good.select(key), f"_in_{parent}"
            )
            rules.append(Rule.of("parent", ~col(f"_in_{parent}"), key, parent))
        results_by_table[table] = ValidationResult.judge(
            df, rules, silver[table].columns, table, run_at
        )
    results = list(results_by_table.values())
    write_validated_tables(
        strict_layer,
        results,
        strict_layer.quarantine.replace,
        run_name(run_at),
        silver.values(),
    )
