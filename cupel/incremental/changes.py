"""Change data capture (CDC) between table snapshots, so consumers can avoid a full reload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from cupel.functions.columns import named
from cupel.sources.keyed import KeyedTable, with_change_sign


def compute_change_set(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per changed key, with ``change_type`` and the ``old`` and ``new`` rows.

    Both inputs must have the same columns and unique, non-null keys. The change type is
    ``insert``, ``update`` or ``delete``; ``old`` is null for inserts and ``new`` for deletes.
    """
    row_struct = struct(*map(named, new_df.columns))
    joined_df = old_df.select(*keys, row_struct.alias("old")).join(
        new_df.select(*keys, row_struct.alias("new")), list(keys), "full"
    )
    before, after = col("old"), col("new")
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_df = joined_df.filter(~before.eqNullSafe(after))
    return changed_df.select(*keys, change_type.alias("change_type"), "old", "new")


def apply_change_set(table: KeyedTable, name: str, changes: DataFrame) -> None:
    """Apply a change set to a stored copy of the old snapshot so that it matches the new one."""
    removed_df = changes.filter(col("old").isNotNull()).select("old.*")
    added_df = changes.filter(col("new").isNotNull()).select("new.*")
    table.apply(
        name,
        with_change_sign(removed_df, -1).unionByName(with_change_sign(added_df, 1)),
    )
