"""Merge-on-read tables with one row per key, updated incrementally.

Parquet cannot be updated in place, and rewriting a large table for every small batch is too
expensive. Each batch therefore stores only a changelog: new rows with sign +1, and replaced or
deleted rows with sign -1. Reads resolve the latest change per key, and the changes are compacted
into a new base snapshot once enough batches have accumulated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from cupel.functions.columns import named, quoted
from cupel.operators.first_rows import keep_last
from cupel.operators.joins import get_redelivered_rows
from cupel.operators.unions import conform_to_schema
from cupel.sources.tables import Batch, Table

SIGN = "_sign"
_STEP = "_step"

DEFAULT_COMPACT_AFTER = 32


def with_change_sign(rows: DataFrame, sign: int) -> DataFrame:
    """Add the change sign column: +1 for inserts, -1 for deletes."""
    return rows.withColumn(SIGN, lit(sign))


class KeyedTable(Table):
    """A table with one row per value of ``keys``, compared with null-safe equality."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        view: tuple[str, str] | None = None,
        fold_after: int = DEFAULT_COMPACT_AFTER,
    ):
        super().__init__(spark, path, view)
        self.keys = list(keys)
        self.fold_after = fold_after

    def read(
        self,
        schema: StructType | None = None,
        *,
        before: str | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered to the full or partial keys in ``only``.

        The filter is applied before the shuffle, so a small batch shuffles little existing data.
        """
        if not self.exists(before):
            return super().read(schema, before=before)
        df = self._stored(before, only)
        if SIGN in df.columns:
            latest_df = keep_last(df, self.keys, [_STEP, SIGN])
            df = latest_df.filter(~col(SIGN).eqNullSafe(-1)).drop(_STEP, SIGN)
        return df if schema is None else conform_to_schema(df, schema)

    def signed_rows(
        self, *, before: str | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the base snapshot with sign +1, plus all subsequent changes."""
        df = self._stored(before, only)
        return (
            df.drop(_STEP).fillna(1, SIGN)
            if SIGN in df.columns
            else with_change_sign(df, 1)
        )

    def changes(self, name: str) -> DataFrame:
        """Return one batch's changelog, for incrementally updating downstream tables."""
        return self.read_batch(name).drop(_STEP)

    def apply(self, name: str, changes_df: DataFrame) -> None:
        """Append a changelog batch, which must have at most one delete and one insert per key."""
        self.append(name, changes_df.withColumn(_STEP, lit(self.next_number())))
        if len(self._current()) > self.fold_after:
            self.fold()

    def fold(self) -> None:
        """Compact the current rows into a new base snapshot, range-partitioned by key."""
        keys = [named(key) for key in self.keys]
        clustered_df = self.read().repartitionByRange(*keys).sortWithinPartitions(*keys)
        self.replace(f"folded-{self.next_number()}", clustered_df)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        version_columns: Sequence[str],
        keyed_like: DataFrame | None = None,
    ) -> None:
        """Insert new keys and update existing rows when the incoming version is greater.

        ``keyed_like`` is an optional DataFrame with the same keys as ``rows`` that is cheaper to
        compute.
        """
        latest_df = keep_last(rows, self.keys, version_columns)
        if not self.exists(before=name):
            self.apply(name, with_change_sign(latest_df, 1))
            return
        key_source_df = rows if keyed_like is None else keyed_like
        existing_df = self.read(
            before=name, only=key_source_df.select(*map(named, self.keys))
        )
        candidates_df = with_change_sign(existing_df, -1).unionByName(
            with_change_sign(latest_df, 1), allowMissingColumns=True
        )
        # Each key has at most two rows here. On a version tie, keep the existing row.
        precedence = struct(*map(named, version_columns), -col(SIGN))
        latest_sign = max_by(SIGN, precedence).over(
            Window.partitionBy(*map(named, self.keys))
        )
        self.apply(
            name,
            candidates_df.withColumn("_winner", latest_sign)
            .filter("_winner = 1")
            .drop("_winner"),
        )

    def replace_where(self, name: str, keys_df: DataFrame, rows: DataFrame) -> None:
        """Replace all rows matching ``keys_df`` with ``rows``, writing only the net changes."""
        existing_df = self.read(rows.schema, before=name, only=keys_df)
        net_changes_df = (
            with_change_sign(existing_df, -1)
            .unionByName(with_change_sign(rows, 1))
            .groupBy(*map(named, rows.columns))
            .agg(F.sum(SIGN).cast("int").alias(SIGN))
        )
        self.apply(name, net_changes_df.filter(col(SIGN) != 0))

    def _stored(self, before: str | None, only: DataFrame | None) -> DataFrame:
        df = super().read(before=before)
        return df if only is None else get_redelivered_rows(df, only)

    def _view_text(self, batches: Sequence[Batch]) -> str:
        base_sql = super()._view_text(batches)
        if SIGN not in self._scan(batches).columns:
            return base_sql
        keys = ", ".join(map(quoted, self.keys))
        return f"""
            SELECT * EXCEPT ({SIGN}, {_STEP}, _age)
            FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {keys} ORDER BY {_STEP} DESC, {SIGN} DESC) AS _age
                FROM ({base_sql}))
            WHERE _age = 1 AND {SIGN} IS DISTINCT FROM -1"""
