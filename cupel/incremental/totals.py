"""Grouped counts and sums that are updated incrementally per batch rather than recomputed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, negative, struct, when

from cupel.functions.columns import nan_as_null
from cupel.functions.money import safe_divide
from cupel.functions.times import utc_day
from cupel.sources.keyed import SIGN, KeyedTable, with_change_sign
from cupel.sources.warehouse import Layer

_IS_STORED = "_is_stored"


@dataclass(frozen=True)
class RunningTotals:
    """Persisted row count and sums per key of ``table``. ``sums`` maps totals to source columns.

    For each total the table also stores ``<total>_values``, its count of non-null values, so that
    the total reverts to null when its last value is retracted. Set ``few_keys`` for
    low-cardinality keys that do not grow with the data, such as days or statuses: a full scan is
    then cheaper than looking up the batch's keys.
    """

    table: KeyedTable
    count: str
    sums: Mapping[str, str]
    few_keys: bool = False

    def add(self, name: str, rows: DataFrame) -> None:
        """Add a batch of rows to the totals, retracting those with a change sign of -1.

        Only groups whose totals change are written, and groups that become empty are deleted.
        A group's stored changes sum to its totals, so a single aggregation over those changes and
        the batch yields both the old and the new row.
        """
        keys = self.table.keys
        partials_df = self._as_terms(
            rows if SIGN in rows.columns else with_change_sign(rows, 1)
        )
        dtypes = dict(
            partials_df.agg(*(F.sum(total).alias(total) for total in self.sums)).dtypes
        )
        if self.table.exists(before=name):
            batch_keys_df = None if self.few_keys else rows.select(*keys)
            stored_df = self.table.signed_rows(before=name, only=batch_keys_df)
            # A total that an earlier batch widened to double stays double.
            dtypes |= {
                total: "double"
                for total in dtypes
                if (total, "double") in stored_df.dtypes
            }
            partials_df = partials_df.unionByName(
                stored_df.withColumn(_IS_STORED, lit(True)), True
            )
        totals_df = partials_df.groupBy(*keys).agg(
            self._totals(col(_IS_STORED), dtypes).alias("_old"),
            self._totals(lit(True), dtypes).alias("_new"),
        )
        signed_rows = explode(create_map(lit(-1), "_old", lit(1), "_new")).alias(
            SIGN, "_row"
        )
        changes_df = (
            totals_df.filter("_old != _new")
            .select(*keys, signed_rows)
            .select(*keys, "_row.*", SIGN)
        )
        self.table.apply(name, changes_df.filter(col(self.count) > 0))

    def _as_terms(self, rows: DataFrame) -> DataFrame:
        """Convert each signed row to a single-row partial aggregate."""
        exprs = [lit(1).alias(self.count), lit(False).alias(_IS_STORED)]
        for total, column in self.sums.items():
            value = nan_as_null(rows, column)
            exprs += [
                value.alias(total),
                value.isNotNull().cast("int").alias(f"{total}_values"),
            ]
        return rows.select(*self.table.keys, *exprs, SIGN)

    def _totals(self, condition: Column, dtypes: Mapping[str, str]) -> Column:
        """Return a struct of net totals over the partial aggregates that match ``condition``."""
        is_added = condition & (col(SIGN) > 0)
        is_removed = condition & (col(SIGN) < 0)

        def net_sum(name: str) -> Column:
            return F.sum(when(is_added, col(name)).when(is_removed, negative(name)))

        fields = [net_sum(self.count).alias(self.count)]
        for total, dtype in dtypes.items():
            non_null_count = net_sum(f"{total}_values")
            fields.append(
                when(non_null_count > 0, net_sum(total)).cast(dtype).alias(total)
            )
            fields.append(non_null_count.alias(f"{total}_values"))
        return struct(*fields)


class DailyRevenue:
    """The daily revenue mart, maintained incrementally as running totals."""

    def __init__(self, gold: Layer, name: str):
        table = gold.keyed_table(name, ["order_day"])
        sums = {"total_revenue": "total_amount"}
        self.totals = RunningTotals(table, "total_orders", sums, few_keys=True)

    def add(self, name: str, orders_df: DataFrame) -> None:
        """Add cleaned orders to the totals, retracting those with a change sign of -1."""
        self.totals.add(
            name, orders_df.withColumn("order_day", utc_day(orders_df, "order_date"))
        )

    def read(self) -> DataFrame:
        """Return the mart with the same columns as the full rebuild in the gold layer."""
        avg_order_value = safe_divide("total_revenue", "total_revenue_values").alias(
            "avg_order_value"
        )
        return self.totals.table.read().select(
            "order_day", "total_orders", "total_revenue", avg_order_value
        )
