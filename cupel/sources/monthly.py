"""Tables partitioned by month, with support for overwriting a single month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cupel.functions.columns import quoted
from cupel.operators.unions import union_with_type_widening
from cupel.sources import files
from cupel.sources.tables import ADD, BASE, Batch, Table

_NO_MONTH = "undated"


class MonthlyTable(Table):
    """A table partitioned by ``month_column``, which holds the first day of a month or null.

    Filters on that column benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        month_column: str,
        view: tuple[str, str] | None = None,
    ):
        super().__init__(spark, path, view)
        self.month_column = month_column

    def replace(self, name: str, rows: DataFrame, *, gather: bool = True) -> None:
        """Overwrite all months, rebalancing to split large months and coalesce small ones.

        With ``gather=False`` there is no shuffle, and each task writes one file per month it holds.
        """
        output_df = rows.hint("rebalance", self.month_column) if gather else rows
        self._write(name, BASE, output_df, [self.month_column])
        # An empty partitioned write produces no data files, so readers could not infer the schema.
        if not files.glob_paths(self.spark, self._folder(self.batches(name)[0]), "*=*"):
            self._write(f"{name}.empty", BASE, rows.limit(0))
        self.publish()

    def replace_month(self, name: str, rows: DataFrame, month: date | None) -> None:
        """Overwrite one month, or the null partition, with the matching subset of ``rows``."""
        label = month.replace(day=1).isoformat() if month else _NO_MONTH
        self._write(
            f"{name}.{label}", ADD, rows.filter(self._is_month(label)).hint("rebalance")
        )
        self.publish()

    def _current(self, before: str | None = None) -> list[Batch]:
        batches = super()._current(before)
        latest = {
            _month_of(batch) if batch.kind == ADD else None: batch for batch in batches
        }
        return sorted(latest.values())

    def _scan(self, batches: Sequence[Batch]) -> DataFrame:
        return union_with_type_widening(
            self._scan_alike([batch]).filter(self._still_valid(batch, batches))
            for batch in batches
        )

    def _view_text(self, batches: Sequence[Batch]) -> str:
        columns = ", ".join(map(quoted, self._scan(batches).columns))
        return " UNION ALL ".join(
            f"SELECT {columns} FROM {self._files_in_sql([batch])}"
            f" WHERE {self._still_valid(batch, batches)}"
            for batch in batches
        )

    def _still_valid(self, batch: Batch, batches: Sequence[Batch]) -> str:
        """Build a SQL predicate that excludes the batch's rows in months overwritten since."""
        overwrites = (
            [other for other in batches if other.kind == ADD]
            if batch.kind == BASE
            else []
        )
        predicates = (f"NOT {self._is_month(_month_of(other))}" for other in overwrites)
        return " AND ".join(predicates) or "true"

    def _is_month(self, label: str) -> str:
        value = "NULL" if label == _NO_MONTH else f"DATE '{label}'"
        return f"({quoted(self.month_column)} <=> {value})"


def _month_of(batch: Batch) -> str:
    return batch.name.rsplit(".", 1)[-1]
