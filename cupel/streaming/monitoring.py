"""Monitor the defect rate of incoming order items."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    lit,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.columns import any_of
from cupel.functions.money import safe_divide
from cupel.incremental.totals import RunningTotals
from cupel.shop import RULES, SCHEMAS
from cupel.sources.landing import LandedRows
from cupel.sources.warehouse import Warehouse
from cupel.streaming.runner import start_landing_stream

_COUNTS = ("row_count", "missing_rows", "non_positive_rows", "defective_rows")


def defects_per_day(items: DataFrame) -> DataFrame:
    """Count rows and defects per ``day`` of ``updated_at``, falling back to ``landed_at``."""
    rules = RULES["order_items"]
    missing = any_of(col(name).isNull() for name in rules.required_fields)
    non_positive = any_of(col(name) <= 0 for name in rules.positive_fields)
    conditions = lit(True), missing, non_positive, missing | non_positive
    by_day = items.groupBy(to_date(coalesce("updated_at", "landed_at")).alias("day"))
    return by_day.agg(
        *(count_if(cond).alias(name) for name, cond in zip(_COUNTS, conditions))
    )


@dataclass(frozen=True)
class DefectMonitor:
    """Maintains row and defect counts over sliding windows of ``days``, starting each midnight.

    The state is one row per calendar day, so no watermark is needed and late-arriving rows still
    update their windows.
    """

    warehouse: Warehouse
    days: int = 7

    def start(self, every: str | None = None) -> StreamingQuery:
        """Stream the landed items and upsert the windows affected by each micro-batch."""

        def process_batch(batch_name: str, items: LandedRows) -> None:
            age = explode(lit(list(range(self.days))))
            df = defects_per_day(items.rows).withColumn("age", age)
            self._totals().add(
                batch_name, df.withColumn("window_start", date_sub("day", "age"))
            )

        schemas = {"order_items": SCHEMAS["order_items"]}
        return start_landing_stream(
            self.warehouse, "item_defects", schemas, process_batch, every
        )

    def read(self) -> DataFrame:
        """Return the metrics of every non-empty window, as of the last committed batch."""
        defect_rate = safe_divide("defective_rows", "row_count").alias("defect_rate")
        return (
            self._totals()
            .table.read()
            .select("window_start", *_COUNTS[:-1], defect_rate)
        )

    def _totals(self) -> RunningTotals:
        table = self.warehouse.gold.keyed_table("item_defect_windows", ["window_start"])
        return RunningTotals(
            table, "updates", dict(zip(_COUNTS, _COUNTS)), few_keys=True
        )
