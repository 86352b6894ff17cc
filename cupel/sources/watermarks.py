"""Control table that tracks when each source table was last loaded."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import IntegerType, StringType, StructType, TimestampNTZType

from cupel.functions.times import time_literal
from cupel.operators.unions import conform_to_schema
from cupel.sources.tables import Table, run_name

WATERMARK_SCHEMA = (
    StructType().add("table_name", StringType()).add("watermark", TimestampNTZType())
)

_ENTRY_SCHEMA = StructType([*WATERMARK_SCHEMA]).add("entry_no", IntegerType())


class WatermarkStore:
    """An append-only log in which each table's latest entry holds its current watermark.

    A watermark mistakenly set too far ahead is therefore corrected by the next load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path)

    def read(self) -> DataFrame:
        """Return one row per known table with ``table_name`` and ``watermark`` (null if unset)."""
        latest = F.max(struct("entry_no", "watermark"))["watermark"].alias("watermark")
        return self._table.read(_ENTRY_SCHEMA).groupBy("table_name").agg(latest)

    def current(self) -> dict[str, datetime]:
        """Return the non-null watermarks, keyed by table name."""
        return {
            name: watermark for name, watermark in self.read().collect() if watermark
        }

    def advance(self, table: str, run_at: datetime) -> None:
        """Set the table's watermark to ``run_at`` after a successful load."""
        values = lit(table), time_literal(run_at), lit(self._table.next_number())
        entry_df = self._table.spark.range(1, numPartitions=1).select(*values)
        self._table.append(
            f"{run_name(run_at)}.{table}", entry_df.toDF(*_ENTRY_SCHEMA.names)
        )

    def catch_up(self, table: str, run_at: datetime) -> None:
        """Record the watermark of a completed load that was interrupted before recording it."""
        if not self._table.has(f"{run_name(run_at)}.{table}"):
            self.advance(table, run_at)

    def adopt(self, legacy_df: DataFrame) -> None:
        """Import a previous loader's control table as a one-time migration.

        If a table has multiple rows, its maximum watermark is used.
        """
        self._table.append("adopted", conform_to_schema(legacy_df, _ENTRY_SCHEMA))
