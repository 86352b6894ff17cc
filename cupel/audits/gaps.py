"""Detect gaps in id sequences, which row-level checks on landed data cannot catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, shiftright

from cupel.operators.ordered import OrderedGroups, next_value
from cupel.sources.scratch import materialize

_BLOCK_BITS = 12


def find_missing_id_ranges(ids: DataFrame) -> DataFrame:
    """Return the ranges of missing ids between each table's minimum and maximum id.

    ``ids`` must contain ``source_table`` and ``record_id``. Auto-incrementing ids leave few gaps,
    so a large gap suggests a lost file or load. Consecutive ids are first collapsed into ranges
    (gaps and islands) within blocks of 4,096 ids, so only the ranges need a table-wide sort.
    """
    record_id = col("record_id")
    distinct_ids = (
        ids.dropna().distinct().withColumn("block", shiftright(record_id, _BLOCK_BITS))
    )
    row_number = F.row_number().over(
        Window.partitionBy("source_table", "block").orderBy(record_id)
    )
    islands = (
        distinct_ids.withColumn("skipped", pmod(record_id, 2**_BLOCK_BITS) - row_number)
        .groupBy("source_table", "block", "skipped")
        .agg(F.min(record_id).alias("first"), F.max(record_id).alias("last"))
    )
    ordered_islands = OrderedGroups.of(
        materialize(islands), ["source_table"], ["first"]
    )
    gap_size = (col("next").cast("decimal(19,0)") - col("last") - 1).cast(
        "decimal(20,0)"
    )
    gaps = ordered_islands.measure(next=next_value("first")).rows.filter(gap_size > 0)
    return gaps.select(
        "source_table",
        (col("last") + 1).alias("first_missing"),
        (col("next") - 1).alias("last_missing"),
        gap_size.alias("missing_ids"),
    )
