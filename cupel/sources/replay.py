"""Split historical landing data into the batches that an incremental job would have received.

Used to backfill an incremental table or a stream from rows that have already landed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame

from cupel.functions.times import period_start
from cupel.operators.unions import create_empty_df
from cupel.session import run_concurrently
from cupel.sources import files
from cupel.sources.scratch import scratch_folder


def quarterly_batches(*tables: DataFrame) -> Iterator[tuple]:
    """Yield each ``landed_at`` quarter's start date string and per-table rows, oldest first.

    The history is partitioned into scratch space once, so reading a batch does not scan the
    others. If all tables are empty, one empty batch is yielded so the job still creates its tables.
    """
    spark = tables[0].sparkSession
    root = scratch_folder(spark)

    def write_partitioned(index: int, rows: DataFrame) -> None:
        with_quarter_df = rows.withColumn(
            "_quarter", period_start("landed_at", "quarter")
        )
        with_quarter_df.write.partitionBy("_quarter").parquet(f"{root}/{index}")

    run_concurrently(
        spark, (partial(write_partitioned, *args) for args in enumerate(tables))
    )
    folders = files.glob_paths(spark, root, "*/_quarter=*")

    def read_partition(index: int, quarter: str) -> DataFrame:
        folder = f"{index}/_quarter={quarter}"
        schema = tables[index].schema
        if folder not in folders:
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(files.literal_path(f"{root}/{folder}"))

    for quarter in sorted({folder.split("=")[1] for folder in folders}) or [
        "1970-01-01"
    ]:
        yield quarter, *(read_partition(index, quarter) for index in range(len(tables)))


def split_into_ordered_batches(
    rows: DataFrame, sort_key: Column, num_batches: int
) -> list[DataFrame]:
    """Split the rows into ``num_batches`` batches of similar size, by ascending ``sort_key``.

    The sort key must be numeric and non-null.
    """
    sort_key = sort_key.cast("double")
    fractions = [index / num_batches for index in range(1, num_batches)]
    quantiles = rows.select(sort_key.alias("position")).approxQuantile(
        "position", fractions, 0.01
    )
    bounds = [float("-inf"), *(quantiles or [0.0] * len(fractions)), float("inf")]
    return [
        rows.filter((sort_key > low) & (sort_key <= high))
        for low, high in pairwise(bounds)
    ]
