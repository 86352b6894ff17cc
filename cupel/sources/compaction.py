"""Compaction of the small files written by loads into a few large files per month."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    nullif,
    pmod,
    substring_index,
)
from pyspark.sql.types import DateType, StructField, StructType

from cupel.functions.times import period_start
from cupel.operators.unions import conform_to_schema, create_empty_df, union_all
from cupel.session import switched_on
from cupel.sources import files
from cupel.sources.landing import (
    COMPACTED_PREFIX,
    RETIRED_LIST,
    LandedRows,
    LandingZone,
)
from cupel.sources.listing import FileListing

MONTH = "landed_month"
DEFAULT_FILE_BYTES = 256 * 1024 * 1024

_UNDATED = "undated"
# Without concurrent writers, Spark sorts each task's rows by partition column before writing.
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class CompactionError(RuntimeError):
    """Raised when the row counts of the compacted files do not match the input files."""


def compact(
    landing: LandingZone,
    table: str,
    time_column: str = "landed_at",
    file_bytes: int = DEFAULT_FILE_BYTES,
    change: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Compact a table into monthly partitions with a target file size of ``file_bytes``.

    Only months with new files since the last compaction are rewritten. Row values and arrival
    order are preserved. The compaction commits atomically by writing the list of retired files
    after the row counts are verified. Scans ignore the new files until then, so a failure at any
    point causes no data loss or duplicates. Each row keeps its original file path, which streams
    use to identify rows they have already processed.

    If ``change`` is given, all files are rewritten with that transformation applied. It may
    correct values but must keep every row.
    """
    file_sizes = landing.data_files(table)
    pending_paths = [
        path for path in file_sizes if change or not path.startswith(COMPACTED_PREFIX)
    ]
    if not pending_paths:
        return
    landed = _with_month(
        landing.scan_in_order(table, pending_paths, with_origin=True), time_column
    )
    expected_counts = _rows_per_month(landed.rows)
    recompact_paths = [
        path
        for path in file_sizes.keys() - pending_paths
        if _month_of(path) in expected_counts
    ]
    input_paths = pending_paths + recompact_paths
    if recompact_paths:
        landed = _with_month(
            landing.scan_in_order(table, input_paths, with_origin=True), time_column
        )
        expected_counts = _rows_per_month(landed.rows)
    if not expected_counts:
        return
    if change:
        landed = LandedRows(change(landed.rows), landed.arrival)

    rows_per_file = (
        file_bytes
        * sum(expected_counts.values())
        / sum(file_sizes[path] for path in input_paths)
    )
    file_counts = {
        month: math.ceil(count / rows_per_file)
        for month, count in expected_counts.items()
    }
    output_dir = f"{landing.folder(table)}/{COMPACTED_PREFIX}{uuid.uuid4().hex}"
    with switched_on(landing.spark, _MAX_WRITERS_SETTING, 2):
        _one_task_per_file(landed, file_counts).write.partitionBy(MONTH).parquet(
            output_dir
        )

    spark = landing.spark
    written_df = spark.read.schema(landed.rows.schema).parquet(
        files.literal_path(output_dir)
    )
    if (actual_counts := _rows_per_month(written_df)) != expected_counts:
        raise CompactionError(
            f"{output_dir} holds {actual_counts} rows per month instead of {expected_counts}"
        )
    retired_df = spark.createDataFrame(pa.table({"path": input_paths})).coalesce(1)
    writer = retired_df.write.option(files.SUCCESS_MARKER_SETTING, True)
    writer.parquet(f"{output_dir}/{RETIRED_LIST}/paths")


def read_compacted(landing: LandingZone, table: str, schema: StructType) -> DataFrame:
    """Read the compacted files, appending the ``landed_month`` partition column."""
    schema = StructType([*schema, StructField(MONTH, DateType())])
    paths = [
        path for path in landing.data_files(table) if path.startswith(COMPACTED_PREFIX)
    ]
    if not paths:
        return create_empty_df(landing.spark, schema)
    listing = FileListing(landing.spark, landing.folder(table))
    partition_value = substring_index(
        substring_index(listing.path_column(), "=", -1), "/", 1
    )
    month = nullif(partition_value, lit(_UNDATED))
    dfs = listing.scans(paths)
    return union_all(
        conform_to_schema(df.withColumn(MONTH, month), schema) for df in dfs
    )


def _with_month(landed: LandedRows, time_column: str) -> LandedRows:
    timestamp = time_column if time_column in landed.rows.columns else lit(None)
    month = coalesce(period_start(timestamp, "month").cast("string"), lit(_UNDATED))
    return LandedRows(landed.rows.withColumn(MONTH, month), landed.arrival)


def _month_of(compacted_path: str) -> str:
    return compacted_path.split("/")[1].removeprefix(f"{MONTH}=")


def _rows_per_month(rows: DataFrame) -> dict[str, int]:
    return dict(rows.groupBy(MONTH).count().collect())


def _one_task_per_file(landed: LandedRows, file_counts: dict[str, int]) -> DataFrame:
    """Hash-partition each month's rows across its output files, so large months get more tasks.

    Arrival order is stored in columns, so tasks can stream rows to their files without
    buffering them.
    """
    *offsets, num_partitions = accumulate(file_counts.values(), initial=0)

    def lookup_by_month(values: list[int]) -> Column:
        return map_from_arrays(lit(list(file_counts)), lit(values))[col(MONTH)]

    bucket = pmod(F.hash(*landed.arrival), lookup_by_month(list(file_counts.values())))
    return landed.rows.repartitionById(
        num_partitions, lookup_by_month(offsets) + bucket
    )
