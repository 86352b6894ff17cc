"""Exact column profiling statistics, used to choose a table's validation rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    length,
    lit,
    stack,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from cupel.functions.columns import any_of, named
from cupel.session import estimated_bytes, switched_on
from cupel.sources.scratch import materialize

# Keep tasks small: each holds all its distinct values in memory, at many times the compressed size.
TASK_BYTES = 8 * 1024 * 1024


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value in each column, using one scan and one shuffle.

    Output columns: ``column_no`` (the index in ``columns``), ``has_value``, ``text`` (the value,
    for string columns) and ``copies`` (the count). The input is unpivoted into one value column
    per data type, so values keep their original type.
    """
    dtypes = [rows.schema[name].dataType for name in columns]
    value_cols = {
        dtype: f"slot_{i}"
        for i, dtype in enumerate(dict.fromkeys([StringType(), *dtypes]))
    }
    stack_args = []
    for index, (name, dtype) in enumerate(zip(columns, dtypes)):
        stack_args.append(lit(index))
        stack_args.extend(
            named(name) if t == dtype else lit(None).cast(t) for t in value_cols
        )
    stacked = rows.select(
        stack(lit(len(columns)), *stack_args).alias("column_no", *value_cols.values())
    )
    return (
        stacked.groupBy(*stacked.columns)
        .agg(count("*").alias("copies"))
        .select(
            "column_no",
            any_of(col(c).isNotNull() for c in value_cols.values()).alias("has_value"),
            col(value_cols[StringType()]).alias("text"),
            "copies",
        )
    )


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null count, distinct count and top value frequency.

    String columns also get a blank count and maximum length. Tables larger than ``TASK_BYTES``
    are profiled eagerly, with partitions much smaller than Spark's default.
    """
    is_string = [isinstance(rows.schema[name].dataType, StringType) for name in columns]
    column_indexes = rows.sparkSession.range(len(columns), numPartitions=1).select(
        col("id").cast("int").alias("column_no")
    )
    counts = value_counts(rows, columns).unionByName(
        column_indexes, allowMissingColumns=True
    )
    has_value = col("has_value")
    frequency = col("copies")
    blank_count = zeroifnull(F.sum(when(trim("text") == "", frequency)))
    profile = (
        counts.groupBy("column_no")
        .agg(
            get(lit(list(columns)), "column_no").alias("column_name"),
            zeroifnull(F.sum(frequency)).alias("row_count"),
            zeroifnull(F.sum(when(~has_value, frequency))).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            zeroifnull(F.max(when(has_value, frequency))).alias("top_count"),
            when(get(lit(is_string), "column_no"), blank_count).alias("blank_count"),
            F.max(length("text")).alias("max_length"),
        )
        .drop("column_no")
    )
    if estimated_bytes(rows) <= TASK_BYTES:
        return profile
    spark = rows.sparkSession
    with (
        switched_on(spark, "spark.sql.files.maxPartitionBytes", TASK_BYTES),
        switched_on(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES
        ),
    ):
        return materialize(profile)
