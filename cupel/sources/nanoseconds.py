"""Read nanosecond-precision Parquet timestamps, which pandas writes but Spark does not support."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType, StructType

from cupel.functions.columns import quoted
from cupel.sources import files

# Parquet nanosecond logical types, mapped to True for UTC instants and False for local times.
_IS_INSTANT_BY_TYPE = {"TIMESTAMP(NANOS,true)": True, "TIMESTAMP(NANOS,false)": False}


def is_nanosecond_error(error: Exception) -> bool:
    """Return whether schema inference failed because of a nanosecond timestamp."""
    return any(logical_type in str(error) for logical_type in _IS_INSTANT_BY_TYPE)


def nanos_as_long_session(spark: SparkSession) -> SparkSession:
    """Create a separate session that infers nanosecond timestamps as ``LongType``."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.parquet.nanosAsLong", True)
    return session


def time_columns(
    spark: SparkSession, paths: Iterable[str], schema: StructType
) -> dict[str, bool]:
    """Find the top-level long columns that hold nanosecond timestamps.

    The result maps each column name to whether it is a UTC instant. A column's type is taken from
    the first file that contains it, so usually only one footer is read.
    """
    unresolved = {
        field.name for field in schema if isinstance(field.dataType, LongType)
    }
    nanos_columns = {}
    for path in paths:
        if not unresolved:
            break
        types = files.parquet_logical_types(spark, path)
        nanos_columns |= {
            c: _IS_INSTANT_BY_TYPE[types[c]]
            for c in unresolved
            if types.get(c) in _IS_INSTANT_BY_TYPE
        }
        unresolved -= types.keys()
    return nanos_columns


def truncate_to_microseconds(
    rows: DataFrame, nanos_columns: Mapping[str, bool]
) -> DataFrame:
    """Convert epoch-nanosecond columns to timestamps, rounding down to the microsecond."""

    def to_timestamp(column: str, is_instant: bool) -> Column:
        micros = f"{column} div 1000 - int({column} % 1000 < 0)"
        if is_instant:
            return expr(f"timestamp_micros({micros})")
        return expr(f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01')")

    converted = {
        name: to_timestamp(quoted(name), is_instant)
        for name, is_instant in nanos_columns.items()
    }
    return rows.withColumns(converted) if converted else rows
