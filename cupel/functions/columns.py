"""Helpers for safe column references and missing-value checks."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lit, struct, when, xxhash64
from pyspark.sql.types import DoubleType, FloatType


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a Column."""
    return named(value) if isinstance(value, str) else value


def require_columns(rows: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any required column is missing from the DataFrame."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise ValueError(f"the table has no column {missing}; it has {rows.columns}")


def nan_as_null(rows: DataFrame, name: str) -> Column:
    """Replace NaN with null in the column, since both represent a missing value."""
    value = named(name)
    if isinstance(rows.schema[name].dataType, (FloatType, DoubleType)):
        return when(~isnan(value), value)
    return value


def is_missing(rows: DataFrame, name: str) -> Column:
    """Return true where the column is null or NaN."""
    return nan_as_null(rows, name).isNull()


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is never null, so it is safe to negate."""
    return reduce(operator.or_, conditions, lit(False)).eqNullSafe(True)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the column expressions."""
    return reduce(operator.add, columns)


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 128-bit hash of the columns' values and null indicators."""
    hash_inputs = [
        expr for name in columns for expr in (named(name).isNull(), named(name))
    ]
    return struct(
        *(xxhash64(lit(half), *hash_inputs).alias(half) for half in ("high", "low"))
    )
