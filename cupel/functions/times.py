"""Date and time arithmetic that is independent of the session time zone.

Naive timestamps are interpreted as UTC throughout the library.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    raise_error,
    to_date,
    trunc,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    DateType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from cupel.functions.columns import as_column, named

SECONDS_PER_DAY = 86_400

_TZ_OFFSET_PATTERN = r":\d\d(\.\d+)?\s*(Z|UTC|[+-]\d\d(:?\d\d)?)\s*$"


def as_utc(dt: datetime | None = None) -> datetime:
    """Convert a datetime to naive UTC, defaulting to the current time."""
    dt = dt or datetime.now(timezone.utc)
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def is_after(rows: DataFrame, name: str, cutoff: datetime) -> Column:
    """Return true where a date, timestamp or ISO string column is strictly after ``cutoff``.

    Date and timestamp columns are compared without casting to allow predicate pushdown.
    Empty strings are treated as null; other unparseable strings fail the job.
    """
    value = named(name)
    data_type = rows.schema[name].dataType
    if isinstance(data_type, (TimestampNTZType, NullType)):
        return value > time_literal(cutoff)
    if isinstance(data_type, DateType):
        return value > lit(as_utc(cutoff).date())
    cutoff_ltz = lit(as_utc(cutoff).isoformat() + "Z").cast("timestamp_ltz")
    if isinstance(data_type, TimestampType):
        return value > cutoff_ltz
    if not isinstance(data_type, StringType):
        raise TypeError(
            f"column {name} holds {data_type.simpleString()}, not dates or times"
        )
    is_later = when(
        value.rlike(_TZ_OFFSET_PATTERN), value.try_cast("timestamp_ltz") > cutoff_ltz
    ).otherwise(value.try_cast("timestamp_ntz") > time_literal(cutoff))
    parse_error = raise_error(concat(lit(f"unreadable date in {name}: "), value))
    return when(value != "", coalesce(is_later, parse_error))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def utc_day(rows: DataFrame, name: str) -> Column:
    """Return the UTC calendar date of a date or timestamp column."""
    value = named(name)
    if isinstance(rows.schema[name].dataType, TimestampType):
        epoch_days = floor(unix_seconds(value) / SECONDS_PER_DAY)
        return date_from_unix_date(epoch_days.cast("int"))
    return to_date(value)


def period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first day of its ``month``, ``quarter`` or ``year``."""
    return trunc(to_date(timestamp), period)
