"""Monetary arithmetic. Amounts are summed as decimals so totals do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, log1p, try_divide

from cupel.functions.columns import as_column

MONEY_TOTAL_TYPE = "decimal(28,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning zero if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as an unrounded double, or null if ``denominator`` is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def clamped_log1p(value: Column | str) -> Column:
    """Return ``ln(1 + value)``, treating negative and null values as zero."""
    return log1p(greatest(as_column(value).cast("double"), lit(0.0)))
