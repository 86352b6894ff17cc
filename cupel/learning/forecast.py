"""Forecast daily revenue."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    dayofweek,
    floor,
    greatest,
    lit,
    max_by,
    percentile,
    zeroifnull,
)

from cupel.functions.money import MONEY_TOTAL_TYPE, safe_divide

HALF_LIFE_DAYS = 28

# Spark requires integer percentile weights. This is the latest day's weight; the minimum is 1.
_WEIGHT_SCALE = 2**40


def forecast_with_backtest(
    daily_df: DataFrame,
    start_date: date,
    days: int,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return a ``forecast`` of ``days`` from ``start_date`` and a ``backtest`` of the prior period.

    ``daily_df`` is the daily revenue mart. Each phase is fitted only on days before its own start.
    """
    backtest_start = start_date - timedelta(days)
    actual_df = _fill_missing_days(daily_df, backtest_start, range(days)).selectExpr(
        "order_day", "revenue AS actual"
    )
    backtest_df = forecast(daily_df, backtest_start, days, half_life_days).join(
        actual_df, "order_day"
    )
    combined_df = backtest_df.withColumn("phase", lit("backtest")).unionByName(
        forecast(daily_df, start_date, days, half_life_days).withColumn(
            "phase", lit("forecast")
        ),
        allowMissingColumns=True,
    )
    return combined_df.select("order_day", "phase", "actual", "predicted", "baseline")


def forecast(
    daily_df: DataFrame,
    start_date: date,
    days: int,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return each day's ``predicted`` revenue and a ``baseline`` that repeats the last known week.

    The prediction is the weekday's typical order count times the typical order value. Both are
    weighted medians over all earlier days, with weights that halve every ``half_life_days``. This
    keeps outliers such as a promotion or a misplaced decimal point out of the forecast, and gives
    outlying old dates negligible weight.
    """
    (max_age_days,) = daily_df.agg(
        F.max(datediff(lit(start_date), "order_day"))
    ).first()
    lookback_days = max(max_age_days or 0, 7)
    history_df = _fill_missing_days(daily_df, start_date, range(-lookback_days, 0))
    age_days = datediff(lit(start_date), "order_day") - 1
    weight = floor(_WEIGHT_SCALE * F.pow(0.5, age_days / half_life_days)) + 1
    order_value = history_df.agg(
        percentile(safe_divide("revenue", "orders"), 0.5, weight)
    ).scalar()
    weekday = dayofweek("order_day").alias("weekday")
    weekday_stats_df = history_df.groupBy(weekday).agg(
        percentile("orders", 0.5, weight).alias("orders"),
        max_by("revenue", "order_day").cast("double").alias("baseline"),
    )
    predicted = greatest(col("orders") * order_value, lit(0.0)).alias("predicted")
    horizon_df = _build_date_range(daily_df, start_date, range(days)).select(
        "order_day", weekday
    )
    return horizon_df.join(weekday_stats_df, "weekday").select(
        "order_day", predicted, "baseline"
    )


def compute_backtest_errors(forecast_df: DataFrame) -> dict[str, float]:
    """Return the mean absolute error of the model and the baseline on days with known revenue."""
    errors_df = forecast_df.agg(
        avg(F.abs(col("actual") - col("predicted"))).alias("mean_absolute_error"),
        avg(F.abs(col("actual") - col("baseline"))).alias(
            "baseline_mean_absolute_error"
        ),
    )
    return errors_df.first().asDict()


def _build_date_range(
    daily_df: DataFrame, start_date: date, day_offsets: range
) -> DataFrame:
    offsets_df = daily_df.sparkSession.range(
        day_offsets.start, day_offsets.stop, numPartitions=1
    )
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias("order_day")
    )


def _fill_missing_days(
    daily_df: DataFrame, start_date: date, day_offsets: range
) -> DataFrame:
    """Return orders and revenue at each offset from ``start_date``, zero-filling missing days."""
    return (
        _build_date_range(daily_df, start_date, day_offsets)
        .join(daily_df, "order_day", "left")
        .select(
            "order_day",
            zeroifnull("total_orders").alias("orders"),
            zeroifnull("total_revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        )
    )
