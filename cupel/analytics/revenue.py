"""Revenue aggregations by time period and region."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    when,
    year,
    zeroifnull,
)

from cupel.functions.columns import any_of
from cupel.functions.money import (
    MONEY_TOTAL_TYPE,
    money_sum,
    money_sum_or_zero,
    safe_divide,
)
from cupel.functions.times import period_start, utc_day
from cupel.operators.first_rows import keep_last
from cupel.operators.ordered import as_of_join
from cupel.sources.landing import ARRIVAL_NO

DAYS_PER_WEEK = 7


def compute_weekly_trend(orders: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day, prior 7-day and year-to-date revenue for each day with orders.

    Each day's revenue is exploded to the 14 days whose lookback period includes it, which avoids
    an unpartitioned window over all dates.
    """
    daily_revenue = orders.groupBy(utc_day(orders, "order_date").alias("sold_on")).agg(
        F.sum("total_amount").alias("amount")
    )
    exploded = daily_revenue.select(
        "*", explode(lit(list(range(2 * DAYS_PER_WEEK)))).alias("age")
    )
    day_offset = col("age")

    def sum_revenue_if(condition: Column) -> Column:
        return money_sum_or_zero(when(condition, col("amount")))

    rolling_totals = exploded.groupBy(
        date_add("sold_on", day_offset).alias("order_day")
    ).agg(
        sum_revenue_if(day_offset == 0).alias("revenue"),
        sum_revenue_if(day_offset < DAYS_PER_WEEK).alias("revenue_7d"),
        sum_revenue_if(day_offset >= DAYS_PER_WEEK).alias("revenue_prior_7d"),
        (F.min(day_offset) == 0).alias("has_orders"),
    )
    ytd_window = Window.partitionBy(year("order_day")).orderBy("order_day")
    return (
        rolling_totals.filter("has_orders")
        .drop("has_orders")
        .withColumns(
            {
                "week_ratio": safe_divide("revenue_7d", "revenue_prior_7d"),
                "revenue_ytd": F.sum("revenue").over(ytd_window).cast(MONEY_TOTAL_TYPE),
            }
        )
    )


def compute_monthly_bridge(orders: DataFrame, today: date) -> DataFrame:
    """Compute the month-over-month revenue bridge for each month up to ``today``.

    The six components sum to the revenue change: new, returning, growing, shrinking and lapsed
    customers, plus ``undecided``. The current month is flagged ``is_open``. As it is incomplete,
    any shortfall against a customer's prior-month spend counts as ``undecided`` rather than
    shrinking or lapsed. Spend is aggregated to one row per customer and month.
    """
    month = period_start("order_date", "month").alias("month")
    monthly_spend = orders.groupBy("customer_id", month).agg(
        money_sum_or_zero("total_amount").alias("amount")
    )
    exploded = monthly_spend.withColumn("age", explode(lit([0, 1])))
    month_offset = col("age")
    amount = col("amount")
    order_month = col("order_month")
    customer_months = (
        exploded.groupBy(
            "customer_id", add_months("month", month_offset).alias("order_month")
        )
        .agg(
            F.max(when(month_offset == 0, amount)).alias("spent"),
            F.max(when(month_offset == 1, amount)).alias("earlier"),
        )
        .withColumn(
            "joined_in", F.min(order_month).over(Window.partitionBy("customer_id"))
        )
    )
    current = col("spent")
    prior = col("earlier")
    is_new = order_month == col("joined_in")
    is_open = order_month == lit(today.replace(day=1))
    metrics = {
        "prior_revenue": prior,
        "from_new": when(is_new, current),
        "from_returning": when(prior.isNull() & ~is_new, current),
        "from_growing": when(current > prior, current - prior),
        "from_shrinking": when(~is_open & (current < prior), current - prior),
        "from_lapsed": when(~is_open & current.isNull(), -prior),
        "undecided": when(
            is_open & ~any_of([current >= prior]), zeroifnull(current) - prior
        ),
        "revenue": current,
    }
    months_to_date = customer_months.filter(order_month <= lit(today))
    by_month = months_to_date.groupBy(order_month, is_open.alias("is_open"))
    return by_month.agg(
        *(money_sum_or_zero(expr).alias(name) for name, expr in metrics.items())
    )


def aggregate_by_country_at_order_time(
    orders: DataFrame, customer_versions: DataFrame
) -> DataFrame:
    """Aggregate dated orders and revenue by month and the customer's country at order time.

    This differs from the marts, which attribute all of a customer's orders to the first known
    address. The country is null if no customer version exists at or before the order date.
    """
    address_history = keep_last(
        customer_versions, ["customer_id", "updated_at"], [ARRIVAL_NO]
    )
    joined = as_of_join(
        orders.select("order_id", "customer_id", "order_date", "total_amount"),
        address_history.select("customer_id", "updated_at", "country"),
        "customer_id",
        "order_date",
        "updated_at",
    )
    return joined.groupBy(
        period_start("order_date", "month").alias("order_month"), "country"
    ).agg(
        count("*").alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
    )


def rollup_by_region(customer_mart: DataFrame) -> DataFrame:
    """Roll up the customer mart to city, country and grand totals, labelled by ``geo_level``."""
    city_totals = customer_mart.groupBy("country", "city").agg(
        count("*").alias("customers"),
        count_if(col("total_orders") > 0).alias("buyers"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    exploded = city_totals.withColumn(
        "geo_level", explode(lit(["city", "country", "all"]))
    )
    # Unlike DataFrame.rollup, this produces a grand total row even when the input is empty.
    total_row = city_totals.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("geo_level")
    )
    geo_level = col("geo_level")
    return (
        exploded.unionByName(total_row, allowMissingColumns=True)
        .groupBy(
            geo_level,
            when(geo_level != "all", col("country")).alias("country"),
            when(geo_level == "city", col("city")).alias("city"),
        )
        .agg(
            *(
                zeroifnull(F.sum(c)).alias(c)
                for c in ("customers", "buyers", "total_orders")
            ),
            money_sum("total_revenue").alias("total_revenue"),
        )
    )
