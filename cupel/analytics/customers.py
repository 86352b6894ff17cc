"""Customer RFM (recency, frequency, monetary) scoring and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    datediff,
    first,
    lit,
    month,
    to_date,
    when,
    year,
)

from cupel.functions.money import MONEY_TOTAL_TYPE, money_sum_or_zero, safe_divide
from cupel.functions.times import period_start
from cupel.operators.ordered import OrderedGroups, group_sum, running_sum
from cupel.sources.scratch import materialize

NUM_SCORE_BINS = 5


def compute_rfm_metrics(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` per customer from dated orders."""
    return orders.groupBy("customer_id").agg(
        datediff(lit(as_of_date), to_date(F.max("order_date"))).alias("recency_days"),
        count("*").alias("frequency"),
        money_sum_or_zero("total_amount").alias("monetary"),
    )


def add_rfm_scores(metrics: DataFrame) -> DataFrame:
    """Add a score from 1 to 5 per metric, based on the exact fraction of customers ranked lower.

    Scores are monotonic in their metric, so only each score's lower threshold is needed. These
    fifteen thresholds come from the metrics' histograms, which avoids sorting the customers.
    """
    metrics = materialize(metrics)
    rank_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    histogram = materialize(
        metrics.select(
            *(
                expr.cast(MONEY_TOTAL_TYPE).alias(name)
                for name, expr in rank_exprs.items()
            )
        )
        .unpivot([], list(rank_exprs), "measure", "merit")
        .groupBy("measure", "merit")
        .agg(count("*").alias("equal"))
    )
    ranked = OrderedGroups.of(histogram, ["measure"], ["merit"]).measure(
        reached=running_sum("equal"), everyone=group_sum("equal")
    )
    score = F.expr(f"int(1 + {NUM_SCORE_BINS} * (reached - equal) DIV everyone)").alias(
        "score"
    )
    thresholds = (
        ranked.rows.groupBy("measure", score)
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        scores = (
            when(rank_exprs[name] >= t.merit, t.score)
            for t in thresholds
            if t.measure == name
        )
        return array_max(array(lit(1), *scores))

    return metrics.withColumns({name: build_score_column(name) for name in rank_exprs})


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each first-order-month cohort.

    The partitions of both windows hold at most one row per calendar month.
    """
    monthly = orders.groupBy(
        "customer_id", period_start("order_date", "month").alias("month")
    ).agg(F.sum("total_amount").alias("amount"))
    activity = (
        monthly.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            count("*").alias("active_customers"),
            money_sum_or_zero("amount").alias("revenue"),
        )
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("month")
    )
    year_diff = year("month") - year("cohort_month")
    return activity.select(
        "cohort_month",
        (12 * year_diff + month("month") - month("cohort_month")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
        "revenue",
    )
