"""Approximate distinct counts, percentiles and frequent values using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    to_date,
    when,
    zeroifnull,
)

from cupel.functions.columns import named
from cupel.functions.times import period_start

# 2^14 HyperLogLog buckets: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BUCKET_BITS = 14
# Limits the rank error to 0.1% of the rows. Higher accuracy means larger sketches,
# and a single task merges all the sketches for a month.
PERCENTILE_ACCURACY = 1_000


def daily_buyer_sketches(orders_df: DataFrame) -> DataFrame:
    """Aggregate dated orders into a daily order count and a HyperLogLog sketch of buyers."""
    return orders_df.groupBy(to_date("order_date").alias("order_day")).agg(
        count("*").alias("total_orders"),
        hll_sketch_agg("customer_id", SKETCH_BUCKET_BITS).alias("buyers"),
    )


def buyers_per_period(sketches_df: DataFrame) -> DataFrame:
    """Roll up order counts and approximate distinct buyers by day, month, year and overall.

    Uses only the daily sketches. A day may have several sketches, such as one per batch.
    """
    period_starts = {
        "day": col("order_day"),
        "month": period_start("order_day", "month"),
        "year": period_start("order_day", "year"),
        "all": lit(None).cast("date"),
    }
    periods = explode(
        map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    )
    # Ensure the grand total row exists even when there are no orders.
    total_df = sketches_df.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("grain")
    )
    return (
        sketches_df.select(
            periods.alias("grain", "period_start"), "total_orders", "buyers"
        )
        .unionByName(total_df, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(
            zeroifnull(F.sum("total_orders")).alias("total_orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers"),
        )
    )


def monthly_percentiles(orders_df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return each month's order count and approximate order amount at each percentile."""
    quantiles = [percentile / 100 for percentile in percentiles]
    monthly_df = (
        orders_df.dropna(subset=["order_date", "total_amount"])
        .groupBy(period_start("order_date", "month").alias("order_month"))
        .agg(
            count("*").alias("total_orders"),
            percentile_approx("total_amount", quantiles, PERCENTILE_ACCURACY).alias(
                "amounts"
            ),
        )
    )
    amounts = explode(map_from_arrays(lit(list(percentiles)), "amounts"))
    exploded_df = monthly_df.select("*", amounts.alias("percentile", "amount"))
    return exploded_df.select("order_month", "percentile", "total_orders", "amount")


def frequent_values(
    rows: DataFrame, column: str, inverse_support: int = 100
) -> DataFrame:
    """Find the values that make up at least ``1 / inverse_support`` of a column's non-null rows.

    The first pass builds a Misra-Gries summary guaranteed to contain these heavy hitters, and the
    second counts only those candidates. Neither pass shuffles the column's values.
    """
    values_df = rows.select(named(column).alias("key_value")).dropna()
    candidates = values_df.freqItems(["key_value"], 1 / (2 * inverse_support)).first()[
        0
    ]
    value = col("key_value")
    counts_df = values_df.groupBy(
        when(value.isin(candidates), value).alias("key_value")
    ).count()
    summary_df = counts_df.agg(
        F.sum("count").alias("counted_rows"),
        collect_list(struct("key_value", "count")).alias("candidates"),
    )
    return (
        summary_df.select("counted_rows", inline("candidates"))
        .filter(
            value.isNotNull() & (col("count") * inverse_support >= col("counted_rows"))
        )
        .select("key_value", "counted_rows", col("count").alias("estimated_rows"))
    )
