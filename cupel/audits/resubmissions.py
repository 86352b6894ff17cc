"""Detect orders that were resubmitted under a new id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from cupel.functions.times import seconds_between
from cupel.operators.ordered import OrderedGroups, last_non_null, previous, running_sum
from cupel.sources.scratch import materialize


def find_resubmitted_orders(orders: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Return orders placed within ``max_gap_seconds`` after one with the same customer and amount.

    Orders are sessionized, and each result includes the first order id in its session. Comparing
    each order only with the previous one avoids a pairwise self-join on skewed keys such as a busy
    guest account. A session can therefore span more than ``max_gap_seconds``.
    """
    group_keys = ["customer_id", "total_amount"]
    sort_keys = ["order_date", "order_id"]
    non_null_orders = materialize(orders.select(*group_keys, *sort_keys).dropna())
    is_repeat = (
        seconds_between("earlier", "order_date") <= max_gap_seconds
    ).eqNullSafe(True)
    sessionized = (
        OrderedGroups.of(non_null_orders, group_keys, sort_keys)
        .measure(earlier=previous("order_date"), position=running_sum(lit(1)))
        .measure(first=last_non_null(when(~is_repeat, struct("order_id", "position"))))
    )
    return sessionized.rows.filter(is_repeat).select(
        "order_id",
        *group_keys,
        col("first.order_id").alias("first_order_id"),
        (col("position") - col("first.position")).alias("repeat_no"),
    )
