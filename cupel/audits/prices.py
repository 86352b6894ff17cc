"""Detect price anomalies that pass the validation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cupel.functions.money import MONEY_TOTAL_TYPE
from cupel.operators.first_rows import keep_last
from cupel.operators.joins import lookup_join
from cupel.operators.ordered import as_of_join, middle_values
from cupel.sources.landing import ARRIVAL_NO
from cupel.sources.scratch import materialize


def compare_to_list_price(
    purchases: DataFrame, product_versions: DataFrame
) -> DataFrame:
    """Return each line item with the list price as of its ``order_date`` and the discount."""
    list_prices = keep_last(
        product_versions, ["product_id", "updated_at"], [ARRIVAL_NO]
    ).select(
        "product_id",
        col("price").alias("list_price"),
        col("updated_at").alias("listed_at"),
    )
    line_items = purchases.select("order_item_id", "product_id", "order_date", "price")
    joined = as_of_join(
        line_items, list_prices, "product_id", "order_date", "listed_at"
    )
    return joined.withColumn(
        "discount", (col("list_price") - col("price")).cast(MONEY_TOTAL_TYPE)
    )


def find_price_outliers(items: DataFrame, factor: int = 10) -> DataFrame:
    """Return line items priced above ``median * factor`` or below ``median / factor``.

    The median is exact and computed per product. For an even count the lower middle value is
    used, so the median is always a price that was actually charged.
    """
    line_items = items.select("order_item_id", "product_id", "price")
    priced_items = materialize(line_items.dropna(subset="price"))
    medians = middle_values(priced_items, ["product_id"], "price").select(
        "product_id", col("lower_middle").alias("median_price")
    )
    price = col("price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    flagged = lookup_join(priced_items, medians, "product_id").withColumn(
        "direction", direction
    )
    return flagged.dropna(subset="direction")
