"""Named queries that train models on shop data.

Results include their model's holdout metrics as metadata; see :mod:`cupel.learning.figures`.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.analytics.customers import compute_rfm_metrics
from cupel.functions.times import seconds_between, time_literal
from cupel.learning.categories import suggest_categories, compute_suggestion_accuracy
from cupel.learning.figures import attach_metrics
from cupel.learning.forecast import (
    HALF_LIFE_DAYS,
    compute_backtest_errors,
    forecast_with_backtest,
)
from cupel.learning.load_anomalies import compute_load_metrics, score_loads
from cupel.learning.propensity import (
    predict_cancellation_risk,
    evaluate_predictions,
    predict_repeat_purchase,
)
from cupel.learning.recommendations import (
    TRAINING_ITERATIONS,
    NUM_CLUSTERS,
    Recommender,
    hit_rate,
)
from cupel.learning.rule_suggestions import propose_rules
from cupel.learning.segments import segment
from cupel.plans.marts import daily_revenue
from cupel.session import run_concurrently
from cupel.shop import (
    MID_YEAR,
    PERIOD_END,
    TABLES,
    Shop,
    union_table_reports,
    source_columns,
)
from cupel.sources.scratch import materialize

# Start of the reporting period's last quarter, the holdout period for the customer models.
LAST_QUARTER = datetime(2024, 10, 1)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = PERIOD_END,
    num_segments: int = 5,
) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM); segment 0 spends least."""
    rfm_df = compute_rfm_metrics(
        Shop(spark, data_dir, run_at).dated_orders(), run_at.date()
    )
    return segment(rfm_df, ["recency_days", "frequency", "monetary"], num_segments)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = LAST_QUARTER,
    count: int = 10,
    num_clusters: int = NUM_CLUSTERS,
    num_iterations: int = TRAINING_ITERATIONS,
) -> DataFrame:
    """Recommend the top unpurchased products per customer, training on pre-cutoff purchases."""
    is_train = (col("order_date") < time_literal(cutoff)).alias("earlier")
    purchases_df = (
        Shop(spark, data_dir).purchases().select("customer_id", "product_id", is_train)
    )
    purchases_df = materialize(purchases_df)
    model = Recommender(purchases_df.filter("earlier"), num_clusters, num_iterations)
    holdout_df = purchases_df.filter("NOT earlier")
    tasks = [
        partial(materialize, model.offers(count)),
        partial(hit_rate, model.popular_offers(count), holdout_df),
    ]
    offers_df, baseline_hit_rate = run_concurrently(spark, tasks)
    metrics = {
        "hit_rate": hit_rate(offers_df, holdout_df),
        "baseline_hit_rate": baseline_hit_rate,
    }
    return attach_metrics(offers_df, "score", metrics)


def daily_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = PERIOD_END,
    days: int = 28,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast daily revenue for the coming weeks, with a backtest on the most recent ones."""
    daily_df = materialize(daily_revenue(Shop(spark, data_dir, run_at).dated_orders()))
    forecast_df = materialize(
        forecast_with_backtest(daily_df, run_at.date(), days, half_life_days)
    )
    return attach_metrics(
        forecast_df.drop("baseline"), "predicted", compute_backtest_errors(forecast_df)
    )


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_QUARTER
) -> DataFrame:
    """Predict each customer's probability of ordering again in the quarter after the cutoff."""
    orders_df = materialize(
        Shop(spark, data_dir).dated_orders().select("customer_id", "order_date")
    )
    scored_df = materialize(predict_repeat_purchase(orders_df, cutoff))
    recency = seconds_between(time_literal(cutoff), "last_order_date")
    metrics = evaluate_predictions(scored_df, "ordered_again", baseline=recency)
    return attach_metrics(scored_df, "probability", metrics)


def order_cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = MID_YEAR
) -> DataFrame:
    """Predict the cancellation probability of each order placed at or after the cutoff."""
    shop = Shop(spark, data_dir)
    scored_df = materialize(
        predict_cancellation_risk(
            shop.dated_orders(), shop.raw("orders"), shop.bronze("customers"), cutoff
        )
    )
    metrics = evaluate_predictions(scored_df, "cancelled", baseline=col("total_amount"))
    return attach_metrics(scored_df, "probability", metrics)


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely category for each cleaned product, using leave-one-out scoring."""
    shop = Shop(spark, data_dir)
    products_df = shop.silver("products")
    categories_df = shop.silver("categories")
    suggestions_df = materialize(suggest_categories(products_df, categories_df))
    return attach_metrics(
        suggestions_df, "confidence", compute_suggestion_accuracy(suggestions_df)
    )


def quality_rule_suggestions(
    spark: SparkSession, data_dir: str, run_at: datetime = PERIOD_END
) -> DataFrame:
    """Infer id, required, email, positive, date and parent rules from each table's raw data."""
    shop = Shop(spark, data_dir)
    tables = {table: shop.raw(table).select(source_columns(table)) for table in TABLES}
    return propose_rules(spark, tables, run_at)


def load_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each load's drift in volume, null rates and values from its table's typical load."""
    shop = Shop(spark, data_dir)
    metrics_df = union_table_reports(
        spark,
        lambda table: compute_load_metrics(shop.raw(table), source_columns(table)),
    )
    return score_loads(metrics_df)
