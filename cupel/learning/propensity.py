"""Propensity models for repeat purchases and order cancellations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    cos,
    count,
    count_if,
    exp,
    hour,
    lit,
    log,
    sin,
    when,
    zeroifnull,
)

from cupel.functions.columns import sum_columns
from cupel.functions.money import clamped_log1p
from cupel.functions.text import folded
from cupel.functions.times import SECONDS_PER_DAY, seconds_between, time_literal
from cupel.operators.joins import lookup_join, flag_matches
from cupel.session import run_concurrently
from cupel.sources.scratch import materialize

# Smoothing prior: a group's own rate dominates only once it has well over this many positives.
_PRIOR_POSITIVES = 20


def predict_repeat_purchase(
    orders_df: DataFrame, cutoff: datetime, horizon_days: int = 92
) -> DataFrame:
    """Predict the probability of reordering within the horizon for each pre-cutoff customer.

    The model is trained on a snapshot from one horizon earlier, whose labels were known by the
    cutoff. Later orders only populate ``ordered_again``, for evaluation.
    """
    horizon = timedelta(horizon_days)
    history_df = orders_df.filter(col("order_date") < time_literal(cutoff))
    train_df = _build_customer_snapshot(history_df, cutoff - horizon, horizon)
    test_df = _build_customer_snapshot(orders_df, cutoff, horizon)
    missed_orders = col("days_silent") * col("orders") / (col("days_known") + 1)
    raw_features = "days_silent", "days_known", "orders", "recent_orders", missed_orders
    features = [clamped_log1p(feature) for feature in raw_features]
    scored_df = fit_predict_probability(
        materialize(train_df), test_df, features, "ordered_again"
    )
    return scored_df.select(
        "customer_id", "last_order_date", "ordered_again", "probability"
    )


def predict_cancellation_risk(
    orders_df: DataFrame,
    versions_df: DataFrame,
    customers_df: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Predict cancellation probability for orders from the cutoff on, training on earlier ones.

    An order is labelled cancelled if any of its ingested versions in ``versions_df`` has that
    status. Only features known at checkout are used: amount, time of day and customer country.
    """
    cancelled_df = (
        versions_df.filter(col("status") == "cancelled").select("order_id").distinct()
    )
    checkout_df = orders_df.select(
        "order_id", "customer_id", "order_date", "total_amount"
    )
    regions_df = customers_df.select("customer_id", folded("country").alias("region"))
    labelled_df = materialize(
        lookup_join(
            flag_matches(checkout_df, cancelled_df, "cancelled"),
            regions_df,
            "customer_id",
        )
    )
    is_train = col("order_date") < time_literal(cutoff)
    region_lift_df = _compute_log_lift(
        labelled_df.filter(is_train), "region", "cancelled"
    )
    labelled_df = lookup_join(labelled_df, materialize(region_lift_df), "region")
    hour_angle = 2 * math.pi * hour("order_date") / 24
    features = [
        clamped_log1p("total_amount"),
        (col("total_amount") > 0).eqNullSafe(True),
        zeroifnull("excess"),
        *(
            trig_fn(harmonic * hour_angle)
            for harmonic in (1, 2)
            for trig_fn in (sin, cos)
        ),
    ]
    scored_df = fit_predict_probability(
        labelled_df.filter(is_train),
        labelled_df.filter(~is_train),
        features,
        "cancelled",
    )
    return scored_df.select("order_id", "total_amount", "cancelled", "probability")


def fit_predict_probability(
    train_df: DataFrame, rows: DataFrame, features: Sequence[Column], label_col: str
) -> DataFrame:
    """Fit a logistic regression on a boolean label and add its ``probability`` to ``rows``.

    Features must be non-null numbers or booleans on a similar scale. If the training data lacks
    either class, no model is fitted and every row gets the smoothed positive rate.
    """
    num_examples, num_positives = train_df.agg(count("*"), count_if(label_col)).first()
    if num_positives in (0, num_examples):
        return rows.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )
    features = [feature.cast("double") for feature in features]
    labelled_df = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    # Regularization acts as a fixed prior on the weights, so it weakens as the training set grows.
    model = LogisticRegression(
        regParam=1 / num_examples, standardization=False, tol=1e-5
    ).fit(labelled_df)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return rows.withColumn(
        "probability", 1 / (1 + exp(-model.intercept - sum_columns(terms)))
    )


def evaluate_predictions(
    scored_df: DataFrame, label_col: str, baseline: Column
) -> dict[str, float | None]:
    """Return the ROC AUC of ``probability`` and of a baseline, plus calibration metrics."""
    labelled_df = scored_df.select(
        col(label_col).cast("double").alias("label"),
        "probability",
        coalesce(baseline.cast("double"), lit(float("-inf"))).alias("baseline"),
    )
    positive_rate, mean_probability = labelled_df.agg(
        avg("label"), avg("probability")
    ).first()
    auc_scores = [None, None]
    if positive_rate and positive_rate < 1:
        evaluators = (
            BinaryClassificationEvaluator(rawPredictionCol=c)
            for c in labelled_df.columns[1:]
        )
        auc_scores = run_concurrently(
            scored_df.sparkSession,
            (partial(e.evaluate, labelled_df) for e in evaluators),
        )
    return {
        "roc_area": auc_scores[0],
        "baseline_roc_area": auc_scores[1],
        "mean_probability": mean_probability,
        "true_share": positive_rate,
    }


def _compute_log_lift(train_df: DataFrame, group_col: str, label_col: str) -> DataFrame:
    """Return each group's ``excess``: its smoothed log lift over the overall positive rate."""
    base_rate = train_df.agg(avg(col(label_col).cast("int"))).first()[0] or 0.0
    observed = count_if(label_col)
    expected = base_rate * count("*")
    log_lift = log((observed + _PRIOR_POSITIVES) / (expected + _PRIOR_POSITIVES))
    return train_df.groupBy(group_col).agg(log_lift.alias("excess"))


def _build_customer_snapshot(
    orders_df: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Return each customer's point-in-time features at ``as_of`` and whether an order followed."""
    snapshot_time = time_literal(as_of)
    order_date = col("order_date")
    prior_order_date = when(order_date < snapshot_time, order_date)

    def days_since(timestamp: Column) -> Column:
        return (
            seconds_between(timestamp, snapshot_time).cast("double") / SECONDS_PER_DAY
        )

    customers_df = orders_df.groupBy("customer_id").agg(
        F.max(prior_order_date).alias("last_order_date"),
        days_since(F.max(prior_order_date)).alias("days_silent"),
        days_since(F.min(prior_order_date)).alias("days_known"),
        count(prior_order_date).alias("orders"),
        count_if(prior_order_date >= time_literal(as_of - lookback)).alias(
            "recent_orders"
        ),
        bool_or(order_date >= snapshot_time).alias("ordered_again"),
    )
    return customers_df.filter("orders > 0")
