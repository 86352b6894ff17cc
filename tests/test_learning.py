"""Tests for the ML models: holdout performance, data leakage and edge cases."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cupel import Shop, run_all_checks
from cupel.functions.times import time_literal
from cupel.learning import queries
from cupel.learning.categories import suggest_categories
from cupel.learning.figures import get_holdout_metrics
from cupel.learning.forecast import forecast
from cupel.learning.load_anomalies import compute_load_metrics, score_loads
from cupel.learning.propensity import predict_repeat_purchase
from cupel.learning.rule_suggestions import to_table_rules
from cupel.plans.marts import daily_revenue
from cupel.shop import RULES
from tests.comparing import assert_same_rows


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.rank(na_option="top")
    positives = labels.sum()
    return (ranks[labels].mean() - (positives + 1) / 2) / (len(labels) - positives)


@pytest.mark.parametrize("shop", ["small_shop", "medium_shop"])
def test_segments_have_low_inertia_and_match_nearest_centroid(spark, request, shop):
    result = queries.customer_segments(spark, request.getfixturevalue(shop)).toPandas()
    points = np.log1p(
        result[["recency_days", "frequency", "monetary"]].astype(float).clip(lower=0)
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert distances[result.index, result.segment].sum() <= 0.4 * points.size
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, request, shop
):
    data_dir = request.getfixturevalue(shop)
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for purchase in Shop(spark, data_dir).purchases().collect():
        split = train if purchase.order_date < queries.LAST_QUARTER else holdout
        split[purchase.customer_id].add(purchase.product_id)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for row in sorted(queries.product_recommendations(spark, data_dir).collect()):
        recommendations[row.customer_id].append(row)

    hits = baseline_hits = 0
    assert recommendations.keys() <= train.keys()
    for customer, purchased in train.items():
        eligible, rows = [
            p for p in by_popularity if p not in purchased
        ], recommendations[customer]
        recommended = {row.product_id for row in rows}
        assert recommended <= set(eligible) and len(recommended) == len(eligible[:10])
        assert [row.offer_rank for row in rows] == list(range(1, len(recommended) + 1))
        assert rows == sorted(rows, key=lambda row: -row.score)
        hits += bool(recommended & holdout[customer])
        baseline_hits += bool(set(eligible[:10]) & holdout[customer])
    assert hits > baseline_hits or shop == "awkward_shop"


def test_backtest_error_is_within_tolerance_of_seasonal_naive(
    spark, medium_shop, tmp_path
):
    days = daily_revenue(Shop(spark, medium_shop).dated_orders()).collect()
    revenue = {day.order_day: day.total_revenue for day in days}
    queries.daily_revenue_forecast(spark, medium_shop).write.parquet(
        f"{tmp_path}/forecast"
    )
    forecast_df = spark.read.parquet(f"{tmp_path}/forecast")
    rows = sorted(forecast_df.collect())
    assert [row.order_day for row in rows] == [
        date(2024, 12, 4) + timedelta(n) for n in range(56)
    ]
    assert all(row[1:3] == ("backtest", revenue[row.order_day]) for row in rows[:28])
    assert all(row[1:3] == ("forecast", None) for row in rows[28:])
    last_week = [revenue[date(2024, 11, 27) + timedelta(n)] for n in range(7)]
    error = sum(abs(float(row.actual) - row.predicted) for row in rows[:28])
    baseline = float(
        sum(abs(row.actual - value) for row, value in zip(rows, last_week * 4))
    )
    assert error <= 1.1 * baseline
    expected = {
        "mean_absolute_error": error / 28,
        "baseline_mean_absolute_error": baseline / 28,
    }
    assert get_holdout_metrics(forecast_df) == pytest.approx(expected)


def test_forecast_weights_full_history_by_recency(table):
    start = date(2024, 6, 3)
    days = [
        (start - timedelta(age), 1, 10 if age <= 100 else 30) for age in range(1, 700)
    ]
    daily_df = table("order_day date, total_orders long, total_revenue long", *days)
    assert forecast(daily_df, start, 1).first().predicted == 10
    assert forecast(daily_df, start, 1, half_life_days=365).first().predicted == 30


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    table,
):
    start = date(2024, 6, 3)
    days = [(start + timedelta(n), 1 + n % 7, 10 * (1 + n % 7)) for n in range(-84, -1)]
    days += [
        (start - timedelta(1), 7, 10**6),
        (start, 999, 10**6),
        (date(1970, 1, 1), 9, 10**6),
    ]
    daily_df = table("order_day date, total_orders long, total_revenue long", *days)
    expected = [(start + timedelta(n), 10.0 * (1 + n)) for n in range(7)]
    assert_same_rows(forecast(daily_df, start, 7).drop("baseline"), expected)


def test_repeat_purchase_auc_matches_recency_baseline_without_leakage(
    spark, medium_shop
):
    result = (
        queries.repeat_purchase_scores(spark, medium_shop)
        .orderBy("customer_id")
        .toPandas()
    )
    baseline_auc = roc_area(result.last_order_date, result.ordered_again)
    assert roc_area(result.probability, result.ordered_again) >= baseline_auc - 0.03
    assert result.probability.mean() == pytest.approx(
        result.ordered_again.mean(), abs=0.1
    )
    before_cutoff = col("order_date") < time_literal(queries.LAST_QUARTER)
    orders = Shop(spark, medium_shop).dated_orders().filter(before_cutoff)
    past_only = (
        predict_repeat_purchase(orders, queries.LAST_QUARTER)
        .orderBy("customer_id")
        .toPandas()
    )
    assert list(past_only.probability) == pytest.approx(
        list(result.probability), abs=1e-6
    )


def test_cancellation_risk_auc_matches_order_amount_baseline(spark, medium_shop):
    result = queries.order_cancellation_risk(spark, medium_shop).toPandas()
    baseline_auc = roc_area(result.total_amount.astype(float), result.cancelled)
    assert roc_area(result.probability, result.cancelled) >= baseline_auc - 0.02
    assert result.probability.mean() == pytest.approx(result.cancelled.mean(), abs=0.03)


def test_category_suggestions_meet_accuracy_threshold(spark, medium_shop):
    result = queries.product_category_suggestions(spark, medium_shop).toPandas()
    labelled = result[result.labelled]
    assert (labelled.suggested_category_id == labelled.category_id).mean() >= 0.7
    assert result.suggested_category_id.isin(labelled.category_id).all()
    assert result.confidence.between(0, 1).all()


def test_category_suggestion_ignores_own_label_and_is_case_insensitive(table):
    schema = "product_id int, product_name string, category_id int, price double"
    train = [(n, "green tea", 1, 3.0) for n in range(5)] + [
        (n, "toy car", 2, 9.0) for n in (5, 6)
    ]

    def predict_category(name: str, category: int | None) -> tuple:
        products = table(schema, *train, (99, name, category, None))
        suggestions = suggest_categories(products, table("category_id int", 1, 2, 3))
        return suggestions.filter("product_id = 99").first()[-2:]

    unlabelled = predict_category("toy car", None)
    assert unlabelled[0] == 2
    assert predict_category("TOY Car", 1) == pytest.approx(unlabelled)
    assert predict_category("toy car", 3) == pytest.approx(unlabelled)


def test_suggested_rules_cover_configured_rules_and_are_runnable(spark, medium_shop):
    suggestions = queries.quality_rule_suggestions(spark, medium_shop).cache()
    for name in "customers", "products", "orders", "order_items":
        actual = to_table_rules(suggestions, name)
        expected = RULES[name]
        assert (actual.id_column, actual.check_email) == (
            expected.id_column,
            expected.check_email,
        )
        for setting in "required_fields", "positive_fields", "date_fields":
            assert set(getattr(expected, setting)) <= set(getattr(actual, setting))
    fks = suggestions.filter("rule = 'parent'").select("source_table", "parent_table")
    expected_fks = [("products", "categories"), ("orders", "customers")]
    assert_same_rows(
        fks, expected_fks + [("order_items", "orders"), ("order_items", "products")]
    )
    tables = Shop(spark, medium_shop).raw_tables()
    result = run_all_checks(
        tables["orders"], "orders", to_table_rules(suggestions, "orders"), tables
    )
    assert result.good.count() > tables["orders"].count() / 2


def test_anomalous_loads_are_flagged_with_drifted_metric(table):
    rng = random.Random(0)
    start = datetime(2024, 1, 1)
    rows = [
        (
            start + timedelta(load),
            rng.lognormvariate(3, 1) * (100 if load == 5 else 1),
            None if rng.random() < (0.5 if load == 10 else 0.02) else rng.choice("abc"),
        )
        for load in range(20)
        for _ in range(1500 if load == 15 else rng.randint(280, 320))
    ]
    raw_df = table("landed_at timestamp_ntz, price double, status string", *rows)
    metrics = compute_load_metrics(raw_df, ["price", "status"]).withColumn(
        "source_table", lit("t")
    )
    flagged = (
        score_loads(metrics).filter("flagged").select(F.day("landed_at") - 1, "metric")
    )
    expected = [
        (5, "price.magnitude"),
        (10, "status.null_rate"),
        (15, "log_rows_per_day"),
    ]
    assert_same_rows(flagged, expected)


def test_small_load_is_flagged_for_drift_but_not_single_outlier(table):
    prices = [[5.0] * 29] * 5 + [[None] * 29, [None], [5.0, 5000.0]]
    rows = [
        (datetime(2024, 1, day), price)
        for day, load in enumerate(prices, 1)
        for price in load
    ]
    metrics = compute_load_metrics(
        table("landed_at timestamp_ntz, price double", *rows), ["price"]
    )
    price_metrics = metrics.filter("metric LIKE 'price%'").withColumn(
        "source_table", lit("t")
    )
    flagged = (
        score_loads(price_metrics)
        .filter("flagged")
        .select(F.day("landed_at"), "metric")
    )
    assert_same_rows(flagged, [(6, "price.null_rate")])


def test_anomaly_scores_cover_all_loads_with_low_flag_rate(spark, medium_shop):
    loads = queries.load_anomaly_scores(spark, medium_shop).toPandas()
    assert set(loads.source_table) == RULES.keys()
    assert loads.anomaly_score.notna().all() and loads.flagged.mean() < 0.1
