"""Suggest a product's category from its name and price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    floor,
    lit,
    log,
    log1p,
    regexp_extract_all,
    when,
)

from cupel.functions.money import clamped_log1p
from cupel.functions.text import folded
from cupel.operators.joins import lookup_join, flag_matches
from cupel.sources.scratch import materialize

# Pseudo-count of average products added to each category, which down-weights rare features.
SMOOTHING = 5.0

# Feature shared by every product, so its counts equal the category sizes.
_BIAS_FEATURE = "#any"


def suggest_categories(products_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Return every product with its most likely category and that category's probability.

    The model is naive Bayes over name tokens and a price bucket, trained on the ``labelled``
    products, whose category exists in ``categories_df``. Scoring is leave-one-out: each product
    is subtracted from the model's counts before it is scored. A product's own label never leaks
    into its suggestion, so the model can detect miscategorized products.
    """
    flagged_df = flag_matches(
        products_df, categories_df.select("category_id"), "labelled"
    )
    features_df = materialize(
        flagged_df.select("product_id", "category_id", "labelled", _extract_features())
    )
    label = when(col("labelled"), col("category_id")).alias("label")
    exploded_df = features_df.select(
        "product_id", label, explode("clues").alias("clue")
    )
    counts_df = (
        exploded_df.dropna(subset="label")
        .groupBy("clue", col("label").alias("candidate"))
        .agg(count("*").alias("in_category"))
        .withColumn("anywhere", F.sum("in_category").over(Window.partitionBy("clue")))
    )
    count_in_category = col("in_category") - col("candidate").eqNullSafe(
        col("label")
    ).cast("long")
    self_count = col("label").isNotNull().cast("long")
    category_share = count_in_category / (col("anywhere") - self_count)
    num_examples = features_df.filter("labelled").count() - self_count
    is_bias = col("clue") == _BIAS_FEATURE
    candidates_df = (
        lookup_join(exploded_df, materialize(counts_df), "clue", "inner")
        .filter(count_in_category > 0)
        .groupBy("product_id", "candidate")
        .agg(
            F.max(when(is_bias, count_in_category)).alias("size"),
            F.sum(
                when(~is_bias, log1p(category_share * num_examples / SMOOTHING))
            ).alias("evidence"),
            F.sum(when(~is_bias, category_share)).alias("shares"),
        )
        .fillna(0.0, ["evidence", "shares"])
    )
    # A feature's shares sum to 1 across categories, so this counts the product's usable features.
    product_window = Window.partitionBy("product_id")
    num_features = F.round(F.sum("shares").over(product_window))
    log_score = (
        log("size") + col("evidence") - num_features * log(col("size") + SMOOTHING)
    )
    suggestions_df = (
        candidates_df.withColumn("fit", F.round(log_score, 9))
        .withColumn("odds", exp(col("fit") - F.max("fit").over(product_window)))
        .groupBy("product_id")
        .agg(
            F.min(when(col("odds") == 1, col("candidate"))).alias(
                "suggested_category_id"
            ),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
    return features_df.drop("clues").join(suggestions_df, "product_id", "left")


def compute_suggestion_accuracy(suggestions_df: DataFrame) -> dict[str, float | None]:
    """Return the accuracy of the model and of a majority-class baseline on labelled products."""
    is_correct = col("suggested_category_id").eqNullSafe(col("category_id"))
    category_counts_df = (
        suggestions_df.filter("labelled")
        .groupBy("category_id")
        .agg(count("*").alias("size"), count_if(is_correct).alias("right"))
    )
    accuracy_df = category_counts_df.agg(
        (F.sum("right") / F.sum("size")).alias("accuracy"),
        (F.max("size") / F.sum("size")).alias("baseline_accuracy"),
    )
    return accuracy_df.first().asDict()


def _extract_features() -> Column:
    tokens = regexp_extract_all(folded("product_name"), lit(r"[\p{L}\p{N}]+"), 0)
    price_bucket = when(col("price").isNotNull(), floor(1.5 * clamped_log1p("price")))
    base_features = array(
        lit(_BIAS_FEATURE), concat_ws(" ", lit("#price"), price_bucket)
    )
    return array_union(base_features, coalesce(tokens, base_features)).alias("clues")
