"""PageRank on the product co-purchase graph, without materializing its edges.

Two products have one edge per shared basket, and a product's ``weight`` is its degree. Writing
each score as ``weight * share``, the PageRank equations become::

    weight * share - damping * (sum of the shares of all linked products) = (1 - damping) / products

This system is symmetric and positive definite, so the conjugate gradient method solves it in far
fewer iterations than power iteration. The sum over linked products is the sum over a product's
baskets minus its own contribution, so each iteration is linear in the number of basket entries,
regardless of basket size.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cupel.analytics.baskets import Baskets
from cupel.sources.scratch import Scratch

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200


def compute_copurchase_scores(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each co-purchased product within a relative ``tolerance``.

    The scores sum to 1. Convergence is tested with a proven error bound rather than the change
    between iterations: the system's inverse is non-negative, so residuals of at most
    ``c * restart`` imply errors of at most ``c * score``, and residuals of at most
    ``c * (1 - damping) * weight`` imply errors of at most ``c * weight``.
    """
    with Scratch() as scratch:
        return scratch.keep(_solve_scores(baskets, damping, tolerance, scratch))


def _solve_scores(
    baskets: Baskets, damping: float, tolerance: float, scratch: Scratch
) -> DataFrame:
    products = baskets.products.filter("weight > 0").select("product_id", "weight")
    num_products, total_weight = products.agg(count("*"), F.sum("weight")).first()
    if not num_products:
        return products.select("product_id", lit(0.0).alias("score"))
    restart = (1 - damping) / num_products
    weight = col("weight")
    share = col("share")
    residual = col("residual")
    direction = col("direction")
    matvec = col("effect")

    initial_guess = products.withColumn(
        "direction", restart / weight + damping / total_weight
    )
    state = scratch.advance(
        _apply_linear_operator(baskets, initial_guess, damping)
    ).withColumns({"share": direction, "residual": restart - matvec})
    prev_min_share = damping / total_weight
    prev_norm = float("inf")
    for iteration in range(MAX_ITERATIONS):
        scale = restart + (1 - damping) * prev_min_share * weight
        norm, max_scaled_residual, min_share = state.agg(
            F.sum(residual * residual / weight),
            F.max(F.abs(residual) / scale),
            F.min(share),
        ).first()
        if min_share > 0:
            error_bound = max_scaled_residual * (1 + prev_min_share / min_share)
            log.debug("step %d: relative error at most %.3g", iteration, error_bound)
            if error_bound <= tolerance / (1 + tolerance):
                return state.select("product_id", (weight * share).alias("score"))
            prev_min_share = min_share
        updated = state.withColumn(
            "direction", residual / weight + norm / prev_norm * direction
        )
        state = scratch.advance(_apply_linear_operator(baskets, updated, damping))
        step_size = norm / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "share": share + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        prev_norm = norm
    raise ArithmeticError(f"the scores did not reach a tolerance of {tolerance}")


def _apply_linear_operator(
    baskets: Baskets, state: DataFrame, damping: float
) -> DataFrame:
    """Add ``effect``, the product of the system matrix and the ``direction`` vector."""
    neighbour_sums = baskets.partner_sums(
        state.select("product_id", col("direction").alias("value"))
    )
    matvec = col("weight") * col("direction") - damping * col("partner_sum")
    joined = state.join(neighbour_sums, "product_id").withColumn("effect", matvec)
    return joined.drop("partner_sum")
