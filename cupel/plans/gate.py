"""Data quality gate for publishing marts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from fractions import Fraction

from pyspark.sql.functions import col, explode, lit

from cupel.functions.money import safe_divide
from cupel.functions.times import time_literal
from cupel.plans.layers import Rules, build_gold
from cupel.plans.marts import MARTS, Mart
from cupel.plans.refresh import check_layers
from cupel.shop import RULES
from cupel.sources.landing import LandingZone
from cupel.sources.tables import run_name
from cupel.sources.warehouse import Warehouse

DECISIONS_TABLE = "publish_decisions"


def publish_if_sound(
    landing: LandingZone,
    warehouse: Warehouse,
    reject_limit: float | Fraction,
    run_at: datetime,
    rules: Rules = RULES,
    marts: Mapping[str, Mart] = MARTS,
) -> list[str]:
    """Rebuild bronze and silver, then gold if the quality gate passes. Return any blocking tables.

    A table blocks publishing if it has no bronze rows or its silver reject rate exceeds
    ``reject_limit``. In that case the previously published marts stay live. Each table's reject
    rate and outcome are appended to ``runs.publish_decisions``, and a resumed run reuses its
    original decision.
    """
    run_id = run_name(run_at)
    threshold = Fraction(str(reject_limit))
    warehouse.runs.claim_run(run_id, {DECISIONS_TABLE: threshold})
    check_layers(landing, warehouse, run_at, rules)

    counts_df = warehouse.spark.range(1).select(
        explode(lit(list(rules))).alias("source_table")
    )
    for layer in warehouse.bronze, warehouse.silver:
        layer_counts_df = (
            layer.row_counts(rules)
            .drop("layer")
            .toDF("source_table", f"{layer.name}_rows")
        )
        counts_df = counts_df.join(layer_counts_df, "source_table", "left")
    bronze_count = col("bronze_rows").cast("decimal(19,0)")
    rejected_count = bronze_count - col("silver_rows")
    exceeds_threshold = (
        rejected_count * threshold.denominator > bronze_count * threshold.numerator
    )
    decisions_df = counts_df.fillna(0).select(
        time_literal(run_at).alias("run_at"),
        "*",
        safe_divide(rejected_count, bronze_count).alias("reject_rate"),
        lit(float(threshold)).alias("reject_limit"),
        ((bronze_count == 0) | exceeds_threshold).alias("blocks"),
    )
    decisions_table = warehouse.runs.table(DECISIONS_TABLE)
    decisions_table.append(run_id, decisions_df)

    decisions = decisions_table.read_batch(run_id).collect()
    blocking_tables = sorted(row.source_table for row in decisions if row.blocks)
    if not blocking_tables:
        build_gold(warehouse.silver, warehouse.gold, run_at, marts)
    return blocking_tables
