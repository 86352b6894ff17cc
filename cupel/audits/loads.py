"""Data quality and timeliness metrics per load, where a load is all rows sharing a ``landed_at``.

Windows operate on one row per load, so they scale with the number of loads, not the data volume.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lag

from cupel.functions.money import safe_divide
from cupel.functions.times import seconds_between
from cupel.operators.joins import lookup_join
from cupel.quality.rules import DUPLICATE, NULL_ID
from cupel.quality.verdicts import FAILED_CHECK
from cupel.sources.scratch import materialize

LOAD_KEYS = ("source_table", "landed_at")


def compute_reject_rate_trend(
    check_results: DataFrame,
    lookback_loads: int = 4,
    alert_factor: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Compute each load's reject rate, alerting above ``alert_factor`` times the prior loads' rate.

    ``check_results`` has ``source_table``, ``landed_at`` and ``failed_check`` for every landed row.
    """
    failed_check = col(FAILED_CHECK)
    load_stats = check_results.groupBy(*LOAD_KEYS).agg(
        count("*").alias("landed_rows"),
        count_if(failed_check == NULL_ID).alias("null_id_rows"),
        count_if(failed_check == DUPLICATE).alias("duplicate_rows"),
        count_if(~failed_check.isin(NULL_ID, DUPLICATE)).alias("silver_rejected"),
        count_if(failed_check.isNull()).alias("accepted"),
    )
    window = (
        Window.partitionBy("source_table")
        .orderBy("landed_at")
        .rowsBetween(-lookback_loads, -1)
    )
    landed = col("landed_rows")
    rejected = col("landed_rows") - col("accepted")
    prior_landed = F.sum(landed).over(window)
    prior_rejected = F.sum(rejected).over(window)
    # Cross-multiply as decimals so that a rate exactly at the threshold does not trigger an alert.
    scaled_rate = (
        rejected.cast("decimal(38,0)") * prior_landed * alert_factor.denominator
    )
    scaled_threshold = (
        prior_rejected.cast("decimal(38,0)") * landed * alert_factor.numerator
    )
    return load_stats.withColumns(
        {
            "reject_rate": safe_divide(rejected, landed),
            "prior_rate": safe_divide(prior_rejected, prior_landed),
            "alert": (scaled_rate > scaled_threshold).eqNullSafe(True),
        }
    )


def summarize_late_arrivals(rows: DataFrame) -> DataFrame:
    """Report each load's maximum lag and how many rows a strict watermark would miss or re-ingest.

    ``rows`` must contain ``source_table``, ``landed_at`` and ``updated_at``. A row is late if its
    ``updated_at`` is at or before the previous load, and ahead if it is after its own load.
    """
    load_window = Window.partitionBy("source_table").orderBy("landed_at")
    previous_load = lag("landed_at").over(load_window)
    loads = (
        rows.select(*LOAD_KEYS).distinct().withColumn("previous_load", previous_load)
    )
    updated_at = col("updated_at")
    max_lag = floor(seconds_between(F.min(updated_at), "landed_at")).cast("long")
    return (
        lookup_join(rows, materialize(loads), LOAD_KEYS)
        .groupBy(*LOAD_KEYS, "previous_load")
        .agg(
            count("*").alias("landed_rows"),
            count_if(updated_at.isNull()).alias("unstamped_rows"),
            count_if(updated_at <= col("previous_load")).alias("late_rows"),
            count_if(updated_at > col("landed_at")).alias("ahead_rows"),
            max_lag.alias("max_lag_seconds"),
        )
    )
