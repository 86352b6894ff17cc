"""Flag loads that drift from their table's typical load, even if their rows pass quality rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    datediff,
    greatest,
    inline,
    lag,
    length,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import NumericType, StringType, TimestampNTZType

from cupel.functions.columns import is_missing, named
from cupel.functions.times import SECONDS_PER_DAY, seconds_between

# A load is flagged if any metric is at least this many standard deviations from its median.
ALERT_THRESHOLD = 5.0

_VOLUME_METRIC = "log_rows_per_day"
# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def compute_load_metrics(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the mean and other summary statistics per ``landed_at`` and ``metric``.

    Every column gets a null rate. Numeric columns also get a magnitude, strings a length and value
    mix, and timestamps an age at ingestion. IDs increase naturally, so they get only a null rate.
    """
    metric_exprs = {
        name: expr
        for column in columns
        for name, expr in _build_column_metrics(rows, column)
    }
    summaries = [
        struct(
            lit(name).alias("metric"),
            avg(expr).alias("observed"),
            var_pop(expr).alias("variance"),
            count(expr).alias("values"),
            F.min(expr).alias("least"),
            F.max(expr).alias("greatest"),
        )
        for name, expr in {_VOLUME_METRIC: lit(0.0), **metric_exprs}.items()
    ]
    loads_df = rows.groupBy("landed_at").agg(
        count("*").alias("landed_rows"), array(*summaries).alias("metrics")
    )
    return loads_df.select("landed_at", "landed_rows", inline("metrics"))


def score_loads(metrics_df: DataFrame) -> DataFrame:
    """Return the most anomalous metric and its robust z-score for each table and load.

    ``metrics_df`` is the output of :func:`compute_load_metrics` plus a ``source_table`` column.
    The expected value and spread are the median and MAD over the table's loads, which are robust
    to the anomalies themselves. Every load is scored, but for a small load the spread is widened
    by its sampling error and by the maximum effect of a single outlier. It is also widened while
    the table has few loads. Each window partition holds one row per load.
    """
    metric_window = Window.partitionBy("source_table", "metric")
    interval_seconds = seconds_between(
        lag("landed_at").over(metric_window.orderBy("landed_at")), "landed_at"
    )
    is_volume = col("metric") == _VOLUME_METRIC
    observed = col("observed")

    def median(value: Column | str) -> Column:
        return percentile_approx(value, 0.5).over(metric_window)

    volume = log(col("landed_rows") * SECONDS_PER_DAY / interval_seconds.cast("double"))
    observed_df = metrics_df.withColumn(
        "observed", when(is_volume, volume).otherwise(observed)
    )
    expected_df = observed_df.withColumn("expected", median("observed"))
    deviation = F.abs(observed - col("expected"))
    sampling_variance = when(is_volume, 1 / median("landed_rows")).otherwise(
        try_divide(greatest("variance", median("variance")), "values")
    )
    outlier_shift = try_divide(
        F.max("greatest").over(metric_window) - F.min("least").over(metric_window),
        "values",
    )
    variance = (
        F.pow(_MAD_TO_SIGMA * median(deviation), 2)
        + sampling_variance
        + outlier_shift * outlier_shift
        + 1e-6
    )
    small_sample_factor = 1 + try_divide(lit(2), count(observed).over(metric_window))
    scored_df = expected_df.withColumn(
        "anomaly_score", deviation / (sqrt(variance) * small_sample_factor)
    )
    scored_metric = struct("anomaly_score", "metric", "observed", "expected")
    top_metric_df = scored_df.groupBy("source_table", "landed_at", "landed_rows").agg(
        F.max(when(col("anomaly_score").isNotNull(), scored_metric)).alias("worst")
    )
    flagged = (
        (col("worst.anomaly_score") >= ALERT_THRESHOLD)
        .eqNullSafe(True)
        .alias("flagged")
    )
    return top_metric_df.select(
        "source_table", "landed_at", "landed_rows", "worst.*", flagged
    )


def _build_column_metrics(rows: DataFrame, column: str) -> list[tuple[str, Column]]:
    value = named(column)
    dtype = rows.schema[column].dataType
    metric_exprs = {"null_rate": is_missing(rows, column)}
    if isinstance(dtype, NumericType) and not column.endswith("_id"):
        metric_exprs["magnitude"] = asinh(value)
    elif isinstance(dtype, StringType):
        metric_exprs["length"] = log1p(length(value))
        # Hash each value to an arbitrary number; the mean shifts when the value distribution does.
        metric_exprs["value_mix"] = F.hash(value) / 2**31
    elif isinstance(dtype, TimestampNTZType):
        metric_exprs["age"] = asinh(datediff("landed_at", value))
    return [
        (f"{column}.{name}", expr.cast("double")) for name, expr in metric_exprs.items()
    ]
