"""Skew detection: find hot keys with too many rows for a single window task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, xxhash64

from cupel.functions.columns import as_column

# Keys with more rows than this setting are split across tasks. If unset, the limit is the
# average row count per shuffle partition, with a minimum of SMALL_GROUP_ROWS.
MAX_GROUP_ROWS_SETTING = "spark.cupel.maxGroupRows"
SMALL_GROUP_ROWS = 50_000

_SAMPLED_ROWS_PER_GROUP = 200


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_filter(rows: DataFrame, keys: Sequence[Column | str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or ``None`` if there are none.

    Scans the key columns and counts a small sample. At most one hash per shuffle partition is
    collected, since no more keys than that can exceed the average partition size. The predicate
    only affects partitioning, never query results.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    configured_limit = rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, None)
    limit = int(configured_limit or SMALL_GROUP_ROWS)
    fraction = min(1.0, _SAMPLED_ROWS_PER_GROUP / max(limit, 1))
    key_hash = xxhash64(*map(as_column, keys))
    counts_df = (
        rows.sample(fraction, seed=0)
        .select(key_hash.alias("key"))
        .rollup("key")
        .count()
    )
    # The top two counts are the rollup's grand total (null key) and the most frequent key.
    total, max_count = [
        count for _, count in counts_df.orderBy(desc("count")).take(2)
    ] or (0, 0)
    threshold = (
        limit * fraction
        if configured_limit
        else max(limit * fraction, total / num_partitions)
    )
    if max_count <= threshold:
        return None
    hot_keys = (
        counts_df.dropna()
        .filter(col("count") > threshold)
        .orderBy(desc("count"))
        .take(num_partitions)
    )
    return key_hash.isin([key for key, _ in hot_keys])
