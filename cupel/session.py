"""SparkSession setup and utilities for sharing a session between concurrent jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# The first three settings enable AQE skew join handling. Two are Spark defaults; without the
# third, block sizes are averaged above 2,000 shuffle partitions, which hides the skew.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Cached tables are only used for two writes, so compressing them is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Otherwise an all-null column that Arrow wrote without a type is read as integers.
    "spark.sql.parquet.reader.respectUnknownTypeAnnotation.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_ADAPT_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SETTING_LOCK = threading.Lock()
_ACTIVE_OVERRIDES: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("cupel")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first error is raised, so no writes are still in progress
    when the caller sees a failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which for a scan is based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size in bytes of all source scans in the DataFrame's plan."""
    return _scanned_bytes(rows.select("*")._jdf.queryExecution().optimizedPlan())


def is_large(rows: DataFrame) -> bool:
    """Return whether it is worth using a second scan and a broadcast to avoid a shuffle.

    This requires a deterministic plan whose sources have a known size above the session's
    broadcast threshold. Always false for streaming DataFrames or when auto-broadcast is disabled.
    """
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    if rows.isStreaming or (threshold := sql_conf.autoBroadcastJoinThreshold()) < 0:
        return False
    plan = rows.select("*")._jdf.queryExecution().optimizedPlan()
    return (
        threshold < _scanned_bytes(plan) < sql_conf.defaultSizeInBytes()
        and plan.deterministic()
    )


@contextmanager
def switched_on(
    spark: SparkSession, name: str, value: bool | int | str = True
) -> Iterator[None]:
    """Temporarily set a Spark config to ``value``, restoring it when the last thread exits."""
    with _SETTING_LOCK:
        ref_count, original_value = _ACTIVE_OVERRIDES.get((spark, name)) or (
            0,
            spark.conf.get(name, None),
        )
        _ACTIVE_OVERRIDES[spark, name] = ref_count + 1, original_value
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _SETTING_LOCK:
            ref_count, original_value = _ACTIVE_OVERRIDES.pop((spark, name))
            if ref_count > 1:
                _ACTIVE_OVERRIDES[spark, name] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache DataFrames that feed several writes and unpersist them on exit.

    Blocks lost with an executor are recomputed. AQE is allowed to repartition the cached plans;
    otherwise Spark neither splits the skewed partitions of a cached join nor coalesces small ones.
    """
    for df in frames:
        with switched_on(df.sparkSession, _ADAPT_CACHED_PLANS):
            df.persist()
    try:
        yield
    finally:
        for df in reversed(frames):
            df.unpersist()


def _scanned_bytes(plan: JavaObject) -> int:
    sources = plan.collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
