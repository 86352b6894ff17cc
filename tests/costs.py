"""Collect job metrics from the task metrics in Spark's application status store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    fetched_bytes: int = 0
    written_bytes: int = 0
    task_memory: float = 0
    """Mean peak execution memory per task, for the stage where that mean is highest."""


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the jobs run inside the block. They are populated when it exits."""
    metrics = JobMetrics()
    last_id = next((stage.stageId() for stage in _newest_stages(spark)), -1)
    yield metrics
    for stage in _newest_stages(spark):
        if stage.stageId() <= last_id:
            break
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.fetched_bytes += stage.resultSize()
        metrics.written_bytes += stage.outputBytes()
        memory_per_task = stage.peakExecutionMemory() / max(stage.numTasks(), 1)
        metrics.task_memory = max(metrics.task_memory, memory_per_task)


def _newest_stages(spark: SparkSession) -> Iterator[JavaObject]:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    store = context.statusStore()
    default_args = (
        getattr(store, f"stageList$default${position}")() for position in range(2, 6)
    )
    stages = store.stageList(None, *default_args).iterator()
    while stages.hasNext():
        yield stages.next()
