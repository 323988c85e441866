"""Collect task input and memory metrics from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class QueryMetrics:
    """Total rows read, and the highest per-task peak execution memory (sort, aggregate, join)."""

    rows_read: int = 0
    peak_bytes: int = 0


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[QueryMetrics]:
    """Yield metrics for the jobs in the block, populated on exit. Log events to ``folder``."""
    folder.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    metrics = QueryMetrics()
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    metrics.rows_read = sum(
        task["Input Metrics"]["Records Read"] for task in task_metrics
    )
    metrics.peak_bytes = max(task["Peak Execution Memory"] for task in task_metrics)
