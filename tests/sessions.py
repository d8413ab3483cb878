"""Test helpers for overriding Spark config, running tasks concurrently and collecting metrics."""

import json
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import SparkSession

from filmsieve.operators import skew


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def large_scale_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-scale code paths on small inputs: salting, slicing and no broadcast joins."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with (
        changed_settings(spark, settings),
        patch.multiple(skew, MAX_BROADCAST_BYTES=0, ROWS_PER_SALT=3),
    ):
        yield


def run_concurrently(tasks: Mapping[str, Callable]) -> dict[str, Future]:
    """Run all tasks to completion in a thread pool, since one small query leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}


def count_shuffled_and_written_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Run ``action`` and count the rows it shuffles or writes, using an event log in ``log_dir``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    context.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty(60_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        + metrics["Output Metrics"]["Records Written"]
        for event in events
        if (metrics := event.get("Task Metrics"))
    )
