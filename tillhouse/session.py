"""Helpers for building and configuring a Spark session and running concurrent actions on it."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
# Number of narrow rows that one task can comfortably sort or aggregate in memory.
ROWS_PER_TASK = 500_000

# These settings are optional and never affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session ``settings``, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_default_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a large stage on this cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core and bounds the number of rows per task."""
    return max(spark.sparkContext.defaultParallelism, row_count // ROWS_PER_TASK + 1)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes. A negative value means it is disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Parse a size setting, such as ``10MB``, into a number of bytes."""
    setting = spark.conf.get(name).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)(?:i?b)?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs don't leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
