"""Spark session setup for the CLI and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings reduce runtime and disk usage. They do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

MAX_CONCURRENT_JOBS = 4


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to the deployment."""
    conf = {**DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("seatcast").config(map=conf).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs in a thread pool so Spark can schedule their stages concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` to each item concurrently and return the results keyed by item."""
    jobs = {item: partial(func, item) for item in items}
    return dict(zip(jobs, run_concurrently(spark, *jobs.values()), strict=True))
