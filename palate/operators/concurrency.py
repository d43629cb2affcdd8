"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULT_THREADS = 8


def max_concurrent_fits(df: DataFrame) -> int:
    """Return how many models to fit concurrently on a materialized DataFrame.

    A single fit leaves the cluster idle between passes, which concurrent fits can use. Once a pass
    takes many task waves, the idle time is negligible and more fits would only cache more copies.
    """
    task_waves = (
        df.rdd.getNumPartitions() / df.sparkSession.sparkContext.defaultParallelism
    )
    return math.ceil(_DEFAULT_THREADS / max(task_waves, 1))


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = _DEFAULT_THREADS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, preserving input order and the job group."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
