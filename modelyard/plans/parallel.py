"""Run multiple Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def parallel_map[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T], max_workers: int
) -> list[R]:
    """Map ``func`` over items in threads, preserving order. Jobs inherit the caller's job group and scheduler pool.

    After a failure or interrupt, running items finish and pending items are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps, len(steps))
