"""Concurrent execution of independent Spark jobs, to improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENCY = 8


def run_in_parallel(
    spark: SparkSession,
    *steps: Callable[[], object],
    max_workers: int = MAX_CONCURRENCY
) -> list:
    """Run up to `max_workers` steps concurrently and return their results in input order.

    The steps inherit the caller's job group. If one fails, its error is raised after the others
    have finished, so no writes continue in the background.
    """
    with ThreadPoolExecutor(max_workers) as executor:
        futures = [
            executor.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
