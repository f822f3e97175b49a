"""Run independent Spark actions concurrently so that they share cluster resources."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 10
) -> list[T]:
    """Run the actions in a thread pool and return their results in input order.

    A failure does not cancel the other actions. Once all finish, the first exception in input order is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
