"""Submit independent Spark jobs concurrently so one table's stragglers overlap with the next job."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from functools import cached_property, wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    On failure, pending calls are cancelled and the error is raised once running calls finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent zero-argument callables using ``map_concurrently``."""
    return map_concurrently(spark, lambda step: step(), steps)


def computed_once(method: Callable[[Any], Result]) -> cached_property[Result]:
    """Create a thread-safe cached property. Concurrent readers wait for a single computation."""

    @wraps(method)
    def compute(instance: Any) -> Result:
        state = vars(instance)
        with state.setdefault(f"_lock_{method.__name__}", threading.Lock()):
            if method.__name__ not in state:
                state[method.__name__] = method(instance)
        return state[method.__name__]

    return cached_property(compute)
