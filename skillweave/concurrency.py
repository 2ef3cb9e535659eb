"""Submit independent Spark jobs concurrently, so that one job's straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 10

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``job`` on every item, inheriting the caller's job group and context, and return the results in order."""
    wrap_target = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrapping once per item gives every thread its own copy of the caller's local properties.
        futures = [
            pool.submit(copy_context().run, wrap_target(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(*jobs: Callable[[], Any]) -> list[Any]:
    """Run the jobs concurrently and return their results in order."""
    return map_concurrently(lambda job: job(), jobs)


def once(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``compute`` on the first call and caches the result."""
    lock, cached_compute = Lock(), cache(compute)

    def get_result() -> Result:
        with lock:
            return cached_compute()

    return get_result
